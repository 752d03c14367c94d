"""Shared views of the wide lead table, used as input by many analyses.

Rows with the same source and id are duplicates. Each view selects the columns it needs before
deduplicating, so the hundred slot columns are never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when

from leadmill.plans.slots import (
    CREATION,
    PAYMENTS,
    is_slot_kind,
    is_payment,
    unpivot_slots,
)
from leadmill.settings import ENTITY_KEY
from leadmill.sources.landed import read_table

# A patient is identified by a lead's first contact.
PATIENT_KEY = ["source", "contact_id"]


def read_wide_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_leads")


def deduplicate_leads(wide_leads: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per lead, with its key and `columns`."""
    return wide_leads.select(*ENTITY_KEY, *columns).distinct()


def extract_payments(
    wide_leads: DataFrame,
    *columns: str | Column,
    extras: Mapping[str, str] | None = None
) -> DataFrame:
    """Return distinct payments: lead key, `columns`, `slot`, `pay_date`, `amount` and `extras`."""
    return (
        unpivot_slots(wide_leads, [*ENTITY_KEY, *columns], extras=extras)
        .where(is_payment())
        .drop("kind", "text")
        .withColumnRenamed("day", "pay_date")
        .distinct()
    )


def compute_lead_totals(
    wide_leads: DataFrame, *columns: str | Column, payment_filter: Column | bool = True
) -> DataFrame:
    """Return one row per lead, with its key, `columns`, `revenue` and a `has_paid` flag.

    `payment_filter` filters payments by `day` and may reference `columns`. Duplicate rows repeat
    all of a lead's payments, so dividing by the number of copies avoids a deduplication shuffle.
    """
    group_cols = wide_leads.select(*ENTITY_KEY, *columns).columns
    amount = when(is_payment() & payment_filter, col("amount")).otherwise(0)
    revenue = F.sum(amount) / count_if(is_slot_kind(CREATION))
    return (
        unpivot_slots(wide_leads, [*ENTITY_KEY, *columns], [CREATION, PAYMENTS])
        .groupBy(*group_cols)
        .agg(
            revenue.cast("decimal(18,2)").alias("revenue"),
            F.max(amount > 0).alias("has_paid"),
        )
    )


def is_paid_within(start_col: str, days: int) -> Column:
    """Check whether a payment is dated 0 to `days` days (inclusive) after `start_col`."""
    return datediff("day", start_col).between(0, days)


def filter_leads_with_patient(wide_leads: DataFrame) -> DataFrame:
    """Keep the leads that have a patient, and add the patient's id as `contact_id`."""
    return wide_leads.where(col("contacts_0_id") != 0).withColumn(
        "contact_id", col("contacts_0_id")
    )
