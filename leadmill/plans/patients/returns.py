"""Patients with multiple leads: duplicates created within days, and genuine repeat visits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, struct, when

from leadmill.functions.dates import month_start
from leadmill.operators.ordered import OrderedGroups
from leadmill.plans.leads import (
    PATIENT_KEY,
    deduplicate_leads,
    read_wide_leads,
    filter_leads_with_patient,
)
from leadmill.settings import (
    ENTITY_KEY,
    MANAGER,
    PRIMARY_SEGMENT,
    REPEAT_SEGMENT,
    SEGMENT,
    SEGMENTS,
)

# Maximum number of days between a patient's consecutive leads within one burst.
BURST_GAP_DAYS = 3
RETURN_HORIZONS = (30, 90, 180)


def find_bursts(wide_leads: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Sessionize each patient's leads into bursts, and return all but the first lead of each.

    Each row references the first lead of its burst in `first_id`.
    """
    dated_leads = filter_leads_with_patient(wide_leads).where(
        col("created_at").isNotNull()
    )
    leads = deduplicate_leads(dated_leads, "contact_id", "created_at", MANAGER)
    created_at = col("created_at")
    first_lead = col("first")
    continues_burst = datediff(created_at, "previous_day") <= gap_days
    has_next_in_burst = datediff("next_day", created_at) <= gap_days
    bursts = (
        OrderedGroups.of(
            leads, PATIENT_KEY, ["created_at", "id"], sized_like=dated_leads
        )
        .numbered("place")
        .lag(previous_day=created_at)
        .fill_forward(
            first=when(continues_burst, None).otherwise(
                struct("id", created_at, MANAGER, "place")
            )
        )
        .lead(next_day=created_at)
        .fill_backward(last_place=when(has_next_in_burst, None).otherwise(col("place")))
    )
    return bursts.rows.where(continues_burst).select(
        *ENTITY_KEY,
        "contact_id",
        first_lead["id"].alias("first_id"),
        datediff(created_at, first_lead["created_at"]).alias("days_after"),
        (col("last_place") - first_lead["place"] + 1).alias("burst_size"),
        (~col(MANAGER).eqNullSafe(first_lead[MANAGER])).alias("other_manager"),
    )


def compute_return_rates(wide_leads: DataFrame) -> DataFrame:
    """Count the first-visit leads followed by a repeat lead, by monthly cohort of first visit.

    Leads are pre-aggregated by patient and day, so a window partition has at most one row per day.
    """
    segment = col(SEGMENT)
    created_at = col("created_at")
    days_to_return = col("wait")
    visits = filter_leads_with_patient(wide_leads).where(
        created_at.isNotNull() & segment.isin(*SEGMENTS)
    )
    later_days_window = (
        Window.partitionBy(*PATIENT_KEY)
        .orderBy(created_at.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_repeat_date = F.min(when(col("has_repeat"), created_at)).over(
        later_days_window
    )
    lead_count = col("leads")
    returned_count = when(days_to_return <= max(RETURN_HORIZONS), lead_count)
    return (
        deduplicate_leads(visits, "contact_id", created_at, segment)
        .groupBy(*PATIENT_KEY, created_at)
        .agg(
            count_if(segment == PRIMARY_SEGMENT).alias("leads"),
            F.max(segment == REPEAT_SEGMENT).alias("has_repeat"),
        )
        .withColumn("wait", datediff(next_repeat_date, created_at))
        .where(lead_count > 0)
        .groupBy("source", month_start(created_at))
        .agg(
            F.sum(lead_count).alias("primary_leads"),
            *[
                F.sum(when(days_to_return <= days, lead_count).otherwise(0)).alias(
                    f"returned_{days}"
                )
                for days in RETURN_HORIZONS
            ],
            (F.sum(returned_count * days_to_return) / F.sum(returned_count)).alias(
                "mean_wait"
            ),
        )
    )


def duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of leads created for one patient within days, which inflate the lead counts."""
    return find_bursts(read_wide_leads(spark, data_dir))


def primary_to_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many first-visit patients return as repeat leads within 180 days, and how soon."""
    return compute_return_rates(read_wide_leads(spark, data_dir))
