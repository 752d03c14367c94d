"""Estimate the cumulative probability that a lead has paid or been lost, by age in days.

Dividing paying leads by all leads counts recent, undecided leads as failures. The Aalen-Johansen
estimator for competing risks instead treats them as right-censored at their observed age.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    product,
    when,
)

from leadmill.plans.leads import read_wide_leads
from leadmill.plans.slots import CREATION, PAYMENTS, is_payment, unpivot_slots
from leadmill.settings import ENTITY_KEY, LOST_STATUS_ID, REPORT_DAY, SEGMENT

OUTCOMES = ("paid", "lost", "undecided")


def compute_lead_outcomes(wide_leads: DataFrame, as_of_date: date) -> DataFrame:
    """Return one row per lead created by `as_of_date`, with `segment`, `outcome` and `age_days`.

    `age_days` is the age at the outcome, or at `as_of_date` for undecided leads. Payments and
    closings count only if dated from the lead's creation through `as_of_date`.
    """

    def if_observed(event_date: Column) -> Column:
        return when(event_date.between(col("created_at"), lit(as_of_date)), event_date)

    lead_cols = [*ENTITY_KEY, SEGMENT, "created_at", "closed_at", "status_id"]
    payment_date = when(is_payment() & (col("amount") > 0), if_observed(col("day")))
    paid_on = col("paid_on")
    lost_on = when(col("status_id") == LOST_STATUS_ID, if_observed(col("closed_at")))
    outcome = when(paid_on.isNotNull(), "paid").when(lost_on.isNotNull(), "lost")
    return (
        unpivot_slots(
            wide_leads.where(col("created_at") <= as_of_date),
            lead_cols,
            [CREATION, PAYMENTS],
        )
        .groupBy(*lead_cols)
        .agg(F.min(payment_date).alias("paid_on"))
        .select(
            *ENTITY_KEY,
            col(SEGMENT).alias("segment"),
            outcome.otherwise("undecided").alias("outcome"),
            datediff(coalesce(paid_on, lost_on, lit(as_of_date)), "created_at").alias(
                "age_days"
            ),
        )
    )


def compute_incidence_curves(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the leads at risk, outcome counts and cumulative incidence per group and age.

    Leads are aggregated by age first, so a window partition has at most one row per calendar day.
    """
    counts = outcomes.groupBy(*group_cols, "age_days").agg(
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]
    )
    by_age = Window.partitionBy(*group_cols).orderBy("age_days")
    by_age_desc = Window.partitionBy(*group_cols).orderBy(desc("age_days"))
    decided = col("paid") + col("lost")
    at_risk = col("at_risk")

    def incidence(outcome: str) -> Column:
        increment = col(outcome) / at_risk * col("waiting_before")
        return F.sum(increment).over(by_age).alias(f"{outcome}_share")

    return (
        counts.withColumn(
            "at_risk", F.sum(decided + col("undecided")).over(by_age_desc)
        )
        .withColumn("waiting_share", product(1 - decided / at_risk).over(by_age))
        .withColumn("waiting_before", lag("waiting_share", 1, 1.0).over(by_age))
        .select(
            *group_cols,
            "age_days",
            "at_risk",
            *OUTCOMES,
            "waiting_share",
            incidence("paid"),
            incidence("lost"),
        )
    )


def lead_conversion_curve(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Estimate the cumulative probability of payment or loss by account, segment and lead age."""
    outcomes = compute_lead_outcomes(read_wide_leads(spark, data_dir), day)
    return compute_incidence_curves(outcomes, "source", "segment")
