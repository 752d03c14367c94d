"""Data quality audits for the report: unreported revenue and incorrectly loaded days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from leadmill.functions.dates import month_start
from leadmill.functions.literals import or_zero
from leadmill.functions.money import exact_sum, total
from leadmill.operators.calendar import build_date_spine
from leadmill.plans.leads import extract_payments, read_wide_leads
from leadmill.plans.reporting.facts import FACT_GROUP
from leadmill.plans.reporting.scorecard import PAID_AMOUNT, PLANNED_AMOUNT
from leadmill.runtime import broadcast_if_small
from leadmill.settings import MANAGER, REPORT_DAY, SEGMENT, SEGMENTS
from leadmill.sources.landed import read_table
from leadmill.sources.roster import read_roster


def find_unreported_revenue(wide_leads: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate payments excluded from scorecards by month, manager and first matching `reason`.

    'misspelt_segment' means the segment would be valid if trimmed and matched case-insensitively.
    """
    roster_managers = roster.select(
        col("manager").alias(MANAGER), lit(True).alias("listed")
    ).distinct()
    segment = col(SEGMENT)
    reason = (
        when(col(MANAGER).isNull(), "no_manager")
        .when(col("listed").isNull(), "not_on_roster")
        .when(segment.isin(*SEGMENTS), None)
        .when(lower(trim(segment)).isin(*map(str.lower, SEGMENTS)), "misspelt_segment")
        .otherwise("no_segment")
    )
    excluded_leads = (
        wide_leads.join(broadcast_if_small(roster_managers), MANAGER, "left")
        .withColumn("reason", reason)
        .where(col("reason").isNotNull())
    )
    return (
        extract_payments(excluded_leads, MANAGER, "reason")
        .groupBy("source", month_start("pay_date"), MANAGER, "reason")
        .agg(
            count_distinct("id").alias("paying_leads"), total("amount").alias("revenue")
        )
    )


def audit_loads(facts: DataFrame, last_day: date) -> DataFrame:
    """Return load quality metrics for every day with facts, and for missing days up to `last_day`.

    For each manager and segment, a single load writes `leads_count` rows per paying lead, or
    `leads_count` rows in total if there are none. The actual row count therefore shows how many
    times each group was loaded. The day's `loads` is the median across groups, so one lead exported
    twice is not mistaken for a second load. `surplus_rows` and `surplus_paid` are the excess from
    duplicate loads. `disputed_groups` counts the groups with inconsistent new lead counts.
    """
    is_paying = greatest(
        *[
            or_zero(name) != 0
            for name in (PAID_AMOUNT, PLANNED_AMOUNT, "price", "leads_with_summa")
        ]
    )
    paying_lead_count = when(F.max(is_paying), count_distinct(struct("id"))).otherwise(
        1
    )
    estimated_loads = F.round(
        try_divide(count("*") / paying_lead_count, F.max("leads_count"))
    )
    group_stats = facts.groupBy(*FACT_GROUP).agg(
        count("*").alias("fact_rows"),
        exact_sum(or_zero(PAID_AMOUNT)).alias("paid"),
        greatest(estimated_loads, lit(1)).cast("long").alias("seen"),
        (F.min("leads_count") < F.max("leads_count")).alias("is_disputed"),
    )
    median_sql = "percentile_disc(0.5) within group (order by seen) over (partition by fact_date)"
    load_count = least("seen", "loads")
    daily_stats = (
        group_stats.withColumn("loads", expr(median_sql).cast("long"))
        .groupBy("fact_date", "loads")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(floor(col("fact_rows") * (load_count - 1) / load_count)).alias(
                "surplus_rows"
            ),
            exact_sum(col("paid") * (load_count - 1) / load_count).alias(
                "surplus_paid"
            ),
            count_if("is_disputed").alias("disputed_groups"),
        )
    )
    return (
        build_date_spine(facts, "fact_date", last_day)
        .join(daily_stats, "fact_date", "full")
        .fillna(0)
    )


def unreported_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue that is excluded from scorecards because of the lead's manager or segment."""
    return find_unreported_revenue(
        read_wide_leads(spark, data_dir), read_roster(spark, data_dir)
    )


def fact_load_audit(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find days in the fact history with duplicate, inconsistent or missing loads."""
    return audit_loads(read_table(spark, data_dir, "fact_history"), day)
