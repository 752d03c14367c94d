"""Revenue by manager over time.

Payments are aggregated by manager and day or month before windowing. Window partition size is then
bounded by the number of dates or managers, even when the leads are skewed toward one shared login.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_distinct,
    date_add,
    dayofmonth,
    desc,
    greatest,
    inline,
    lag,
    last_day,
    lit,
    nullif,
    rank,
    struct,
    trunc,
    when,
)

from leadmill.functions.dates import month_start
from leadmill.operators.calendar import fill_missing_days
from leadmill.plans.leads import extract_payments, read_wide_leads
from leadmill.plans.reporting.roster import filter_by_roster, with_plans
from leadmill.settings import ENTITY_KEY, MANAGER, REPORT_DAY
from leadmill.sources.roster import read_roster

LEADERBOARD_SIZE = 10
SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28


def compute_plan_progress(wide_leads: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each roster manager's month-to-date revenue for every day with a payment."""
    pay_date = col("pay_date")
    month_to_date = col("month_to_date")
    month_window = Window.partitionBy(MANAGER, trunc(pay_date, "month")).orderBy(
        pay_date
    )
    daily_revenue = (
        extract_payments(filter_by_roster(wide_leads, roster), MANAGER)
        .groupBy(MANAGER, pay_date)
        .agg(F.sum("amount").alias("day_revenue"))
        .withColumn(
            "month_to_date", F.sum("day_revenue").over(month_window).cast("double")
        )
    )
    plan = nullif(col("monthly_plan"), lit(0.0))
    return with_plans(daily_revenue, roster).select(
        "clinic",
        "manager",
        pay_date,
        col("day_revenue").cast("double"),
        month_to_date,
        (month_to_date / dayofmonth(pay_date) * dayofmonth(last_day(pay_date))).alias(
            "projected"
        ),
        (month_to_date / plan * 100).alias("attainment"),
        (month_to_date >= plan).alias("plan_reached"),
    )


def rank_managers(wide_leads: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the `top_n` managers by revenue for each account and month. Ties share a rank."""
    month = col("month_start")
    rank_window = Window.partitionBy("source", month).orderBy(desc("revenue"))
    manager_window = Window.partitionBy("source", MANAGER).orderBy(month)
    was_ranked_last_month = lag(month).over(manager_window) == add_months(month, -1)
    return (
        extract_payments(wide_leads.where(col(MANAGER).isNotNull()), MANAGER)
        .groupBy("source", month_start("pay_date"), MANAGER)
        .agg(
            F.sum("amount").alias("revenue"), count_distinct("id").alias("paying_leads")
        )
        .withColumn("place", rank().over(rank_window))
        .withColumn(
            "previous_place",
            when(was_ranked_last_month, lag("place").over(manager_window)),
        )
        .where(col("place") <= top_n)
        .withColumn("revenue", col("revenue").cast("double"))
    )


def compute_rolling_revenue(wide_leads: DataFrame, end_date: date) -> DataFrame:
    """Compute gap-filled daily revenue per manager, with rolling totals and distinct paying leads.

    A lead counts as paying for 28 days after a payment. Each payment emits +1 on its own date or
    when the lead's previous payment expires, whichever is later, and -1 when it expires itself. The
    distinct count is the running sum of these deltas, so no payment is exploded into 28 windows.
    """
    pay_date = col("pay_date")
    previous_pay_date = lag(pay_date).over(
        Window.partitionBy(*ENTITY_KEY).orderBy(pay_date)
    )

    def make_delta(
        effective_date: Column, amount: Column | int, lead_delta: int
    ) -> Column:
        return struct(
            effective_date.alias("pay_date"),
            lit(amount).alias("paid"),
            lit(lead_delta).alias("leads"),
        )

    deltas = array(
        make_delta(pay_date, col("amount"), 0),
        make_delta(greatest(pay_date, date_add("previous", LONG_WINDOW_DAYS)), 0, 1),
        make_delta(date_add(pay_date, LONG_WINDOW_DAYS), 0, -1),
    )
    daily_deltas = (
        extract_payments(wide_leads.where(col(MANAGER).isNotNull()), MANAGER)
        .withColumn("previous", previous_pay_date)
        .select(MANAGER, inline(deltas))
        .groupBy(MANAGER, "pay_date")
        .agg(F.sum("paid").alias("paid"), F.sum("leads").alias("leads"))
    )
    manager_window = Window.partitionBy(MANAGER).orderBy("pay_date")

    def trailing_revenue(days: int) -> Column:
        lagged_total = lag("paid_so_far", days, 0).over(manager_window)
        return (col("paid_so_far") - lagged_total).cast("double")

    cumulative_window = manager_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        fill_missing_days(daily_deltas, [MANAGER], "pay_date", end_date)
        .withColumn("paid_so_far", F.sum("paid").over(cumulative_window))
        .select(
            MANAGER,
            "pay_date",
            col("paid").cast("double").alias("revenue"),
            trailing_revenue(SHORT_WINDOW_DAYS).alias("revenue_7d"),
            trailing_revenue(LONG_WINDOW_DAYS).alias("revenue_28d"),
            F.sum("leads").over(cumulative_window).alias("paying_leads_28d"),
        )
    )


def plan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track month-to-date revenue against plan, with a linear projection to month end."""
    return compute_plan_progress(
        read_wide_leads(spark, data_dir), read_roster(spark, data_dir)
    )


def manager_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten managers per account and month, with their previous month's rank."""
    return rank_managers(read_wide_leads(spark, data_dir))


def rolling_manager_revenue(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Report daily revenue per manager up to `day`, with trailing 7-day and 28-day totals."""
    return compute_rolling_revenue(read_wide_leads(spark, data_dir), day)
