"""Manager scorecards: daily leads, sales and revenue, and monthly progress against plan."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from leadmill.functions.dates import month_start
from leadmill.functions.money import add_as_decimals, exact_sum, plan_attainment
from leadmill.plans.leads import read_wide_leads
from leadmill.plans.reporting.corrected_facts import corrected_facts
from leadmill.plans.reporting.facts import FACT_GROUP
from leadmill.plans.reporting.roster import filter_by_roster, with_plans
from leadmill.settings import (
    MANAGER,
    PRIMARY_SEGMENT,
    REPEAT_SEGMENT,
    REPORT_DAY,
    SEGMENT,
)
from leadmill.sources.landed import read_table
from leadmill.sources.roster import read_roster
from leadmill.sources.warehouse import Warehouse

PAID_AMOUNT = "oplata_summa"
PLANNED_AMOUNT = "oplata_credit_summa"

# Maps each daily scorecard metric to its segment and source column in the summary.
_DAILY_METRICS = {
    "primary_leads": (PRIMARY_SEGMENT, "leads_count"),
    "primary_sales": (PRIMARY_SEGMENT, "leads_with_summa"),
    "primary_conversion": (PRIMARY_SEGMENT, "conversion"),
    "primary_revenue": (PRIMARY_SEGMENT, PAID_AMOUNT),
    "repeat_leads": (REPEAT_SEGMENT, "leads_count"),
    "repeat_sales": (REPEAT_SEGMENT, "leads_with_summa"),
    "repeat_revenue": (REPEAT_SEGMENT, PAID_AMOUNT),
}


def get_month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last dates of the calendar month containing `day`."""
    return day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])


def month_total(planned_col: str = PLANNED_AMOUNT) -> Column:
    """Sum all paid amounts and add only the largest planned amount, or 0 if either is null."""
    return coalesce(
        add_as_decimals(exact_sum(col(PAID_AMOUNT)), F.max(planned_col)), lit(0.0)
    )


def summarize_daily_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts by day, manager and segment.

    Counts are repeated on every fact row, so they are aggregated with max instead of sum.
    """
    return facts.groupBy(*FACT_GROUP).agg(
        count("*").alias("fact_rows"),
        *[
            F.max(name).alias(name)
            for name in ("leads_count", "leads_with_summa", "conversion")
        ],
        *[exact_sum(col(name)).alias(name) for name in (PAID_AMOUNT, PLANNED_AMOUNT)],
        F.max(PLANNED_AMOUNT).alias("largest_planned"),
    )


def build_scorecard(facts: DataFrame, roster: DataFrame, day: date) -> DataFrame:
    """Build a scorecard for each roster clinic and manager with paired facts on `day`.

    Month revenue covers the whole calendar month. Other payments are the planned amounts of the
    repeat segment, or of the primary segment if the manager has no repeat facts that day.
    """
    summary = summarize_daily_facts(
        facts.where(col("fact_date").between(*get_month_bounds(day)))
    )
    has_repeat = _daily_metric(day, REPEAT_SEGMENT, "fact_rows") > 0
    other_payments = when(
        has_repeat, _daily_metric(day, REPEAT_SEGMENT, PLANNED_AMOUNT)
    ).otherwise(_daily_metric(day, PRIMARY_SEGMENT, PLANNED_AMOUNT))
    return _assemble_scorecard(
        summary, roster, day, other_payments, month_total("largest_planned")
    )


def build_corrected_scorecard(
    facts: DataFrame, roster: DataFrame, day: date
) -> DataFrame:
    """Build scorecards from corrected facts.

    Every paid and planned amount from the start of the month through `day` is counted once.
    """
    summary = facts.where(col("fact_date").between(day.replace(day=1), day))
    other_payments = add_as_decimals(
        _daily_metric(day, PRIMARY_SEGMENT, PLANNED_AMOUNT),
        _daily_metric(day, REPEAT_SEGMENT, PLANNED_AMOUNT),
    )
    month_revenue = add_as_decimals(
        exact_sum(col(PAID_AMOUNT)), exact_sum(col(PLANNED_AMOUNT))
    )
    return _assemble_scorecard(summary, roster, day, other_payments, month_revenue)


def build_scorecard_for_day(
    data_dir: str, warehouse: Warehouse, day: date, corrected: bool = False
) -> DataFrame:
    """Build the scorecard for `day` from the warehouse's corrected or paired facts.

    If the paired facts table does not exist, the landed fact history is used in its place.
    """
    roster = read_roster(warehouse.spark, data_dir)
    if corrected:
        facts = warehouse.corrected_facts.read(*get_month_bounds(day))
        return build_corrected_scorecard(facts, roster, day)
    if warehouse.facts.exists():
        facts = warehouse.facts.read(*get_month_bounds(day))
    else:
        facts = read_table(warehouse.spark, data_dir, "fact_history")
    return build_scorecard(facts, roster, day)


def store_scorecard(scorecard: DataFrame, warehouse: Warehouse, day: date) -> DataFrame:
    """Overwrite the stored scorecard for `day` and return the written rows."""
    dated_scorecard = scorecard.withColumn("report_date", lit(day))
    return warehouse.scorecards.replace_day(dated_scorecard, day).drop("report_date")


def summarize_history(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each roster manager's daily metrics by segment, with their full-month total."""
    metric_cols = [
        "leads_count",
        "leads_with_summa",
        PAID_AMOUNT,
        PLANNED_AMOUNT,
        "conversion",
    ]
    summary = summarize_daily_facts(filter_by_roster(facts, roster)).select(
        "*", month_start("fact_date")
    )
    monthly_totals = summary.groupBy(MANAGER, "month_start").agg(
        month_total("largest_planned").alias("month_total")
    )
    return summary.join(monthly_totals, [MANAGER, "month_start"]).select(
        *FACT_GROUP, *metric_cols, "month_total"
    )


def _daily_metric(day: date, segment: str, col_name: str) -> Column:
    matches_day_and_segment = (col("fact_date") == day) & (col(SEGMENT) == segment)
    return coalesce(F.max(when(matches_day_and_segment, col(col_name))), lit(0))


def _assemble_scorecard(
    summary: DataFrame,
    roster: DataFrame,
    day: date,
    other_payments: Column,
    month_revenue: Column,
) -> DataFrame:
    manager_metrics = summary.groupBy(MANAGER).agg(
        F.max(col("fact_date") == day).alias("was_active"),
        *[
            _daily_metric(day, *spec).alias(name)
            for name, spec in _DAILY_METRICS.items()
        ],
        other_payments.alias("other_payments"),
        month_revenue.alias("month_revenue"),
    )
    return with_plans(manager_metrics.where("was_active"), roster).select(
        "clinic",
        "manager",
        "chat_id",
        *_DAILY_METRICS,
        "other_payments",
        "month_revenue",
        "monthly_plan",
        plan_attainment(col("month_revenue"), col("monthly_plan")).alias("attainment"),
    )


def manager_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Build and store a day's scorecard for each clinic and manager from the fact history."""
    warehouse = Warehouse(spark, warehouse_dir)
    return store_scorecard(
        build_scorecard_for_day(data_dir, warehouse, day), warehouse, day
    )


def scorecard_corrected(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build manager scorecards with corrected revenue, computed directly from the leads."""
    wide_leads = read_wide_leads(spark, data_dir)
    roster = read_roster(spark, data_dir)
    facts = corrected_facts(wide_leads, roster, day.replace(day=1), day)
    return build_corrected_scorecard(facts, roster, day)


def fact_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's segment metrics and month total for every day in the fact history."""
    return summarize_history(
        read_table(spark, data_dir, "fact_history"), read_roster(spark, data_dir)
    )
