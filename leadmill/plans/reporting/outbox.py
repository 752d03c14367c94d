"""Render scorecards as chat messages and write them to an outbox. A separate sender delivers them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    when,
)

from leadmill.functions.money import plan_attainment
from leadmill.functions.text import escape_html
from leadmill.plans.reporting.scorecard import build_scorecard_for_day
from leadmill.settings import REPORT_DAY
from leadmill.sources.warehouse import Warehouse

# Message lines below the heading, as (label, scorecard column, decimal places, unit).
MESSAGE_LINES = (
    ("Принял первичек", "primary_leads", 0, ""),
    ("Продаж с первичек", "primary_sales", 0, ""),
    ("Конверсия с первички", "primary_conversion", 1, "%"),
    ("Выручка с первички", "primary_revenue", 2, " ₽"),
    ("Принял вторичек", "repeat_leads", 0, ""),
    ("Продаж со вторичек", "repeat_sales", 0, ""),
    ("Выручка со вторички", "repeat_revenue", 2, " ₽"),
    ("Выручка с прочих доплат", "other_payments", 2, " ₽"),
    ("Выручка за месяц", "month_revenue", 2, " ₽"),
    ("План на месяц", "monthly_plan", 2, " ₽"),
    ("RunRate", "attainment", 2, " %"),
)


def render_messages(scorecard: DataFrame, day: date) -> DataFrame:
    """Render one HTML message per scorecard row, addressed to the clinic's chat."""
    heading = concat(
        lit("<b>"), escape_html(col("manager")), lit(f" ({day:%d.%m.%Y})</b>")
    )
    lines = [
        concat(lit(f"<i>{label}:</i> "), _format_metric(name, decimals), lit(unit))
        for label, name, decimals, unit in MESSAGE_LINES
    ]
    return scorecard.select(
        lit(day).alias("report_date"),
        "clinic",
        "manager",
        "chat_id",
        concat_ws("\n", heading, *lines).alias("message"),
    )


def store_outbox(scorecard: DataFrame, warehouse: Warehouse, day: date) -> DataFrame:
    """Overwrite the day's messages, so that reruns are idempotent."""
    return warehouse.outbox.replace_day(render_messages(scorecard, day), day)


def _format_metric(name: str, decimals: int) -> Column:
    """Format a metric with half-up rounding, or as a dash if it is null."""
    candidates = [col(name)]
    if name == "attainment":
        # Use decimal division if the cast is lossless: a double can fall just below a rounding tie.
        revenue = col("month_revenue")
        plan = col("monthly_plan")
        decimal_operands = [
            value.try_cast("decimal(18,4)") for value in (revenue, plan)
        ]
        is_lossless = (decimal_operands[0] == revenue) & (decimal_operands[1] == plan)
        candidates.insert(0, when(is_lossless, plan_attainment(*decimal_operands)))
    formatted = [
        value.try_cast(f"decimal(38,{decimals})").cast("string") for value in candidates
    ]
    overflow_fallback = format_string(f"%.{decimals}f", col(name).cast("double"))
    return when(col(name).isNull(), "-").otherwise(
        coalesce(*formatted, overflow_fallback)
    )


def scorecard_outbox(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Render each manager's scorecard for `day` as an HTML message, and write it to the outbox."""
    warehouse = Warehouse(spark, warehouse_dir)
    return store_outbox(
        build_scorecard_for_day(data_dir, warehouse, day), warehouse, day
    )
