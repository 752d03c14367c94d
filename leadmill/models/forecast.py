"""Forecast each clinic's daily revenue as a basis for monthly planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from leadmill.functions.literals import or_zero
from leadmill.functions.money import total
from leadmill.models.store import ModelStore
from leadmill.plans.leads import extract_payments, read_wide_leads
from leadmill.runtime import materialize
from leadmill.settings import CLINIC
from leadmill.sources.warehouse import Warehouse

FORECAST_START_DATE = date(2023, 12, 1)
HORIZON_DAYS = 28

# Weekly exponential decay factors. The level adapts faster than the weekday seasonality.
_LEVEL_DECAY = 0.85
_SEASONAL_DECAY = 0.98


def forecast_revenue(
    daily_revenue: DataFrame, first_day: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast `horizon_days` days from each `clinic`'s daily `revenue` before `first_day`.

    The forecast is the clinic's exponentially smoothed weekly revenue, split across weekdays by
    their long-run shares. The result also includes the `actual` revenue, where known, and a
    seasonal `naive` baseline that repeats the last week.
    """
    revenue = col("revenue")
    days_ahead = datediff("pay_date", lit(first_day))
    weekday = pmod(days_ahead, lit(7))
    weeks_ago = floor((-days_ahead - 1) / 7)

    def sum_by_weekday(value: Column) -> Column:
        return array(*[total(when(weekday == day, value)) for day in range(7)])

    non_negative_revenue = greatest(revenue, lit(0.0))
    total_weight = (1 - F.pow(_LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - _LEVEL_DECAY)
    clinic_stats = (
        daily_revenue.where(days_ahead < 0)
        .groupBy("clinic")
        .agg(
            (F.sum(revenue * F.pow(_LEVEL_DECAY, weeks_ago)) / total_weight).alias(
                "weekly"
            ),
            sum_by_weekday(
                non_negative_revenue * F.pow(_SEASONAL_DECAY, weeks_ago)
            ).alias("rhythm"),
            sum_by_weekday(when(weeks_ago == 0, revenue)).alias("last_week"),
        )
    )
    seasonal_total = aggregate("rhythm", lit(0.0), lambda acc, x: acc + x)
    weekday_share = try_divide(get("rhythm", weekday), seasonal_total)
    return (
        clinic_stats.withColumn(
            "ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
        )
        .withColumn("pay_date", date_add(lit(first_day), "ahead"))
        .join(
            daily_revenue.withColumnRenamed("revenue", "actual"),
            ["clinic", "pay_date"],
            "left",
        )
        .select(
            "clinic",
            "pay_date",
            or_zero("actual"),
            get("last_week", weekday).alias("naive"),
            greatest(col("weekly") * weekday_share, lit(0.0)).alias("forecast"),
        )
    )


def clinic_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = FORECAST_START_DATE,
) -> DataFrame:
    """Write a four-week forecast of each clinic's daily revenue and report its absolute error."""
    warehouse = Warehouse(spark, warehouse_dir)
    wide_leads = read_wide_leads(spark, data_dir).where(col(CLINIC).isNotNull())
    daily_revenue = materialize(
        extract_payments(wide_leads, col(CLINIC).alias("clinic"))
        .groupBy("clinic", "pay_date")
        .agg(total("amount").alias("revenue"))
    )
    forecasts = warehouse.table("revenue_forecasts").replace(
        forecast_revenue(daily_revenue, first_day)
    )
    error_metrics = [
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "naive")
    ]
    ModelStore(warehouse, "revenue_forecast").report(forecasts.agg(*error_metrics))
    return forecasts
