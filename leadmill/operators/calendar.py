"""Date spines and gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from leadmill.runtime import get_task_count


def build_date_spine(
    df: DataFrame, date_col: str, end_date: date | None = None
) -> DataFrame:
    """Return every date from the earliest in `date_col` through `end_date` (default: the latest)."""
    last_date = lit(end_date) if end_date else F.max(date_col)
    return (
        df.agg(
            F.min(date_col).alias("first"),
            datediff(last_date, F.min(date_col)).alias("span"),
        )
        .where(col("span") >= 0)
        .select("first", explode(sequence(lit(0), "span")).alias("offset"))
        .select(date_add("first", "offset").alias(date_col))
    )


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, end_date: date
) -> DataFrame:
    """Return one row per key and day, from the key's first date through `end_date`.

    `daily_df` must have at most one row per key and day, so the date range bounds the size of each
    window partition. All other columns are treated as metrics and set to 0 on the added days.
    """
    metric_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    gap_days = coalesce(
        datediff(next_date, date_col) - 1, datediff(lit(end_date), date_col)
    )
    # Fix the partition count: Spark would size tasks by the small input, not the exploded output.
    return (
        daily_df.where(col(date_col) <= end_date)
        .repartition(get_task_count(daily_df.sparkSession), *keys)
        .withColumn("_quiet_days", gap_days)
        .withColumn("_offset", explode(sequence(lit(0), "_quiet_days")))
        .select(
            *keys,
            date_add(date_col, "_offset").alias(date_col),
            *[
                when(col("_offset") == 0, col(c)).otherwise(0).alias(c)
                for c in metric_cols
            ],
        )
    )
