"""Read the manually maintained roster of managers and their clinics, chats and monthly plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    row_number,
)

from leadmill.folders import Folder
from leadmill.sources.landed import read_table


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `roster.csv` from `data_dir` if it exists, falling back to the landing table."""
    if Folder(spark, data_dir).has("roster.csv"):
        return read_roster_csv(spark, f"{data_dir}/roster.csv")
    return read_table(spark, data_dir, "roster")


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon-delimited CSV of manager, clinic, chat id and plan, ignoring header names.

    Line order resolves conflicting entries. In multiline mode each file is read sequentially by a
    single task, so `monotonically_increasing_id` preserves that order.
    """
    lines_df = spark.read.csv(
        path,
        schema="manager string, clinic string, chat_id string, monthly_plan string",
        sep=";",
        header=True,
        escape='"',
        multiLine=True,
    ).select(
        "*",
        input_file_name().alias("file"),
        monotonically_increasing_id().alias("place"),
    )
    line_no = row_number().over(Window.partitionBy("file").orderBy("place"))
    return lines_df.select(
        line_no.cast("bigint").alias("line_no"),
        "manager",
        "clinic",
        col("chat_id").try_cast("bigint").alias("chat_id"),
        col("monthly_plan").try_cast("double").alias("monthly_plan"),
    ).dropna(subset=["manager", "clinic"])
