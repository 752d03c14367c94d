"""Deduplicate the manually maintained roster, which may have duplicate or conflicting rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, min_by

from leadmill.functions.literals import or_zero
from leadmill.runtime import broadcast_if_small
from leadmill.settings import MANAGER
from leadmill.sources.landed import read_table
from leadmill.sources.roster import read_roster


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Return one row per clinic and manager, with the clinic's first chat ID and the last plan."""
    clinic_window = Window.partitionBy("clinic")
    has_chat_conflict = F.min("lowest_chat").over(clinic_window) != F.max(
        "highest_chat"
    ).over(clinic_window)
    return (
        roster.groupBy("clinic", "manager")
        .agg(
            F.min("line_no").alias("first_line"),
            min_by("chat_id", "line_no").alias("first_chat"),
            F.min("chat_id").alias("lowest_chat"),
            F.max("chat_id").alias("highest_chat"),
            max_by("monthly_plan", "line_no").alias("monthly_plan"),
            count("*").alias("entries"),
        )
        .select(
            "clinic",
            "manager",
            min_by("first_chat", "first_line").over(clinic_window).alias("chat_id"),
            "monthly_plan",
            "entries",
            coalesce(has_chat_conflict, lit(False)).alias("chat_conflict"),
        )
    )


def filter_by_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep rows whose manager is on the roster. Repeated roster entries do not duplicate rows."""
    roster_managers = broadcast_if_small(roster.select("manager"))
    return df.join(
        roster_managers, df[MANAGER] == roster_managers["manager"], "left_semi"
    )


def with_plans(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Join each row to its manager's roster clinics, adding the chat ID and monthly plan."""
    deduped_roster = broadcast_if_small(deduplicate_roster(roster))
    return df.withColumnRenamed(MANAGER, "manager").join(deduped_roster, "manager")


def roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated roster with the number of CRM users matching each manager's name.

    `matching_users` is 0 for a misspelled name and above 1 for a name shared by several users.
    """
    user_counts = (
        read_table(spark, data_dir, "crm_users")
        .groupBy(col("name").alias("manager"))
        .agg(count("*").alias("matching_users"))
    )
    deduped_roster = deduplicate_roster(read_roster(spark, data_dir))
    return deduped_roster.join(user_counts, "manager", "left").select(
        *deduped_roster.columns, or_zero("matching_users")
    )
