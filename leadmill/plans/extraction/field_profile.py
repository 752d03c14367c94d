"""Profile custom field usage to find unused, sparsely populated and near-constant fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    spark_partition_id,
    struct,
    try_divide,
)

from leadmill.functions.literals import or_zero
from leadmill.operators.union import union_all
from leadmill.plans.extraction.custom_fields import (
    ENTITY_TABLES,
    FIELD_KEY,
    custom_values_long,
)
from leadmill.sources.landed import read_table

# A sketch tracking 768 values uses a map of size 1,024 and overcounts by at most 3.5/1,024 of the
# total. A 1.5% threshold therefore finds every value above 2% and none below 1%.
TRACKED_VALUES = 768
FREQUENT_SHARE = 0.015

# Pre-aggregate each field's sketches in this many groups, so no single task merges them all.
_MERGE_GROUPS = 128


def profile_fields(
    values_df: DataFrame, catalog: DataFrame, entity_counts_df: DataFrame
) -> DataFrame:
    """Compute usage statistics for every catalog field from its exploded values."""
    value_text = col("value_text")
    occurrences = col("occurrences")
    usage_df = (
        values_df.groupBy(*FIELD_KEY, value_text)
        .agg(
            count("*").alias("occurrences"),
            count_if(col("value_no") == 0).alias("firsts"),
        )
        .groupBy(*FIELD_KEY)
        .agg(
            F.sum("firsts").alias("used_by"),
            F.sum(occurrences).alias("value_count"),
            count("*").alias("distinct_values"),
            F.min(struct(-occurrences, value_text))["value_text"].alias("top_value"),
            F.max(occurrences).alias("top_count"),
            F.max(length(value_text)).alias("max_length"),
        )
    )
    return (
        catalog.join(usage_df, FIELD_KEY, "left")
        .join(entity_counts_df, ["source", "entity"], "left")
        .select(
            *FIELD_KEY,
            or_zero("entities"),
            or_zero("used_by"),
            try_divide(or_zero("used_by"), "entities").alias("fill_rate"),
            or_zero("value_count"),
            or_zero("distinct_values"),
            "top_value",
            or_zero("top_count"),
            "max_length",
        )
    )


def find_frequent_values(docs_df: DataFrame) -> DataFrame:
    """Find each field's frequent raw values, using top-k sketches to avoid shuffling rare ones."""
    values_df = (
        docs_df.select("source", explode("custom_fields_values").alias("entry"))
        .select(
            "source",
            "entry.field_id",
            explode("entry.vals.value_json").alias("value_json"),
        )
        .dropna()
    )
    sketches_df = (
        values_df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("source", "field_id", "merge_group")
        .agg(
            count("*").alias("counted"),
            expr(f"approx_top_k_accumulate(value_json, {TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy("source", "field_id")
        .agg(
            F.sum("counted").alias("field_total"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES})").alias("sketch"),
        )
    )
    return (
        sketches_df.select(
            "*", inline(expr(f"approx_top_k_estimate(sketch, {TRACKED_VALUES})"))
        )
        .where(col("count") >= col("field_total") * FREQUENT_SHARE)
        .selectExpr(
            "source",
            "field_id",
            "item as value_json",
            "field_total",
            "count as estimate",
        )
    )


def custom_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every catalog field to find unused, sparsely populated and near-constant ones."""
    entity_counts_df = union_all(
        read_table(spark, data_dir, table)
        .groupBy("source", lit(entity).alias("entity"))
        .agg(count_distinct("id").alias("entities"))
        for entity, table in ENTITY_TABLES.items()
    )
    catalog = read_table(spark, data_dir, "field_catalog")
    return profile_fields(
        custom_values_long(spark, data_dir), catalog, entity_counts_df
    )


def frequent_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead field's frequent values, such as defaults, across all deliveries."""
    return find_frequent_values(read_table(spark, data_dir, "lead_docs"))
