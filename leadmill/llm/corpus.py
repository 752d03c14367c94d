"""Helpers for reading a document corpus and joining operator findings back to it.

A corpus is a DataFrame with an integer `doc_id`, a string `text` and any other columns. Operators
read only those two. Operators that return documents pass all other columns through and add none,
and those that return reports output only their own columns, so column names cannot collide.

Findings are keyed by `doc_id` and a digest of the text. They therefore apply only to the text they
were found in, even if an id is null or duplicated, and duplicate rows are treated identically.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from leadmill.folders import Folder
from leadmill.runtime import (
    broadcast_if_small,
    default_settings,
    materialize,
    repartition_if_small,
)
from leadmill.sources.landed import table_path

DOC_KEY_COLUMNS = ["doc_id", "digest"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, name))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the `doc_id`, `digest` and `text` of every row."""
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id"
    )
    return texts.select("doc_id", xxhash64("text").alias("digest"), "text")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text takes an equivalent fast path."""
    is_ascii = octet_length(text) == length(text)
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(lowered)


def store(df: DataFrame, workspace: Folder | None = None) -> DataFrame:
    """Materialize `df` in the shared folder, clean up its shuffle files and read it back."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, workspace)


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, Column]:
    """Left join documents to findings, which must be unique on `DOC_KEY_COLUMNS`.

    Returns the joined DataFrame and the findings struct column, which is null for unmatched rows.
    Findings grow with the corpus and decompress to many times their stored size, so they are never
    broadcast.
    """
    return _left_join_findings(docs, findings, lambda df: df.hint("merge"))


def rewrite_texts(
    docs: DataFrame, findings: DataFrame, rewrite_fn: Callable[[Column], Column]
) -> DataFrame:
    """Replace each text that has findings with `rewrite_fn` of them. Other rows are unchanged."""
    joined, findings_col = join_findings(docs, findings)
    new_text = when(findings_col.isNull(), col("text")).otherwise(
        rewrite_fn(findings_col)
    )
    return joined.withColumn("text", new_text).drop(findings_col)


def drop_flagged_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop documents that have findings. Avoids a shuffle if the keys are small enough to broadcast."""
    joined, findings_col = _left_join_findings(
        docs, store(findings.select(*DOC_KEY_COLUMNS)), broadcast_if_small
    )
    return joined.where(findings_col.isNull()).drop(findings_col)


def _left_join_findings(
    docs: DataFrame, findings: DataFrame, apply_hint: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Column]:
    col_name = "found"
    while col_name in map(str.lower, docs.columns):
        col_name += "_"
    findings_col = col(col_name)
    join_condition = col("doc_id").eqNullSafe(findings_col["doc_id"]) & (
        xxhash64("text") == findings_col["digest"]
    )
    return (
        docs.join(
            apply_hint(findings.select(struct("*").alias(col_name))),
            join_condition,
            "left",
        ),
        findings_col,
    )
