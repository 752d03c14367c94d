"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadmill.runtime import create_metadata_df

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "digest",
    "Found",
    "found_",
    "spans",
    "words",
    "fingerprint",
    "ids",
    "lines",
    "a.b",
]


def make_corpus(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    """Create a multi-partition corpus with extra columns whose values are their own names."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    docs = create_metadata_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_collect_texts(docs: DataFrame) -> list[tuple]:
    """Assert that the extra columns are unchanged, then return the sorted (doc_id, text) pairs."""
    assert docs.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = docs.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return sorted(
        (row[:2] for row in rows),
        key=lambda row: (row[0] is None, row[0], row[1] or ""),
    )


def make_unique_text(seed: int, n_words: int) -> str:
    """Generate deterministic random words that are effectively unique to `seed`."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
