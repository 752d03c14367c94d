"""Exact similarity self-join for strings within an edit distance of two.

The shorter string of a pair is split into five segments. Two edits affect at most two of them, so
the other three appear unchanged in the longer string, at offsets derived from the two lengths.
Strings are joined on a hash of those three segments, and only these candidate pairs are compared.
This is the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (2011), with longer signatures.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from leadmill.functions.literals import nested_literal
from leadmill.operators.skew import find_hot_keys, skew_join

MAX_EDITS = 2
_SEGMENTS = 5


def _edit_patterns() -> list[dict[str, int]]:
    """List the segment pairs that may differ, with their length deltas in the longer string."""
    patterns = []
    for first, second in combinations(range(_SEGMENTS), 2):
        if second == first + 1:
            length_deltas = [(0, 0), (0, 1), (0, 2)]
        else:
            length_deltas = [(0, 0), (0, 1), (1, 0), (1, 1), (1, -1), (-1, 1)]
        patterns += [
            {
                "first": first,
                "second": second,
                "first_growth": first_delta,
                "second_growth": second_delta,
            }
            for first_delta, second_delta in length_deltas
        ]
    return patterns


def find_similar_strings(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return pairs of distinct strings with equal `keys` that are within `MAX_EDITS` edits.

    Each pair is returned once, as `shorter`, `longer` and their `distance`. The strings in `df`
    must be unique per key.
    """
    patterns = _edit_patterns()
    unshifted_patterns = [
        p for p in patterns if p["first_growth"] == p["second_growth"] == 0
    ]
    shorter_df = _build_signatures(
        df, keys, text_col, unshifted_patterns
    ).withColumnRenamed(text_col, "shorter")
    longer_df = _build_signatures(df, keys, text_col, patterns).withColumnRenamed(
        text_col, "longer"
    )

    def sort_key(name: str) -> Column:
        return struct(length(name).alias("length"), col(name).alias("text"))

    join_keys = [*keys, "signature"]
    hot_keys = find_hot_keys(shorter_df, join_keys, paired=True)
    return (
        skew_join(
            longer_df,
            shorter_df,
            join_keys,
            spread_by=["longer"],
            hot=hot_keys,
            fans_out=True,
        )
        .where(sort_key("shorter") < sort_key("longer"))
        .withColumn("distance", levenshtein("shorter", "longer", MAX_EDITS))
        .where(col("distance") > 0)
        .select(*keys, "shorter", "longer", "distance")
        .distinct()
    )


def _build_signatures(
    df: DataFrame, keys: Sequence[str], text_col: str, patterns: list[dict[str, int]]
) -> DataFrame:
    patterns_schema = (
        "array<struct<first: int, second: int, first_growth: int, second_growth: int>>"
    )
    value = col(text_col)
    first = col("first")
    second = col("second")
    first_delta = col("first_growth")
    total_delta = first_delta + col("second_growth")
    shorter_length = col("_length") - total_delta

    def offset(segment: Column) -> Column:
        return (segment * shorter_length / _SEGMENTS).cast("int")

    signature = xxhash64(
        shorter_length,
        first,
        second,
        substr(value, lit(1), offset(first)),
        substr(
            value,
            offset(first + 1) + first_delta + 1,
            offset(second) - offset(first + 1),
        ),
        substr(value, offset(second + 1) + total_delta + 1),
    )
    return (
        df.withColumn("_length", length(text_col))
        .select("*", inline(nested_literal(patterns, patterns_schema)))
        .where(shorter_length >= 0)
        .select(*keys, text_col, signature.alias("signature"))
    )
