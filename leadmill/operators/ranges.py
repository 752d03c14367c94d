"""Range partitioning of rows by a sort key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    when,
)

from leadmill.functions.literals import nested_literal

_SAMPLES_PER_RANGE = 100
_MAX_SAMPLES = 2_000_000


def build_range_id(
    df: DataFrame, sort_key: Column, row_count: float, rows_per_range: float
) -> tuple[Column, int]:
    """Return an expression for the 0-based range id of `sort_key`, and the number of ranges.

    Boundaries are evenly spaced values from a bounded sample, and rows are assigned to ranges by
    binary search. Unlike `repartitionByRange`, this samples only the columns of `sort_key` and is
    deterministic across evaluations. `row_count` may be an estimate.
    """
    fraction = min(
        1.0, _SAMPLES_PER_RANGE / rows_per_range, _MAX_SAMPLES / max(row_count, 1)
    )
    stride = max(1, round(rows_per_range * fraction))
    sorted_sample = sort_array(collect_list(sort_key))
    boundaries_df = df.sample(fraction, seed=0).select(
        F.filter(sorted_sample, lambda _, i: (i % stride == 0) & (i > 0)).alias(
            "borders"
        )
    )
    boundaries_json, num_boundaries = boundaries_df.select(
        to_json("borders"), size("borders")
    ).first()
    boundaries = from_json(
        lit(boundaries_json), boundaries_df.schema["borders"].dataType
    )
    return search_sorted(sort_key, boundaries, num_boundaries), num_boundaries + 1


def search_sorted(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `value`, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)]
    return aggregate(nested_literal(steps, "array<int>"), lit(0), advance)
