"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    struct,
    xxhash64,
)

from leadmill.functions.literals import quoted
from leadmill.runtime import MAX_BROADCAST_BYTES, estimate_input_bytes, materialize

_BLOCK_KEY = ["_file", "_block"]


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest `order_by` for each key, optionally with the key's row count.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key,
    regardless of skew, and streaming DataFrames are supported. Select the needed columns first.
    """
    value_cols = [quoted(name) for name in rows.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    return (
        rows.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), struct(*order_by)).alias("_row"),
            *[count("*").alias(name) for name in count_cols],
        )
        .select(*keys, "_row.*", *count_cols)
    )


def latest_per_key_in_files(
    scan: DataFrame, keys: Sequence[str], order_by: Sequence[str], *payload_cols: str
) -> DataFrame:
    """Return `keys`, `order_by` and large `payload_cols` of the latest row per key in a Parquet scan.

    `latest_per_key` sorts whole rows, and nested rows expand to many times their on-disk size. This
    sorts only the keys, the ordering columns and each row's position in its file. A bitmask of the
    selected positions then filters a second scan. `scan` may be filtered, but not joined or
    aggregated.
    """
    indexed_rows = scan.select(
        *keys,
        *order_by,
        *payload_cols,
        xxhash64("_metadata.file_path").alias("_file"),
        expr("_metadata.row_index div 64").alias("_block"),
        expr("shiftleft(1L, int(_metadata.row_index % 64))").alias("_bit"),
    )
    latest_positions = latest_per_key(
        indexed_rows.select(*keys, *order_by, *_BLOCK_KEY, "_bit"), keys, order_by
    )
    bitmasks = materialize(
        latest_positions.groupBy(*_BLOCK_KEY).agg(bit_or("_bit").alias("_chosen"))
    )
    # Avoid a sort-merge join, which would sort the large rows anyway.
    join_hint = (
        "broadcast"
        if estimate_input_bytes(bitmasks) <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    return (
        indexed_rows.join(bitmasks.hint(join_hint), _BLOCK_KEY)
        .where(col("_chosen").bitwiseAND(col("_bit")) != 0)
        .select(*keys, *order_by, *payload_cols)
    )


def require_unique(
    rows: DataFrame, keys: Sequence[str], expected_rows: int | None = None
) -> None:
    """Raise ValueError on duplicate keys, or if the row count is not `expected_rows` (when given)."""
    row_count, key_count = rows.agg(count("*"), count_distinct(struct(*keys))).first()
    if row_count != key_count:
        raise ValueError(
            f"{row_count} rows hold only {key_count} values of {', '.join(keys)}"
        )
    if expected_rows not in (None, row_count):
        raise ValueError(f"expected {expected_rows} rows, found {row_count}")
