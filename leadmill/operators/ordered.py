"""Skew-tolerant window functions.

A standard window processes each group in a single task. Here that applies only to non-skewed
groups. A hot key's rows are range-partitioned into blocks, the window is evaluated per block, and
one summary row per block propagates the result across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from leadmill.operators.ranges import build_range_id
from leadmill.operators.skew import find_hot_keys
from leadmill.runtime import materialize


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class _BlockScan:
    """A window function decomposed for block-wise evaluation.

    `within` evaluates the window inside a block, `summary` aggregates a block to one value,
    `across` aggregates the summaries of the preceding blocks, and `merge` combines that carry-over
    with a row's block-local result.
    """

    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column, Callable], Column]
    across: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    result: Callable[[Column], Column] = lambda value: value


_SUM_SCAN = _BlockScan(
    within=lambda value, window: F.sum(value).over(_cumulative_window(window)),
    summary=lambda value, sort_key, last_by: F.sum(value),
    across=F.sum,
    merge=lambda local, carry: coalesce(local + carry, local, carry),
)
_LAST_NON_NULL_SCAN = _BlockScan(
    within=lambda value, window: last(value, ignorenulls=True).over(
        _cumulative_window(window)
    ),
    summary=lambda value, sort_key, last_by: last_by(
        value, when(value.isNotNull(), sort_key)
    ),
    across=lambda summary: last(summary, ignorenulls=True),
    merge=coalesce,
)
# Wrap values in single-element arrays to distinguish a null value from a missing adjacent row.
_LAG_SCAN = _BlockScan(
    within=lambda value, window: F.lag(array(value)).over(window),
    summary=lambda value, sort_key, last_by: last_by(array(value), sort_key),
    across=last,
    merge=coalesce,
    result=lambda wrapped: get(wrapped, 0),
)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    The window methods take `new_column=expression` pairs and return a new instance. Chained calls
    shuffle the rows only once.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    split: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group `df` by `keys`. Pass `sized_like` to sample group sizes from a cheaper input."""
        hot_keys = find_hot_keys(df if sized_like is None else sized_like, keys)
        if not hot_keys:
            return cls(keys, order_by, df)
        hot_df = materialize(df.where(hot_keys.is_hot))
        sort_key = struct(hot_keys.key_hash.alias("key_hash"), *order_by)
        block_id, _ = build_range_id(
            hot_df, sort_key, hot_keys.rows, hot_keys.rows_per_piece
        )
        return cls(
            keys,
            order_by,
            df.where(~hot_keys.is_hot),
            hot_df.withColumn("_block", block_id),
        )

    @property
    def rows(self) -> DataFrame:
        if self.split is None:
            return self.whole
        return self.whole.unionByName(self.split.drop("_block"))

    def where(self, condition: Column) -> "OrderedGroups":
        split_df = None if self.split is None else self.split.where(condition)
        return replace(self, whole=self.whole.where(condition), split=split_df)

    def lag(self, **columns: Column) -> "OrderedGroups":
        """Add the previous row's values, or null for the first row."""
        return self._scan(_LAG_SCAN, columns, asc)

    def lead(self, **columns: Column) -> "OrderedGroups":
        """Add the next row's values, or null for the last row."""
        return self._scan(_LAG_SCAN, columns, desc)

    def running_sum(self, **columns: Column) -> "OrderedGroups":
        """Add cumulative sums from the first row through the current row."""
        return self._scan(_SUM_SCAN, columns, asc)

    def remaining_sum(self, **columns: Column) -> "OrderedGroups":
        """Add reverse cumulative sums from the current row through the last row."""
        return self._scan(_SUM_SCAN, columns, desc)

    def fill_forward(self, **columns: Column) -> "OrderedGroups":
        """Forward-fill with the nearest non-null values at or before the current row."""
        return self._scan(_LAST_NON_NULL_SCAN, columns, asc)

    def fill_backward(self, **columns: Column) -> "OrderedGroups":
        """Backfill with the nearest non-null values at or after the current row."""
        return self._scan(_LAST_NON_NULL_SCAN, columns, desc)

    def numbered(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within each group as a bigint."""
        return self.running_sum(**{name: lit(1)})

    def _scan(
        self, scan: _BlockScan, columns: dict[str, Column], direction: Callable
    ) -> "OrderedGroups":
        def apply_window(df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(direction, self.order)
            )
            return df.withColumns(
                {name: scan.within(value, window) for name, value in columns.items()}
            )

        whole_df = apply_window(self.whole, *self.keys).withColumns(
            {name: scan.result(col(name)) for name in columns}
        )
        if self.split is None:
            return replace(self, whole=whole_df)

        # Safe to broadcast: one row per block and hot key, both bounded by the number of tasks.
        carry_df = broadcast(self._carried(scan, columns, direction))
        joined_df = (
            apply_window(self.split, *self.keys, "_block")
            .withColumn("_group", struct(*self.keys, "_block"))
            .join(carry_df, "_group", "left")
        )
        merged_cols = {
            name: scan.result(scan.merge(col(name), col(f"_carried_{name}"))).cast(
                whole_df.schema[name].dataType.simpleString()
            )
            for name in columns
        }
        split_df = joined_df.withColumns(merged_cols).select(
            *whole_df.columns, "_block"
        )
        return replace(self, whole=whole_df, split=split_df)

    def _carried(
        self, scan: _BlockScan, columns: dict[str, Column], direction: Callable
    ) -> DataFrame:
        """Compute each block's carry-over from the blocks that precede it in scan order."""
        last_by = max_by if direction is asc else min_by
        sort_key = struct(*self.order)
        summaries_df = self.split.groupBy(*self.keys, "_block").agg(
            *[
                scan.summary(value, sort_key, last_by).alias(name)
                for name, value in columns.items()
            ]
        )
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("_block"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return summaries_df.select(
            struct(*self.keys, "_block").alias("_group"),
            *[
                scan.across(col(name)).over(preceding_blocks).alias(f"_carried_{name}")
                for name in columns
            ],
        )
