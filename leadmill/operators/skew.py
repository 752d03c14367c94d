"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from leadmill.functions.literals import map_literal
from leadmill.runtime import MAX_BROADCAST_BYTES, estimate_input_bytes, get_task_count

# Keys with fewer rows than this are not worth salting.
HOT_ROWS_SETTING = "spark.leadmill.hotKeyMinRows"
DEFAULT_HOT_ROWS = 20_000

# Expected sample count for the smallest hot key, high enough that sampling does not miss it.
_MIN_SAMPLE_HITS = 50
# Salt buckets are smaller than a task, so two in the same partition do not cause a straggler.
_SALT_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys that hold more than one task's share of the rows.

    Keys are identified by hash. Splitting a key never changes the result, so hash collisions and
    inaccurate estimates do not affect correctness.
    """

    keys: Sequence[str]
    pieces_by_hash: dict[int, int]
    rows_per_piece: float

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def rows(self) -> float:
        """Estimated total row count of all hot keys."""
        return sum(self.pieces_by_hash.values()) * self.rows_per_piece

    @property
    def key_hash(self) -> Column:
        return xxhash64(*self.keys)

    @property
    def is_hot(self) -> Column:
        return self.key_hash.isin(list(self.pieces_by_hash))

    @property
    def pieces(self) -> Column:
        """Number of salt buckets for the row's key."""
        buckets_by_hash = map_literal(self.pieces_by_hash, "bigint", "bigint")
        return when(self.is_hot, buckets_by_hash[self.key_hash]).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str], paired: bool = False) -> HotKeys:
    """Estimate the hot keys from a sample. By definition, there are no more hot keys than tasks.

    Set `paired` for self-joins, where a key's load is the square of its row count.
    """
    spark = df.sparkSession
    num_tasks = get_task_count(spark)
    exponent = 2 if paired else 1
    min_load = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(1.0, _MIN_SAMPLE_HITS / min_load ** (1 / exponent))
    top_keys_df = (
        df.sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .count()
        .orderBy(desc("count"), asc_nulls_first("key_hash"))
        .limit(num_tasks + 1)
    )
    row_counts = {key_hash: hits / fraction for key_hash, hits in top_keys_df.collect()}
    other_rows = row_counts.pop(None, 0) - sum(row_counts.values())
    loads = {
        key_hash: row_count**exponent for key_hash, row_count in row_counts.items()
    }
    load_per_task = (other_rows + sum(loads.values())) / num_tasks
    rows_per_bucket = max(load_per_task / _SALT_BUCKETS_PER_TASK, 1.0)
    buckets_by_hash = {
        key_hash: ceil(load / rows_per_bucket)
        for key_hash, load in loads.items()
        if load >= max(min_load, load_per_task)
    }
    return HotKeys(keys, buckets_by_hash, rows_per_bucket)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates any key skew in `left`.

    Left rows with a hot key are salted by a hash of `spread_by`, and only right rows with a hot key
    are replicated across the salt buckets. Spark's adaptive skew handling does not cover this case
    when the right side is itself an aggregate on the join key.

    Pass `hot` if the keys can be estimated from something cheaper to compute than `left`. Set
    `fans_out` if a left row may match very many rows, since Spark sizes tasks by their input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched right rows")
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in on):
        raise TypeError(
            "both sides need the same key types, or hot keys would hash differently"
        )
    if hot is None:
        hot = find_hot_keys(left, on)
    if not hot:
        return left.join(right, list(on), how)
    salted_df = left.withColumn("_piece", pmod(xxhash64(*spread_by), hot.pieces))
    replicated_df = right.withColumn(
        "_piece", explode(sequence(lit(0), hot.pieces - 1))
    )
    if fans_out:
        salted_df = salted_df.repartition(
            get_task_count(left.sparkSession), *on, "_piece"
        ).hint("merge")
    return salted_df.join(replicated_df, [*on, "_piece"], how).drop("_piece")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Left join a stored table, broadcasting it if its files are small, else salting hot keys."""
    if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(on), "left")
    return skew_join(df, lookup_df, on, "left", spread_by=spread_by)
