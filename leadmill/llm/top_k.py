"""Exact maximum inner product search by branch and bound in a ball tree per shard.

No vector in a ball scores more than <query, centre> + |query| * radius (Ram and Gray, "Maximum
Inner-Product Search Using Cone Trees", 2012). A task takes one shard and one block of queries,
visits the balls in the order of that bound, and prunes a ball for every query whose current kth
score exceeds the bound.

The kth scores are also shared between shards. Shards are searched in waves that grow fourfold, and
each wave uses the kth scores from all earlier waves as its initial thresholds. A query therefore
returns a small multiple of k rows per wave, instead of k rows per shard.
"""

from heapq import heappop, heappush
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from leadmill.llm.batches import group_indices_from_sizes, places
from leadmill.llm.corpus import store
from leadmill.runtime import create_metadata_df

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 2_048
ROWS_PER_LEAF = 128

_MATCHES_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH_FACTOR = 4
_INT64_INFO = np.iinfo(np.int64)
# Bounds are widened by this fraction of |query| * |vector|, far more than any rounding error.
_BOUND_TOLERANCE = 1e-9


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["Ball", ...]


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    shard_rows: int = ROWS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all of them if there are fewer.

    Both inputs have a `vec_id` and an integer `vector`. The result has `query_id`, a 1-based `rank`,
    `vec_id` and the exact `score`, which is clamped to the long range. Ties go to the smaller
    `vec_id`. With `exclude_self`, a query skips the candidate with the same id.

    Rows with a null id, a null vector or a null component are ignored. Duplicate ids are
    deduplicated by keeping the greatest vector. Shorter vectors are treated as zero-padded. Empty
    input gives empty output.
    """
    queries = store(_get_valid_vectors(queries))
    candidates = store(_get_valid_vectors(candidates))
    num_blocks = max(1, ceil(queries.count() / block_queries))
    num_shards = max(1, ceil(candidates.count() / shard_rows))
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )
    queries = queries.select(
        col("vec_id").alias("query_id"),
        col("vector").alias("query"),
        pmod(xxhash64("vec_id"), lit(num_blocks)).alias("block"),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")

    top_k = create_metadata_df(queries.sparkSession, [], f"{_MATCHES_SCHEMA}, rank int")
    next_shard = 0
    while next_shard < num_shards:
        wave = range(
            next_shard, min(num_shards, max(1, next_shard * _WAVE_GROWTH_FACTOR))
        )
        thresholds = top_k.where(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        queries_with_thresholds = queries.join(thresholds, "query_id", "left")
        matches = _search_wave(
            queries_with_thresholds, candidates, wave, num_blocks, k, exclude_self
        )
        ranked = matches.union(top_k.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k = store(ranked.where(col("rank") <= k))
        next_shard = wave.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def build_ball_tree(
    points: np.ndarray, rows: np.ndarray, leaf_rows: int = ROWS_PER_LEAF
) -> Ball:
    """Build a ball tree by recursively splitting rows between two distant pivots until they fit a leaf.

    Each side gets at least a tenth of the rows, so the tree stays shallow even for identical vectors.
    """
    members = points[rows]
    centre = members.mean(axis=0)
    distances = np.linalg.norm(members - centre, axis=1)
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(rows) <= leaf_rows:
        return Ball(centre, radius, rows, ())
    pivot_a = members[distances.argmax()]
    pivot_b = members[np.linalg.norm(members - pivot_a, axis=1).argmax()]
    projections = (members - (pivot_a + pivot_b) / 2) @ (pivot_a - pivot_b)
    min_child_rows = ceil(len(rows) / 10)
    split_index = np.clip(
        np.count_nonzero(projections < 0), min_child_rows, len(rows) - min_child_rows
    )
    splits = np.split(rows[np.argsort(projections, kind="stable")], [split_index])
    return Ball(
        centre,
        radius,
        rows,
        tuple(build_ball_tree(points, split, leaf_rows) for split in splits),
    )


def iter_candidate_leaves(tree: Ball, queries: np.ndarray, thresholds: np.ndarray):
    """Yield each leaf's rows with the indices of the queries not pruned for it, highest bounds first.

    The caller raises `thresholds` in place as it finds better rows, pruning the remaining traversal.
    """
    norms = np.linalg.norm(queries, axis=1)
    tiebreak = count()
    heap = [
        (
            0.0,
            next(tiebreak),
            tree,
            np.arange(len(queries)),
            np.full(len(queries), np.inf),
        )
    ]
    while heap:
        _, _, ball, active, bounds = heappop(heap)
        active = active[bounds >= thresholds[active]]
        if not len(active):
            continue
        if not ball.children:
            yield ball.rows, active
        for child in ball.children:
            bounds = queries[active] @ child.centre + norms[active] * child.radius
            bounds = np.maximum(bounds, _INT64_INFO.min)
            heappush(heap, (-bounds.mean(), next(tiebreak), child, active, bounds))


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return df.where(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_wave(
    queries: DataFrame,
    candidates: DataFrame,
    wave: range,
    num_blocks: int,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Search every shard in the wave with every block of queries."""

    def explode_range(values: range):
        return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    wave_queries = queries.withColumn("shard", explode_range(wave))
    wave_candidates = candidates.where(col("shard").between(wave[0], wave[-1]))
    wave_candidates = wave_candidates.withColumn(
        "block", explode_range(range(num_blocks))
    )
    cogrouped = wave_queries.groupBy("shard", "block").cogroup(
        wave_candidates.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(search, _MATCHES_SCHEMA)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top k rows in a shard, among those scoring at least the query's `floor`."""
    query_ids = block["query_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    queries = _to_matrix(block["query"])
    vectors = _to_matrix(shard["vector"])
    num_dims = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :num_dims]
    vectors = vectors[:, :num_dims]
    float_queries = queries.astype(float)
    float_vectors = vectors.astype(float)
    # Integer arithmetic in doubles is exact as long as no sum can exceed 2**53.
    if (
        np.abs(float_queries).max(initial=0)
        * np.abs(float_vectors).max(initial=0)
        * num_dims
        < 2**53
    ):
        queries, vectors = float_queries, float_vectors
    else:
        queries = queries.astype(object)
        vectors = vectors.astype(object)

    thresholds = block["floor"].fill_null(_INT64_INFO.min).to_numpy().copy()
    buffer = [np.empty((3, 0), np.int64)]
    num_buffered = 0
    if len(shard):
        tree = build_ball_tree(float_vectors, np.arange(len(shard)))
        for rows, active in iter_candidate_leaves(tree, float_queries, thresholds):
            scores = (
                (queries[active] @ vectors[rows].T)
                .clip(_INT64_INFO.min, _INT64_INFO.max)
                .astype(np.int64)
            )
            is_match = scores >= thresholds[active, None]
            if exclude_self:
                is_match &= query_ids[active, None] != vec_ids[rows]
            query_idx, row_idx = np.nonzero(is_match)
            buffer.append(
                np.stack(
                    [
                        active[query_idx],
                        vec_ids[rows[row_idx]],
                        scores[query_idx, row_idx],
                    ]
                )
            )
            if (num_buffered := num_buffered + len(row_idx)) >= k * len(active) // 2:
                buffer = [_keep_top_k(np.hstack(buffer), k, thresholds)]
                num_buffered = 0
    query_idx, matched_ids, scores = _keep_top_k(np.hstack(buffer), k, thresholds)
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": matched_ids, "score": scores}
    )


def _keep_top_k(matches: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top k (query, id, score) columns per query and raise `thresholds` to the kth scores."""
    matches = matches[:, np.lexsort([matches[1], ~matches[2], matches[0]])]
    ranks = places(np.bincount(matches[0])) + 1
    thresholds[matches[0, ranks == k]] = matches[2, ranks == k]
    return matches[:, ranks <= k]


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), sizes.max(initial=0)), np.int64)
    matrix[group_indices_from_sizes(sizes), places(sizes)] = lists.flatten().to_numpy()
    return matrix
