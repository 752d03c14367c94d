from random import Random

import numpy as np
import pytest

from leadmill.llm.jobs import nearest_embeddings
from leadmill.llm.top_k import (
    build_ball_tree,
    iter_candidate_leaves,
    top_k_inner_products,
)
from leadmill.runtime import create_metadata_df
from tests.support import assert_matches_sql, collect_sorted_rows


def make_vectors_df(spark, rows):
    extended_rows = [(*row, "extra", "extra") for row in rows]
    return create_metadata_df(
        spark,
        extended_rows,
        "vec_id long, vector array<long>, shard string, score string",
    )


def test_sample_embeddings_match_sql(spark, tables):
    assert_matches_sql(nearest_embeddings(spark, tables), "nearest_embeddings", tables)


@pytest.mark.parametrize("shard_rows, block_queries", [(10_000, 1_000), (40, 16)])
def test_ties_and_duplicates_match_brute_force(spark, shard_rows, block_queries):
    rng = Random(0)
    rows = [
        (i, [1, 1, 1] if i % 3 == 0 else rng.choices(range(-2, 3), k=3))
        for i in range(700)
    ]
    expected = []
    for query_id, query in rows[::20]:
        scores = sorted((-int(np.dot(query, v)), i) for i, v in rows if i != query_id)
        expected += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)
        ]
    result_df = top_k_inner_products(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        7,
        True,
        shard_rows,
        block_queries,
    )
    assert collect_sorted_rows(result_df) == expected


def test_ball_tree_prunes_distant_clusters():
    rng = np.random.default_rng(0)
    points = np.repeat(np.eye(8) * 100, 64, axis=0) + rng.normal(size=(512, 8))
    tree = build_ball_tree(points, np.arange(512), leaf_rows=16)
    leaves = iter_candidate_leaves(tree, points[:1], np.array([9_000]))
    visited = np.concatenate([rows for rows, _ in leaves])
    assert set(visited) >= set(range(64)) and len(visited) <= 160


def test_handles_null_ragged_and_overflowing_vectors(spark):
    large_value = 2**40 + 1
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    rows += [(6, [0, large_value]), (7, [0, -(2**62)])]
    result_df = top_k_inner_products(
        make_vectors_df(spark, [(1, [1, 2**20 + 1]), (9, None)]),
        make_vectors_df(spark, rows),
        9,
    )
    scores = [
        (6, large_value * (2**20 + 1)),
        (1, 2**21 + 3),
        (2, 3),
        (3, 0),
        (7, -(2**63)),
    ]
    assert collect_sorted_rows(result_df) == [
        (1, rank, *pair) for rank, pair in enumerate(scores, 1)
    ]


def test_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [-0.01, 1.0]),
        (1, [1.0, 0.5]),
        (2, [float("nan"), 1.0]),
        (20, [float("inf"), 1.0]),
    ]
    rows += [(3, [None, 1.0]), (40, None)]
    df = create_metadata_df(spark, rows, "vec_id long, embedding array<float>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, -64 + 64 * 32)
    ]


def test_empty_inputs(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_k_inner_products(non_empty_df, empty_df, 3).count() == 0
    assert top_k_inner_products(empty_df, non_empty_df, 3).count() == 0
