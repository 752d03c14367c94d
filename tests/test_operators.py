"""Test the generic operators against standard windows, joins and brute force on synthetic data."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lag, last

from leadmill.operators.components import connected_components
from leadmill.operators.dedupe import latest_per_key, require_unique
from leadmill.operators.ordered import OrderedGroups
from leadmill.operators.similarity import find_similar_strings
from leadmill.operators.skew import find_hot_keys, skew_join
from leadmill.runtime import create_metadata_df
from tests.support import brute_force_components, collect_sorted_rows


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 900 rows: a third with one hot key, a third with a null key, the rest over 50 keys."""
    rng = random.Random(3)
    rows = [
        (
            ["hot", None, f"k{position % 50}"][position % 3],
            position,
            rng.choice([None, None, 1, 5, 9]),
        )
        for position in range(900)
    ]
    return create_metadata_df(spark, rows, "key string, place int, value int")


def test_split_groups_match_standard_window_functions(skewed, small_keys_are_hot):
    value = col("value")
    groups = OrderedGroups.of(skewed, ["key"], ["place"])
    forward = groups.lag(a=value).running_sum(b=value).fill_forward(c=value)
    backward = groups.lead(a=value).remaining_sum(b=value).fill_backward(c=value)

    for result, direction in ((forward, asc), (backward, desc)):
        window = Window.partitionBy("key").orderBy(direction("place"))
        expected_cols = [
            f.over(window) for f in (lag(value), F.sum(value), last(value, True))
        ]
        assert collect_sorted_rows(result.rows) == collect_sorted_rows(
            skewed.select("*", *expected_cols)
        )


def test_hot_groups_are_split_into_small_blocks(skewed, small_keys_are_hot):
    groups = OrderedGroups.of(skewed, ["key"], ["place"])
    block_sizes = [
        row["count"] for row in groups.split.groupBy("key", "_block").count().collect()
    ]
    assert sum(block_sizes) == 600
    assert max(block_sizes) < 60


def test_groups_are_not_split_without_hot_keys(skewed):
    assert OrderedGroups.of(skewed, ["key"], ["place"]).split is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, skewed, small_keys_are_hot, how):
    right_df = create_metadata_df(
        spark, [("hot", 1), ("hot", 2), ("k2", 3), (None, 4)], "key string, n int"
    )
    assert find_hot_keys(skewed, ["key"])
    joined_df = skew_join(skewed, right_df, ["key"], how, spread_by=["place"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )


def test_skew_join_rejects_mismatched_key_types(skewed):
    bigint_key_df = skewed.select(col("place").cast("bigint"))
    with pytest.raises(TypeError):
        skew_join(skewed, bigint_key_df, ["place"], spread_by=["key"])


def test_latest_per_key_keeps_whole_row_including_nulls(spark):
    df = create_metadata_df(
        spark, [(1, 1, "old"), (1, 2, None), (2, 1, "only")], "k int, v int, t string"
    )
    assert collect_sorted_rows(latest_per_key(df, ["k"], ["v"], count_as="n")) == [
        (1, 2, None, 2),
        (2, 1, "only", 1),
    ]
    with pytest.raises(ValueError, match="3 rows hold only 2"):
        require_unique(df, ["k"])


def test_connected_components_on_chain_star_and_random_graphs(
    spark, small_keys_are_hot
):
    rng = random.Random(5)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(300)] + [("loop", "loop")]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(200)]
    labels_df = connected_components(
        create_metadata_df(spark, edges, "a string, b string"), 40
    )

    nodes_by_component = defaultdict(set)
    for node, component in labels_df.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        brute_force_components(edges).values()
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        create_metadata_df(spark, [], "a string, b string")
    ).isEmpty()


def test_find_similar_strings_returns_exactly_the_pairs_within_two_edits(
    spark, small_keys_are_hot
):
    rng = random.Random(7)
    words = {"".join(rng.choices("аб🙂", k=rng.randint(1, 7))) for _ in range(120)}
    for _ in range(150):
        letters = list("иванова анна")
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(letters))
            letters[position : position + rng.randint(0, 1)] = rng.choice(["", "ы"])
        words.add("".join(letters))

    df = create_metadata_df(spark, [(1, word) for word in words], "k int, word string")
    actual = find_similar_strings(df, ["k"], "word").collect()
    pairs = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(words), 2))
    expected = [pair for pair in pairs if pair[2] <= 2]
    assert (
        sorted((*sorted([r.shorter, r.longer]), r.distance) for r in actual) == expected
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]
