"""Connected components by local contraction.

Each iteration contracts the edges within a partition into local components, then links the local
components that share a node, leaving a smaller graph for the next iteration. A local component is
labelled by its node with the lowest hash. The hash is reseeded in each iteration, so even long
chains shrink by a constant factor per iteration. See Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from leadmill.operators.skew import find_hot_keys, skew_join
from leadmill.runtime import materialize, get_task_count

EDGES_PER_TASK = 1_000_000


def assign_components(
    vertices: DataFrame,
    edges: DataFrame,
    order_by: list[str],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `lowest`, the first vertex of each row's component by `order_by`, and the component `size`.

    `vertices` has one row per string `node`; `edges` links two such nodes as `a` and `b`. An
    isolated vertex forms its own component.
    """
    labelled = materialize(
        vertices.join(
            connected_components(edges, edges_per_task), "node", "left"
        ).withColumn("component", coalesce("component", "node"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min(struct(*order_by)).alias("lowest"), F.count("*").alias("size")
    )
    return skew_join(labelled, component_stats, ["component"], spread_by=["node"]).drop(
        "component"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative node of its `component`.

    Nodes are strings or integers. No task holds more than about `edges_per_task` edges at a time,
    regardless of component size.
    """
    edges = materialize(edges.select("a", "b"))
    num_partitions = max(
        get_task_count(edges.sparkSession), ceil(edges.count() / edges_per_task)
    )
    label_stack = []
    for seed in count():
        node_roots = _contract_edges(edges, num_partitions, edges_per_task, seed)
        label_stack.append(
            node_roots.select("node", array_min("roots").alias("component"))
        )
        edges = node_roots.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        )
        edges = edges.where(col("a") != col("b")).distinct()
        num_partitions = ceil(edges.count() / edges_per_task)
        if num_partitions == 0:
            break

    labels = label_stack.pop()
    while label_stack:
        previous_labels = label_stack.pop()
        label_mapping = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        hot_keys = find_hot_keys(previous_labels, ["component"])
        joined = skew_join(
            previous_labels,
            label_mapping,
            ["component"],
            "left",
            spread_by=["node"],
            hot=hot_keys,
        )
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _contract_edges(
    edges: DataFrame, num_partitions: int, edges_per_task: int, seed: int
) -> DataFrame:
    """Return the `roots` of each node's local components, at most one per task.

    Edges are range-partitioned by their higher-ranked endpoint first. This colocates a node with
    its lower-ranked neighbours while still splitting high-degree nodes. Partitions are sorted so
    that a retried task produces the same local components.
    """
    sort_keys = [greatest("rank_a", "rank_b"), least("rank_a", "rank_b")]
    ranked = edges.select(
        "a",
        "b",
        xxhash64(lit(seed), "a").alias("rank_a"),
        xxhash64(lit(seed), "b").alias("rank_b"),
    )
    node_type = dict(edges.dtypes)["a"]
    # The last iteration fits in a single task, so it needs no range partitioning.
    partitioned = (
        ranked.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions > 1
        else ranked.repartition(1)
    )
    local_roots = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        _make_partition_merger(edges_per_task), f"node {node_type}, root {node_type}"
    )
    return materialize(
        local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    )


def _make_partition_merger(edges_per_task: int):
    """Build the per-partition union-find as a closure, so executors need not import this package."""

    def find_roots(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        encoded = endpoints.combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[codes], 2)

        root = np.arange(len(ranks))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        nodes = encoded.dictionary.take(rank_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(root)})

    def merge_partition(batches):
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= 2 * edges_per_task:
                yield find_roots(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield find_roots(buffer)

    return merge_partition
