"""Near-duplicate detection using SimHash and a range join on a segment-popcount embedding.

Each fingerprint is split into segments, and the popcount of each segment is one coordinate of its
*point*. Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is
a lower bound on the Hamming distance between their fingerprints. A range join on the grid of points
generates all candidate pairs, which are then verified by exact Hamming distance.

Fingerprints and points are both deduplicated before the range join. Each grid cell therefore joins
only a few neighbouring points, regardless of the size of a near-duplicate group.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
)
from xxhash import xxh64_intdigest

from leadmill.llm.batches import apply_text_udf
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    store,
    select_keyed_texts,
    drop_flagged_documents,
)
from leadmill.operators.components import connected_components
from leadmill.operators.skew import find_hot_keys, skew_join

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
# With 32 segments, about 1 in 5e10 unrelated fingerprint pairs is within Manhattan distance 2. With
# 16 it is 1 in 3e6, so candidate pairs outnumber documents beyond a few million documents.
NUM_SEGMENTS = 32

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text's word shingles as a long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. Text shorter than a shingle is
    treated as one shingle; null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [
                _compute_simhash(text_bytes, shingle_words)
                for text_bytes in encoded_texts
            ],
            pa.int64(),
        )

    return apply_text_udf(text, fingerprint_batch, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `digest`, `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest `doc_id` in the connected component. Null and empty texts all have fingerprint 0, so
    they share a component. Rows with a null id are grouped normally but never supply the
    `component_id`. An empty input returns no rows. Fingerprinting is linear in text length.
    """
    fingerprints_df = store(
        select_keyed_texts(docs).select(
            *DOC_KEY_COLUMNS,
            simhash_fingerprint(col("text"), shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        find_hamming_pairs(distinct_df, max_distance, num_segments)
    )
    labelled_df = store(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids_df = store(
        labelled_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    mapping_df = skew_join(
        labelled_df, component_ids_df, ["component"], spread_by=["fingerprint"]
    )
    mapping_df = mapping_df.select("fingerprint", "component_id")
    groups_df = skew_join(
        fingerprints_df, mapping_df, ["fingerprint"], spread_by=["doc_id"]
    )
    return groups_df.select(*DOC_KEY_COLUMNS, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Duplicate rows of that document are all kept. Rows with a null id are kept only if every id in
    their group is null.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return drop_flagged_documents(
        docs, groups_df.where(~col("doc_id").eqNullSafe(col("component_id")))
    )


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each pair `a`, `b` of the distinct `fingerprint` values within `max_distance` bits once.

    Each point expands to about `(2 * num_segments) ** ceil(max_distance / 2)` cells, so use fewer
    segments for distances above 2. The result does not depend on `num_segments`.
    """
    embedded_df = fingerprints_df.select(
        segment_bit_counts(col("fingerprint"), num_segments).alias("point"),
        "fingerprint",
    )
    point_pairs_df = _range_join(
        embedded_df.select("point").distinct(), max_distance, num_segments
    )

    hot_keys = find_hot_keys(embedded_df, ["point"], paired=True)
    neighbors_df = skew_join(
        embedded_df, point_pairs_df, ["point"], spread_by=["fingerprint"], hot=hot_keys
    )
    probes_df = neighbors_df.selectExpr(
        "fingerprint as a", "other as point", "true as apart"
    ).union(embedded_df.selectExpr("fingerprint", "point", "false"))
    targets_df = embedded_df.withColumnRenamed("fingerprint", "b")
    candidates_df = skew_join(
        probes_df, targets_df, ["point"], spread_by=["a"], hot=hot_keys, fans_out=True
    )
    within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return candidates_df.where(
        within_distance & (col("apart") | (col("a") < col("b")))
    ).select("a", "b")


def segment_bit_counts(bits: Column, num_segments: int) -> Column:
    """Return a fingerprint's point as a packed long, with each segment replaced by its popcount."""
    if num_segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    width = 64 // num_segments
    counts = (
        shiftleft(
            bit_count(_extract_segment(bits, lit(shift), width)).cast("long"), shift
        )
        for shift in range(0, 64, width)
    )
    return reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _range_join(
    points_df: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return all pairs `point` < `other` within Manhattan distance `max_distance`.

    Any such pair shares a grid cell halfway between the two points, which serves as the join key.
    """
    left_df = _explode_neighbor_cells(points_df, (max_distance + 1) // 2, num_segments)
    right_df = _explode_neighbor_cells(
        points_df, max_distance // 2, num_segments
    ).withColumnRenamed("point", "other")
    joined_df = (
        left_df.hint("merge").join(right_df, "cell").where(col("point") < col("other"))
    )
    return store(joined_df.select("point", "other").distinct())


def _explode_neighbor_cells(
    points_df: DataFrame, radius: int, num_segments: int
) -> DataFrame:
    """Pair each `point` with every grid `cell` within Manhattan distance `radius`."""
    width = 64 // num_segments
    moves = [
        (0, 0),
        *((shift, delta) for shift in range(0, 64, width) for delta in (-1, 1)),
    ]
    shift, delta = col("move")[0], col("move")[1]
    count = _extract_segment(col("cell"), shift, width)
    xor_mask = call_function("shiftleft", count.bitwiseXOR(count + delta), shift)

    cells_df = points_df.select("point", col("point").alias("cell"))
    for step in range(radius):
        cells_df = (
            cells_df.withColumn("move", explode(lit([list(move) for move in moves])))
            .where((count + delta).between(0, width))
            .select("point", col("cell").bitwiseXOR(xor_mask).alias("cell"))
        )
        if step:
            cells_df = cells_df.distinct()
    return cells_df


def _extract_segment(bits: Column, shift: Column, width: int) -> Column:
    return call_function("shiftrightunsigned", bits, shift).bitwiseAND((1 << width) - 1)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(votes > 0).view(np.int64)[0])
