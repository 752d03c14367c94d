"""Remove blocks of lines that already appear in an earlier document, using pairwise patience diff.

Shared line hashes identify which documents overlap, and where. For a *rare* line, each document
containing it is paired with the previous one, which tracks a text across revisions. For a frequent
line, each document is paired with the first one. No line is ignored, yet a line found in a third of
the corpus produces only one candidate pair per document. Adjacent short lines may each occur in
different documents, so the shortest runs of them that are long enough to delete are hashed as
units too, as is each full text.

Each cluster of a pair's shared lines is sliced from both documents and aligned on line hashes. Only
blocks from that alignment are deleted. The texts are shuffled once, when the deletions are applied.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    forall,
    greatest,
    inline,
    lag,
    length,
    lit,
    regexp_count,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from leadmill.llm.batches import (
    flat_map_rows,
    offsets,
    group_indices_from_sizes,
    places,
)
from leadmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    store,
    select_keyed_texts,
    join_findings,
)
from leadmill.llm.spans import (
    merge_spans,
    filter_outside_spans,
    span,
    total_span_length,
)
from leadmill.operators.skew import find_hot_keys, skew_join

MIN_BLOCK_CHARS = 20
WORD_CHARS = 10
RARE_RUN_MAX_DOCS = 16
# Shared lines that are further apart than this are aligned separately.
MAX_GAP_LINES = 16

_LINE_WHITESPACE = " \t\r\f\v"
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def deduplicate_lines(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Remove duplicate blocks from each document, and drop documents left blank as a result.

    Null and empty texts are unchanged. See `find_duplicate_blocks` for what is deleted.
    """
    joined_df, duplicates = join_findings(
        docs, find_duplicate_blocks(docs, min_block_chars)
    )
    retained_df = joined_df.where(duplicates.isNull() | ~duplicates["emptied"])
    return retained_df.withColumn("text", _remove_duplicate_lines(duplicates)).drop(
        duplicates
    )


def line_dedup_report(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines` and `n_deleted` for every input row."""
    blocks_df = find_duplicate_blocks(docs, min_block_chars)
    joined_df, duplicates = join_findings(docs.select("doc_id", "text"), blocks_df)
    return joined_df.select(
        "doc_id",
        _remove_duplicate_lines(duplicates).alias("text"),
        coalesce(array_size(_split_lines()), lit(0)).cast("long").alias("n_lines"),
        total_span_length(duplicates["spans"]).alias("n_deleted"),
    )


def find_duplicate_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_run_max_docs: int = RARE_RUN_MAX_DOCS,
) -> DataFrame:
    """Return `doc_id`, `digest`, the line `spans` to delete, and `emptied` if no text would remain.

    Lines are trimmed before comparison. A run of lines that aligns with a document with a smaller
    id is deleted if it has at least `min_block_chars` characters or is the whole text. The threshold
    guards against coincidental matches. Words match by chance less often than symbols, so a line
    counts as at least `WORD_CHARS` per word. As a result, `Read more.` is deleted, while `}` or
    `Yes.` is deleted only as part of a block, however many documents contain it. Repeats within a
    single document are kept.

    `rare_run_max_docs` controls candidate pairing but does not change the result. Rows with the
    same id are not compared with each other, rows with a null id are ignored, and empty input gives
    empty output. The cost of a pair depends only on its shared regions, even for long documents.
    """
    hashed_df = store(_hash_document_lines(docs, min_block_chars))
    shared_runs_df = _find_shared_runs(_runs(hashed_df, min_block_chars))

    def slice_lines(field: str, prefix: str = "") -> Column:
        start = col(f"{prefix}start")
        end = col(f"{prefix}end")
        return F.slice("lines", start + 1, end - start)[field]

    later_columns = {"later": slice_lines("hash"), "sizes": slice_lines("size")}
    clusters_df = (
        _cluster_links(_link_runs_to_sources(shared_runs_df, rare_run_max_docs))
        .join(hashed_df, DOC_KEY_COLUMNS)
        .withColumns(later_columns)
    )
    sources_df = hashed_df.select(struct(*DOC_KEY_COLUMNS).alias("source"), "lines")
    hot_keys = find_hot_keys(shared_runs_df.select("origin.source"), ["source"])
    pairs_df = skew_join(
        clusters_df.drop("lines"),
        sources_df,
        ["source"],
        spread_by=DOC_KEY_COLUMNS,
        hot=hot_keys,
    ).select(
        *DOC_KEY_COLUMNS,
        "n_chars",
        "start",
        "links",
        *later_columns,
        slice_lines("hash", "source_").alias("earlier"),
    )

    def align_pair(
        doc_id, digest, n_chars, start, links, later, sizes, earlier
    ) -> Iterator[tuple]:
        min_chars = min(min_block_chars, n_chars)
        for block_start, block_end in find_aligned_blocks(
            later, earlier, sizes, min_chars, links
        ):
            yield doc_id, digest, start + block_start, start + block_end

    blocks_df = flat_map_rows(
        pairs_df, align_pair, "doc_id long, digest long, start int, end int"
    )
    spans = merge_spans(collect_set(span(col("start"), col("end"))))
    deletions_df = (
        blocks_df.groupBy(*DOC_KEY_COLUMNS)
        .agg(spans.alias("spans"))
        .join(hashed_df, DOC_KEY_COLUMNS)
    )
    remaining_sizes = filter_outside_spans(col("lines.size"), col("spans"))
    is_emptied = forall(remaining_sizes, lambda size: size == 0)
    return store(
        deletions_df.select(*DOC_KEY_COLUMNS, "spans", is_emptied.alias("emptied"))
    )


def find_aligned_blocks(
    later: list, earlier: list, sizes: list[int], min_chars: int, links: list[list[int]]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each aligned block of `later` whose `sizes` sum to `min_chars` or more.

    A single alignment uses each line once, so it can split a block of short lines that also occur
    elsewhere. Any of the `links` that it does not cover is therefore realigned separately. Each
    link holds a start and end in `later` and a start in `earlier`.
    """
    is_deleted = [False] * len(later)
    link_regions = (
        (start, end, earlier[source_start : source_start + end - start])
        for start, end, source_start in links
    )
    for start, end, source_lines in chain([(0, len(later), earlier)], link_regions):
        for block in (
            ()
            if all(is_deleted[start:end])
            else aligned_blocks(later[start:end], source_lines)
        ):
            block_start = start + block.start
            block_end = start + block.stop
            if sum(sizes[block_start:block_end]) >= min_chars:
                is_deleted[block_start:block_end] = [True] * (block_end - block_start)
                yield block_start, block_end


def aligned_blocks(
    later: Sequence[Hashable], earlier: Sequence[Hashable]
) -> Iterator[slice]:
    """Yield the slices of `later` that match contiguous runs of `earlier`.

    Patience diff matches lines that kept their relative order. A moved or repeated line that it
    leaves unmatched extends the preceding run, or starts a new one at its first occurrence.
    """
    matches = dict(patience_diff(later, earlier))
    first_indices = _first_occurrence_indices(earlier)
    for i, line in enumerate(later):
        if i not in matches and line in first_indices:
            next_idx = matches.get(i - 1, len(earlier)) + 1
            matches[i] = (
                next_idx
                if line in earlier[next_idx : next_idx + 1]
                else first_indices[line]
            )
    diagonals = (matches[i] - i if i in matches else None for i in range(len(later)))
    end = 0
    for diagonal, run in groupby(diagonals):
        start, end = end, end + len(list(run))
        if diagonal is not None:
            yield slice(start, end)


def patience_diff(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the matched index pairs, increasing in both sequences.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence
    of the items unique on both sides provides anchors, and the gaps between anchors are diffed
    recursively. If no item is unique, first occurrences are used as anchors.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, a_end, j, b_end = gaps.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if i == a_end or j == b_end:
            continue
        anchors = [
            (i + x, j + y)
            for x, y in _longest_increasing_subsequence(
                _find_anchors(a[i:a_end], b[j:b_end])
            )
        ]
        if anchors:
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (a_end, b_end)])
            gaps += [
                (x + 1, next_x, y + 1, next_y)
                for (x, y), (next_x, next_y) in gap_bounds
            ]
    return sorted(matches)


def _find_anchors(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    first_a = _first_occurrence_indices(a)
    first_b = _first_occurrence_indices(b)
    common = first_a.keys() & first_b.keys()
    counts = Counter([*a, *b])
    unique = [item for item in common if counts[item] == 2]
    return sorted((first_a[item], first_b[item]) for item in unique or common)


def _first_occurrence_indices(items: Sequence[Hashable]) -> dict[Hashable, int]:
    return {items[i]: i for i in reversed(range(len(items)))}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, top_nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    longest = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _hash_document_lines(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return one row per non-blank document, with the hash and size of each of its `lines`."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(_LINE_WHITESPACE)))

    def fingerprint_line(line: Column) -> Column:
        n_words = regexp_count(line, lit(r"\p{L}\S*+"))
        is_short = length(line) < min_block_chars
        size = greatest(length(line), when(is_short, WORD_CHARS * n_words))
        return struct(xxhash64(line).alias("hash"), size.alias("size"))

    lines = transform(trimmed, fingerprint_line)
    is_valid = col("doc_id").isNotNull() & (
        btrim("text", lit(_LINE_WHITESPACE + "\n")) != ""
    )
    hashed_df = (
        select_keyed_texts(docs)
        .where(is_valid)
        .select(*DOC_KEY_COLUMNS, lines.alias("lines"))
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    n_chars = aggregate("lines.size", lit(0), lambda acc, size: acc + size)
    return hashed_df.withColumns({"n_lines": F.size("lines"), "n_chars": n_chars})


def _runs(hashed_df: DataFrame, min_block_chars: int) -> DataFrame:
    """Return the line runs used to pair documents. `is_block` flags those long enough to delete."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["lines"].flatten()
            n_lines = batch["n_lines"].to_numpy()
            char_offsets = offsets(lines.field("size").to_numpy())
            start, end = _compute_run_bounds(char_offsets, n_lines, min_block_chars)
            doc_idx = group_indices_from_sizes(n_lines)[start]
            docs, doc_start = (
                batch.select([*DOC_KEY_COLUMNS, "n_chars"]).take(doc_idx),
                offsets(n_lines)[doc_idx],
            )
            min_chars = np.minimum(docs["n_chars"].to_numpy(), min_block_chars)
            yield pa.record_batch(
                {
                    **{name: docs[name] for name in DOC_KEY_COLUMNS},
                    "hash": _hash_line_runs(lines.field("hash").to_numpy(), start, end),
                    "start": (start - doc_start).astype(np.int32),
                    "end": (end - doc_start).astype(np.int32),
                    "is_block": char_offsets[end] - char_offsets[start] >= min_chars,
                }
            )

    run_schema = "hash long, start int, end int, is_block boolean"
    return hashed_df.mapInArrow(extract_runs, f"doc_id long, digest long, {run_schema}")


def _compute_run_bounds(
    char_offsets: np.ndarray, n_lines: np.ndarray, min_chars: int
) -> tuple[np.ndarray, ...]:
    """Return run starts and ends in concatenated documents, given each line's character offset."""
    line_idx = np.arange(len(char_offsets) - 1)
    doc_bounds = offsets(n_lines)
    forward_runs = line_idx, np.searchsorted(
        char_offsets, char_offsets[:-1] + max(min_chars, 1)
    )
    backward_runs = (
        np.searchsorted(char_offsets, char_offsets[1:] - max(min_chars, 1), "right")
        - 1,
        line_idx + 1,
    )

    # A run below the minimum block size may still be the whole text of another document.
    non_blank = np.flatnonzero(np.diff(char_offsets))
    counts = (
        np.searchsorted(non_blank, forward_runs[1][non_blank] - 1)
        - np.arange(len(non_blank))
    ).clip(1)
    short_runs = (
        non_blank[group_indices_from_sizes(counts)],
        non_blank[group_indices_from_sizes(counts) + places(counts)] + 1,
    )

    start, end = np.hstack(
        [forward_runs, backward_runs, short_runs, (doc_bounds[:-1], doc_bounds[1:])]
    )
    in_bounds = (start >= 0) & (end <= np.repeat(doc_bounds[1:], n_lines)[start])
    return np.divmod(
        np.unique(start[in_bounds] * len(char_offsets) + end[in_bounds]),
        len(char_offsets),
    )


def _hash_line_runs(
    line_hashes: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute a polynomial rolling hash for each run, using prefix sums modulo 2 ** 64."""
    bases = _ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 1 << 64)
    powers, inverse_powers = (
        np.cumprod(np.full(len(line_hashes), base, np.uint64)) for base in bases
    )
    prefix_sums = np.insert(np.cumsum(line_hashes.view(np.uint64) * powers), 0, 0)
    return ((prefix_sums[end] - prefix_sums[start]) * inverse_powers[start]).view(
        np.int64
    )


def _find_shared_runs(runs_df: DataFrame) -> DataFrame:
    """Return one row per run and document, for runs that occur in multiple documents.

    Each row has the run's `spans` in that document, its document count (`holders`) and its first
    occurrence (`origin`).
    """
    location = struct(
        struct(*DOC_KEY_COLUMNS).alias("source"),
        array_min("spans.start").alias("there"),
    )
    doc_runs_df = (
        runs_df.groupBy("hash", *DOC_KEY_COLUMNS, "is_block")
        .agg(collect_list(span(col("start"), col("end"))).alias("spans"))
        .withColumn("place", location)
    )
    run_stats_df = doc_runs_df.groupBy("hash").agg(
        count("*").alias("holders"), F.min("place").alias("origin")
    )
    return store(
        doc_runs_df.join(store(run_stats_df.where(col("holders") > 1)), "hash")
    )


def _link_runs_to_sources(
    shared_runs_df: DataFrame, rare_run_max_docs: int
) -> DataFrame:
    """Link each run (`start`, `end`) to an earlier `source` document and its offset in it (`there`)."""
    is_rare = col("holders").between(3, rare_run_max_docs)
    previous = lag("place").over(Window.partitionBy("hash").orderBy(*DOC_KEY_COLUMNS))
    nearest_earlier = when(previous["source"]["doc_id"] < col("doc_id"), previous)
    return (
        shared_runs_df.where(~is_rare)
        .union(
            shared_runs_df.where(is_rare).withColumn(
                "origin", coalesce(nearest_earlier, "origin")
            )
        )
        .where(col("is_block") & (col("origin.source.doc_id") < col("doc_id")))
        .select(*DOC_KEY_COLUMNS, "origin.*", inline("spans"))
    )


def _cluster_links(links_df: DataFrame) -> DataFrame:
    """Cluster links that are close in both documents, with offsets relative to the cluster start."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("source", "start", "end")
    start = col("start")
    end = col("end")
    source_offset = col("there")
    is_same_cluster = (
        (col("source") == lag("source").over(doc_window))
        & (start - lag(end).over(doc_window) <= MAX_GAP_LINES)
        & (
            F.abs(source_offset - start - lag(source_offset - start).over(doc_window))
            <= MAX_GAP_LINES
        )
    )
    base_offsets = array(start, start, "source_start")
    relative_links = transform(
        "links", lambda link: zip_with(link, base_offsets, lambda a, b: a - b)
    )
    return (
        links_df.withColumn("is_new", ~coalesce(is_same_cluster, lit(False)))
        .withColumn("cluster", count_if("is_new").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "source", "cluster")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.min(source_offset).alias("source_start"),
            F.max(source_offset + end - start).alias("source_end"),
            collect_list(array(start, end, source_offset)).alias("links"),
        )
        .withColumn("links", relative_links)
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _remove_duplicate_lines(duplicates: Column) -> Column:
    remaining_text = array_join(
        filter_outside_spans(_split_lines(), duplicates["spans"]), "\n"
    )
    return when(duplicates.isNull(), col("text")).otherwise(remaining_text)
