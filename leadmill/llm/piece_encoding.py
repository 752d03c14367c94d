"""SentencePiece encoding and decoding, using a max-plus scan to parallelise long documents.

A long text is split into chunks at fixed offsets, which may fall inside words. The *state* at a
chunk boundary is the piece that covers the preceding character. Each chunk yields a transfer
matrix: the best score from every entry state to every exit state. Max-plus multiplication is
associative, so a tree reduction finds the states on the best path without rereading the text. Each
chunk is then backtraced independently between its two boundary states. A short text is a single
chunk and needs no shuffle.

The ids match those of the model's own encoder. Ties between unigram segmentations are broken by
the longest last piece, then the longest piece before it, and so on, regardless of chunk size.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
)

from leadmill.llm.batches import (
    apply_text_udf,
    flat_map_rows,
    build_list_array,
    offsets,
    slice_by_bytes,
    strings_to_bytes,
    strings_from_bytes,
)
from leadmill.llm.corpus import DOC_KEY_COLUMNS, store, select_keyed_texts
from leadmill.llm.lattice import (
    LATTICE_SLICE_BYTES,
    TEXT_SLICE_BYTES,
    Lattice,
    count_ids_per_piece,
    map_pretokens,
    split_pretokens,
)
from leadmill.llm.vocabulary import Vocabulary

CHUNK_CHARS = 16_384

# Placeholder for a chunk's interior pre-tokens. No piece contains this Unicode noncharacter.
_TRUNCATION_MARKER = "\U0010ffff"
_DECODE_BATCH_ROWS = 256


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, the text `digest` and piece `ids` for each input row.

    Null text yields null ids and empty text yields an empty array. No BOS or EOS tokens are added.
    An empty input returns no rows.
    """
    texts_df = select_keyed_texts(docs)
    is_long = coalesce(octet_length("text") > chunk_chars, lit(False))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _encode_normalized(vocabulary.normalize(texts), vocabulary)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    ids = apply_text_udf(col("text"), encode_batch, "array<int>", TEXT_SLICE_BYTES)
    short_df = texts_df.where(~is_long).select(*DOC_KEY_COLUMNS, ids.alias("ids"))
    return short_df.union(
        _encode_in_chunks(texts_df.where(is_long), vocabulary, chunk_chars)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array yields null.

    Control pieces are dropped, null or out-of-range ids decode as the unknown piece, and byte
    pieces that are not valid UTF-8 become U+FFFD. As in the model's own decoder, U+2581 decodes to
    a space.
    """

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (piece_ids >= 0) & (piece_ids < len(vocabulary.surfaces))
        surfaces = vocabulary.surfaces.take(
            np.where(is_known, piece_ids, vocabulary.unknown_id)
        )
        data, bounds = strings_to_bytes(surfaces)
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = strings_from_bytes(data, bounds[offsets(sizes)], pa.binary())
        if vocabulary.adds_space:
            has_leading_space = pc.starts_with(texts, " ")
            texts = pc.if_else(
                has_leading_space, pc.binary_replace_slice(texts, 0, 1, ""), texts
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
        return pa.concat_arrays(
            [decode_slice(id_lists.slice(i, _DECODE_BATCH_ROWS)) for i in starts]
        )

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


class Transfer(NamedTuple):
    """Transfer matrix of the best `scores` from each entry state of a text to each exit state.

    Ties between paths to the same exit state go to the entry with the highest value in `ranks`.
    """

    scores: np.ndarray
    ranks: np.ndarray

    def middles(self, other: "Transfer") -> np.ndarray:
        """Return the best state between this transfer and `other` for each (entry, exit) pair."""
        totals = self.scores[:, :, None] + other.scores
        is_best = totals == totals.max(axis=1, keepdims=True)
        return np.where(is_best, other.ranks, -1).argmax(axis=1)

    def then(self, other: "Transfer") -> "Transfer":
        """Return the max-plus product, ranking paths by `other.ranks` and then by `self.ranks`."""
        middles = self.middles(other)
        entries, exits = np.indices(middles.shape)
        left_idx = (entries, middles)
        right_idx = (middles, exits)
        order = np.lexsort((self.ranks[left_idx], other.ranks[right_idx]), axis=0)
        return Transfer(
            self.scores[left_idx] + other.scores[right_idx], order.argsort(axis=0)
        )


def find_best_state_path(transfers: list[Transfer]) -> list[int]:
    """Return the exit state of each transfer on the best overall path, starting from state 0.

    The up-sweep multiplies adjacent matrices until one remains. The down-sweep uses the known entry
    and exit states of each product to pick the best state between its two factors. Ties for the
    final state go to the lowest index.
    """
    levels = [transfers]
    while len(level := levels[-1]) > 1:
        products = list(map(Transfer.then, level[::2], level[1::2]))
        levels.append(products + level[2 * len(products) :])

    states = [0, int(levels.pop()[0].scores[0].argmax())]
    for level in reversed(levels):
        level_states = [0]
        for i, (entry, exit_) in enumerate(pairwise(states)):
            if 2 * i + 1 < len(level):
                level_states.append(
                    int(level[2 * i].middles(level[2 * i + 1])[entry, exit_])
                )
            level_states.append(exit_)
        states = level_states
    return states[1:]


def _encode_in_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    def split_into_chunks(
        row: int, doc_id: int, digest: int, text: str
    ) -> Iterator[tuple]:
        """Yield each chunk `text[start:end]`, padded with context for boundary-crossing pieces."""
        text = vocabulary.normalize(pa.array([text]))[0].as_py()
        margin = vocabulary.max_length
        for chunk_idx, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
            offset = max(start - margin, 0)
            end = min(start + chunk_chars, len(text))
            padded_text = text[offset : end + margin]
            yield row, chunk_idx, doc_id, digest, padded_text, start - offset, end - offset

    def compute_transfers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"]):
                yield _compute_transfer_matrices(batch[batch_slice], vocabulary)

    def to_transfer(chunk: dict) -> Transfer:
        shape = -1, len(chunk["overhangs"])
        return Transfer(
            np.reshape(chunk["scores"], shape), np.reshape(chunk["ranks"], shape)
        )

    def resolve_boundaries(row: int, chunks: list[dict]) -> Iterator[tuple]:
        """Yield how far the pieces on the best path extend past each chunk's start and end."""
        prev_overhang = 0
        for chunk, state in zip(
            chunks, find_best_state_path(list(map(to_transfer, chunks))), strict=True
        ):
            yield row, chunk["chunk"], prev_overhang, chunk["overhangs"][state]
            prev_overhang = chunk["overhangs"][state]

    valid_text = make_valid_utf8("text").alias("text")
    indexed_df = texts_df.sortWithinPartitions(*DOC_KEY_COLUMNS).select(
        monotonically_increasing_id().alias("row"), *DOC_KEY_COLUMNS, valid_text
    )
    schema = (
        "row long, chunk int, doc_id long, digest long, text string, start int, end int"
    )
    chunks_df = store(
        flat_map_rows(indexed_df, split_into_chunks, schema).repartition("row", "chunk")
    )

    schema = "row long, chunk int, overhangs array<int>, scores array<double>, ranks array<int>"
    sorted_chunks = sort_array(
        collect_list(struct("chunk", "overhangs", "scores", "ranks"))
    )
    matrices_df = (
        chunks_df.mapInArrow(compute_transfers, schema)
        .groupBy("row")
        .agg(sorted_chunks.alias("chunks"))
    )
    boundaries_df = flat_map_rows(
        matrices_df, resolve_boundaries, "row long, chunk int, skip int, reach int"
    )

    start = col("start") + col("skip")
    end = col("end") + col("reach")
    ids = apply_text_udf(
        substring("text", start + 1, end - start),
        lambda texts: _encode_normalized(texts, vocabulary),
        "array<int>",
        TEXT_SLICE_BYTES,
    )
    encoded_df = chunks_df.join(boundaries_df, ["row", "chunk"]).select(
        "row", "chunk", *DOC_KEY_COLUMNS, ids.alias("ids")
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    return (
        encoded_df.groupBy("row", *DOC_KEY_COLUMNS)
        .agg(flatten(sorted_chunks["ids"]).alias("ids"))
        .drop("row")
    )


def _compute_transfer_matrices(
    chunks: pa.RecordBatch, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Compute each chunk's row-major `Transfer` and how far each exit state extends past its end.

    A chunk's interior pre-tokens add the same score to every matrix entry, so they cannot change
    the best path. They are skipped, so only the first and last words of typical prose are scored.
    """
    margin = vocabulary.max_length
    pretokens = split_pretokens(chunks["text"], vocabulary)
    pretoken_offsets = offsets(
        pc.utf8_length(pretokens.distinct).to_numpy()[pretokens.codes]
    )
    input_indices = {}
    cells = []
    sizes = []
    overhangs = []
    for i, chunk in enumerate(chunks.select(["text", "start", "end"]).to_pylist()):
        text, start, end = chunk.values()
        entries, exits = _get_boundary_states(
            text, start, vocabulary
        ), _get_boundary_states(text, end, vocabulary)
        first, last = pretokens.bounds[i : i + 2]
        interior = pretoken_offsets[first:last] - pretoken_offsets[first]
        interior = interior[(interior >= start + margin) & (interior <= end - margin)]
        if len(interior):
            text, end = (
                text[: interior[0]] + _TRUNCATION_MARKER + text[interior[-1] :],
                end - np.ptp(interior) + 1,
            )
        for skip, entry_piece in entries:
            input_idx = input_indices.setdefault(
                (text[start + skip :], entry_piece), len(input_indices)
            )
            cells += [
                (input_idx, end + overhang - start - skip, exit_piece)
                for overhang, exit_piece in exits
            ]
        sizes.append(len(entries) * len(exits))
        overhangs.append([overhang for overhang, _ in exits])

    strings, entry_pieces = map(pa.array, zip(*input_indices, strict=True))
    input_idx, lengths, exit_pieces = np.array(cells).T
    scores = np.full(len(cells), -np.inf)
    backtraces = np.full(len(cells), "", object)
    for batch_slice in slice_by_bytes(strings, LATTICE_SLICE_BYTES):
        lattice = Lattice(
            strings[batch_slice], vocabulary, entry_pieces[batch_slice].to_numpy()
        )
        cell_idx = np.flatnonzero(
            (input_idx >= batch_slice.start)
            & (input_idx < batch_slice.stop)
            & (lengths >= 0)
        )
        string_idx = input_idx[cell_idx] - batch_slice.start
        prefix_lengths = lengths[cell_idx]
        nodes = lattice.roots[string_idx]
        has_prefix = prefix_lengths > 0
        nodes[has_prefix] = lattice.node_after[
            (lattice.bounds[string_idx] + prefix_lengths - 1)[has_prefix]
        ]
        is_reachable = (lattice.last[nodes] == exit_pieces[cell_idx]) & np.isfinite(
            lattice.scores[nodes]
        )
        cell_idx = cell_idx[is_reachable]
        nodes = nodes[is_reachable]
        scores[cell_idx], backtraces[cell_idx] = lattice.scores[
            nodes
        ], _encode_backtraces(lattice, nodes)
    ranks = np.unique(backtraces, return_inverse=True)[1].astype(np.int32)
    matrices = [build_list_array(values, offsets(sizes)) for values in (scores, ranks)]
    columns = [
        chunks["row"],
        chunks["chunk"],
        pa.array(overhangs, pa.list_(pa.int32())),
        *matrices,
    ]
    return pa.record_batch(columns, ["row", "chunk", "overhangs", "scores", "ranks"])


def _encode_backtraces(lattice: Lattice, nodes: np.ndarray) -> list[str]:
    """Encode the piece lengths on the best path to each node, backwards through the entry piece.

    Each length is one character, so ties go to the lexicographically greatest backtrace. Paths from
    different entries to the same exit differ by the entry piece at the latest, so the text before
    the chunk cannot affect the tie-break.
    """
    n_roots = lattice.levels[0]
    lengths = lattice.vocabulary.lengths[lattice.last].tolist()
    predecessors = lattice.node_at_start_of(
        lattice.last[n_roots:], slice(n_roots, None)
    ).tolist()

    @cache
    def encode_path(node: int) -> str:
        path_lengths = [lengths[node]]
        while node >= n_roots:
            node = predecessors[node - n_roots]
            path_lengths.append(lengths[node])
        return "".join(map(chr, path_lengths))

    return list(map(encode_path, nodes.tolist()))


def _get_boundary_states(
    text: str, boundary: int, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    """Return `(overhang, piece id)` for each piece that can cover the character before `boundary`.

    The overhang is how far the piece extends past the boundary. Pieces are ordered by start offset.
    """
    states = []
    for start in range(max(boundary - vocabulary.max_length, 0), boundary):
        for end in range(boundary, min(start + vocabulary.max_length, len(text)) + 1):
            if text[start:end] in vocabulary.ids:
                states.append((end - boundary, vocabulary.ids[text[start:end]]))
    if not boundary or text[boundary - 1] not in vocabulary.ids:
        states.append((0, vocabulary.unknown_id))
    return states


def _encode_normalized(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    pretokens = split_pretokens(texts, vocabulary)
    encoded = map_pretokens(pretokens, vocabulary, _backtrace)
    return build_list_array(
        encoded.flatten(), encoded.offsets.to_numpy()[pretokens.bounds]
    )


def _backtrace(lattice: Lattice) -> pa.Array:
    """Return the piece ids of each string by following the best path backwards from its end."""
    vocabulary = lattice.vocabulary
    last_pieces = lattice.last[lattice.node_after]
    on_path = np.zeros(len(last_pieces), bool)
    positions = lattice.bounds[1:] - 1
    starts = lattice.bounds[:-1]
    while len(active := np.flatnonzero(positions >= starts)):
        positions = positions[active]
        starts = starts[active]
        on_path[positions] = True
        positions = positions - vocabulary.lengths[last_pieces[positions]]

    ends = np.flatnonzero(on_path)
    pieces = last_pieces[ends]
    last_chars = lattice.characters[ends]
    id_counts = count_ids_per_piece(vocabulary, pieces, last_chars)
    ids = np.repeat(pieces, id_counts)
    if len(vocabulary.byte_ids):
        unknown_chars = (
            last_chars[pieces == vocabulary.unknown_id].tobytes().decode("utf-32-le")
        )
        byte_fallback_ids = vocabulary.byte_ids[
            np.frombuffer(unknown_chars.encode(), np.uint8)
        ]
        ids[ids == vocabulary.unknown_id] = byte_fallback_ids
    return build_list_array(
        ids, offsets(id_counts)[np.searchsorted(ends, lattice.bounds)]
    )
