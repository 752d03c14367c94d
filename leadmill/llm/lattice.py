"""Batched Viterbi (max-plus) forward pass over subword pieces, computed once per shared prefix."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadmill.llm.batches import (
    TokenizedTexts,
    to_code_points,
    offsets,
    places,
    slice_by_bytes,
    strings_to_bytes,
    strings_from_bytes,
)
from leadmill.llm.vocabulary import Vocabulary

# Texts are processed in slices of this size. Each distinct pre-token is segmented once per slice.
TEXT_SLICE_BYTES = 4 << 20
# Input bytes per forward pass, which holds every piece occurrence of its input in memory.
LATTICE_SLICE_BYTES = 256 << 10


def split_pretokens(normalized: pa.Array, vocabulary: Vocabulary) -> TokenizedTexts:
    """Split texts at boundaries that no piece can span, which every segmentation must share."""
    data, bounds = strings_to_bytes(normalized)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined[data[:-1], data[1:]]
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    encoded = strings_from_bytes(data, split_offsets, pa.string()).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(split_offsets, bounds),
    )


def map_pretokens(
    pretokens: TokenizedTexts,
    vocabulary: Vocabulary,
    decode_fn: Callable[["Lattice"], pa.Array],
) -> pa.Array:
    """Apply `decode_fn` to lattices of the distinct pre-tokens and return a result per occurrence.

    Pre-tokens are sorted so that those with a shared prefix fall into the same lattice.
    """
    order = pc.sort_indices(pretokens.distinct).to_numpy()
    sorted_pretokens = pretokens.distinct.take(order)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    lattices = (
        Lattice(sorted_pretokens[chunk], vocabulary)
        for chunk in slice_by_bytes(sorted_pretokens, LATTICE_SLICE_BYTES)
    )
    return pa.concat_arrays(list(map(decode_fn, lattices))).take(ranks[pretokens.codes])


class Lattice:
    """A trie of strings, with the `scores` and the `last` piece of the best path to each node.

    `characters` holds the concatenated strings. Each character is an edge from its `node_before` to
    its `node_after`. Strings with different `previous_pieces` start from different `roots`.
    """

    def __init__(
        self,
        strings: pa.Array,
        vocabulary: Vocabulary,
        previous_pieces: np.ndarray | None = None,
    ):
        if previous_pieces is None:
            previous_pieces = np.full(len(strings), vocabulary.unknown_id)
        self.vocabulary = vocabulary
        self.characters, lengths = to_code_points(strings)
        self.bounds = offsets(lengths)
        depths = places(lengths)
        self.roots, root_pieces = pd.factorize(previous_pieces)
        self.node_after, self.levels = build_trie(self.characters, lengths, self.roots)
        self.node_before = np.roll(self.node_after, 1)
        self.node_before[depths == 0] = self.roots[lengths > 0]
        # All strings through a node share its prefix, so any one of them can represent it.
        self.node_ends = np.zeros(self.levels[-1], np.int64)
        self.node_ends[self.node_after] = np.arange(len(depths))

        self.scores = np.full(self.levels[-1], -np.inf)
        self.last = np.full(self.levels[-1], vocabulary.unknown_id, np.int32)
        self.scores[: len(root_pieces)], self.last[: len(root_pieces)] = 0, root_pieces
        self._forward(depths)

    def node_at_start_of(
        self, pieces: np.ndarray, end_nodes: np.ndarray | slice
    ) -> np.ndarray:
        """Return the start node of each piece, given the node where it ends."""
        return self.node_before[
            self.node_ends[end_nodes] - self.vocabulary.lengths[pieces] + 1
        ]

    def _forward(self, depths: np.ndarray) -> None:
        end_positions = self.node_ends[self.levels[0] :]
        rows, pieces = _find_pieces_ending_at(
            self.vocabulary, self.characters, depths, end_positions
        )
        levels = depths[end_positions].astype(np.min_scalar_type(len(self.levels)))[
            rows
        ]
        order = np.argsort(levels, kind="stable")
        targets = rows[order] + self.levels[0]
        pieces = pieces[order]
        sources = self.node_at_start_of(pieces, targets)

        bounds = offsets(np.bincount(levels)).tolist()
        for level in map(slice, bounds, bounds[1:]):
            source = sources[level]
            target = targets[level]
            piece = pieces[level]
            path_scores = self.scores[source] + self.vocabulary.step_weights(
                self.last[source], piece
            )
            np.maximum.at(self.scores, target, path_scores)
            # Ties go to the longest piece, because it is written last.
            best_idx = np.flatnonzero(path_scores == self.scores[target])
            self.last[target[best_idx]] = piece[best_idx]


def build_trie(
    characters: np.ndarray, lengths: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the node each character leads to, and the first node id of each level below the roots.

    The last level offset is the total number of nodes.
    """
    bounds = offsets(lengths)
    non_empty = np.flatnonzero(lengths)
    positions = bounds[non_empty]
    ends = bounds[non_empty + 1]
    nodes = roots[non_empty]
    node_after = np.empty(len(characters), np.int64)
    levels = [int(roots.max(initial=-1)) + 1]
    while len(positions):
        children, unique_edges = pd.factorize(nodes << 32 | characters[positions])
        node_after[positions] = nodes = levels[-1] + children
        levels.append(levels[-1] + len(unique_edges))
        active = np.flatnonzero(positions + 1 < ends)
        positions = positions[active] + 1
        ends = ends[active]
        nodes = nodes[active]
    return node_after, levels


def count_ids_per_piece(
    vocabulary: Vocabulary, pieces: np.ndarray, last_chars: np.ndarray
) -> np.ndarray:
    """Count token ids per piece: 1, or the UTF-8 length of an unknown piece under byte fallback."""
    uses_byte_fallback = (pieces == vocabulary.unknown_id) & (
        len(vocabulary.byte_ids) > 0
    )
    return 1 + uses_byte_fallback * np.digitize(last_chars, [0x80, 0x800, 0x10000])


def _find_pieces_ending_at(
    vocabulary: Vocabulary, characters: np.ndarray, depths: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into `ends` and the pieces ending there, shortest first."""
    rows = np.arange(len(ends))
    suffixes = vocabulary.extend_backwards(
        np.zeros(len(ends), np.int64), characters[ends]
    )
    char_pieces = vocabulary.piece_of_suffix[suffixes]
    matched_rows = [rows]
    matched_pieces = [np.where(char_pieces < 0, vocabulary.unknown_id, char_pieces)]
    while len(rows):
        active = np.flatnonzero((suffixes > 0) & (depths[ends] > 0))
        rows, ends = rows[active], ends[active] - 1
        suffixes = vocabulary.extend_backwards(suffixes[active], characters[ends])
        pieces = vocabulary.piece_of_suffix[suffixes]
        match_idx = np.flatnonzero(pieces >= 0)
        matched_rows.append(rows[match_idx])
        matched_pieces.append(pieces[match_idx])
    return np.concatenate(matched_rows), np.concatenate(matched_pieces)
