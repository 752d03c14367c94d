"""A trie that indexes words by letter-group counts to find word pairs at edit distance 1.

Level i of the trie branches on the number of letters a word has from group i. An insertion
increments one count, a deletion decrements one, and a substitution does both or neither. A search
therefore has a budget of one higher branch (the surplus) and one lower branch (the deficit), and
must otherwise match its own counts. A surplus for one word of a pair is a deficit for the other, so
a search that never spends the deficit first still finds every pair, in one direction.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from leadmill.llm.batches import (
    to_code_points,
    offsets,
    group_indices_from_sizes,
    places,
)

NOTHING_SPENT, SURPLUS_SPENT, BOTH_SPENT = range(3)

_PATHS_PER_BATCH = 1 << 17
_PAIRS_PER_BATCH = 1 << 18
_HASH_BITS = 32


class EncodedWords:
    """Non-empty words stored as a flat array of code points, with `counts` per letter group."""

    def __init__(self, words: pa.Array, letter_groups: Sequence[str]):
        self.letters, lengths = to_code_points(words)
        self.lengths = lengths.astype(np.int64)
        self.starts = offsets(lengths)[:-1]
        self.ends = offsets(lengths)[1:]

        # Letters that are not in any group default to the last group.
        letter_to_group = np.full(
            self.letters.max(initial=0) + 1, len(letter_groups) - 1
        )
        for group_idx, group in enumerate(letter_groups):
            letter_to_group[
                [ord(letter) for letter in group if ord(letter) < len(letter_to_group)]
            ] = group_idx
        flat_indices = letter_to_group[self.letters] * len(
            words
        ) + group_indices_from_sizes(lengths)
        counts = np.bincount(flat_indices, minlength=len(letter_groups) * len(words))
        self.counts = counts.reshape(len(letter_groups), len(words))

        pos_from_start = places(lengths)
        pos_from_end = np.repeat(lengths - 1, lengths) - pos_from_start
        self._head_sums, self._tail_sums = map(
            self._running_hash, (pos_from_start, pos_from_end)
        )

    def head_hashes(
        self, word_idx: np.ndarray, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        starts = self.starts[word_idx]
        return _high_bits(
            self._head_sums[starts + prefix_lengths] - self._head_sums[starts]
        )

    def tail_hashes(
        self, word_idx: np.ndarray, suffix_lengths: np.ndarray
    ) -> np.ndarray:
        ends = self.ends[word_idx]
        return _high_bits(
            self._tail_sums[ends] - self._tail_sums[ends - suffix_lengths]
        )

    def _running_hash(self, positions: np.ndarray) -> np.ndarray:
        multipliers = np.random.PCG64(0).random_raw(self.lengths.max(initial=0))
        terms = self.letters.astype(np.uint64) * multipliers[positions]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])


class FrequencyTrie:
    """A subtree rooted at `first_level`. Its `words` must have equal counts at all earlier levels."""

    def __init__(self, words: EncodedWords, first_level: int = 0):
        self.words, self.first_level = words, first_level
        self._fan = int(words.counts.max(initial=0)) + 1
        # An edge is encoded as parent node * fan-out + count. Its index is the child node id.
        self._edges = {}
        nodes = np.zeros(len(words.lengths), np.int64)
        for level in range(first_level, len(words.counts)):
            edges = nodes * self._fan + words.counts[level]
            self._edges[level], nodes = np.unique(edges, return_inverse=True)

        self._leaf_lengths = np.zeros(nodes.max() + 1, np.int64)
        self._leaf_lengths[nodes] = words.lengths
        keys = self._half_keys(words, np.arange(len(nodes)), nodes)
        self._by_half = [(np.sort(key), np.argsort(key)) for key in keys]

    def near(
        self, probes: EncodedWords, spent: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe indices, word indices) for pairs at edit distance 1.

        `spent` is the budget each probe used before reaching this subtree. For two words in the
        same leaf, only the lexicographically smaller one matches the other.
        """
        for probe_idx, leaf, leaf_spent in self._leaves(probes, spent):
            keys = self._half_keys(probes, probe_idx, leaf)
            for by_prefix, key, (sorted_keys, sort_order) in zip(
                (True, False), keys, self._by_half
            ):
                for path_idx, sorted_idx in _find_matching_indices(key, sorted_keys):
                    pair_probe_idx = probe_idx[path_idx]
                    pair_word_idx = sort_order[sorted_idx]
                    is_match = self._verify(
                        probes,
                        pair_probe_idx,
                        pair_word_idx,
                        by_prefix,
                        leaf_spent[path_idx],
                    )
                    yield pair_probe_idx[is_match], pair_word_idx[is_match]

    def _leaves(self, probes: EncodedWords, spent: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf paths by batched depth-first search. A path is (probe, node, budget spent)."""
        root_paths = np.stack(
            [np.arange(len(spent)), np.zeros(len(spent), np.int64), spent]
        )
        stack = [(self.first_level, root_paths)]
        while stack:
            level, paths = stack.pop()
            if level not in self._edges:
                yield paths
                continue
            paths = self._descend(level, probes.counts[level], *paths)
            for start in range(0, paths.shape[1], _PATHS_PER_BATCH):
                stack.append((level + 1, paths[:, start : start + _PATHS_PER_BATCH]))

    def _descend(
        self,
        level: int,
        counts: np.ndarray,
        probe_idx: np.ndarray,
        node: np.ndarray,
        spent: np.ndarray,
    ) -> np.ndarray:
        edges = self._edges[level]
        exact_count = counts[probe_idx]
        edited_count = np.where(
            spent == NOTHING_SPENT, exact_count + 1, exact_count - 1
        )
        edited_count[spent == BOTH_SPENT] = -1
        next_paths = []
        for count, cost in ((exact_count, 0), (edited_count, 1)):
            path_idx = np.flatnonzero((count >= 0) & (count < self._fan))
            edge_keys = node[path_idx] * self._fan + count[path_idx]
            child = np.searchsorted(edges, edge_keys)
            exists = edges.take(child, mode="clip") == edge_keys
            path_idx = path_idx[exists]
            next_paths.append(
                np.stack([probe_idx[path_idx], child[exists], spent[path_idx] + cost])
            )
        return np.concatenate(next_paths, axis=1)

    def _half_keys(
        self, words: EncodedWords, word_idx: np.ndarray, leaf: np.ndarray
    ) -> list:
        """Return prefix and suffix hash keys. One edit leaves one half intact, avoiding a leaf scan."""
        lengths = self._leaf_lengths[leaf]
        prefix_hashes = words.head_hashes(word_idx, lengths // 2)
        suffix_hashes = words.tail_hashes(word_idx, lengths - lengths // 2)
        return [leaf << _HASH_BITS | prefix_hashes, leaf << _HASH_BITS | suffix_hashes]

    def _verify(
        self,
        probes: EncodedWords,
        probe_idx: np.ndarray,
        word_idx: np.ndarray,
        by_prefix: bool,
        spent: np.ndarray,
    ) -> np.ndarray:
        """Check that each pair's common prefix and suffix cover all but one letter of the longer word."""
        words = self.words
        lengths = probes.lengths[probe_idx], words.lengths[word_idx]
        min_len = np.minimum(*lengths)
        letters = (probes.letters, words.letters)
        starts = probes.starts[probe_idx], words.starts[word_idx]
        prefix_len = _common_run_length(letters, starts, min_len, 1)
        suffix_len = _common_run_length(
            letters, (probes.ends[probe_idx] - 1, words.ends[word_idx] - 1), min_len, -1
        )
        probe_char, word_char = (
            chars.take(start + prefix_len, mode="clip")
            for chars, start in zip(letters, starts)
        )
        is_canonical_order = (spent != NOTHING_SPENT) | (
            (prefix_len < min_len) & (probe_char < word_char)
        )
        # Deduplicate: a pair that matches on both halves is emitted only by the prefix lookup.
        is_canonical_half = (prefix_len >= lengths[1] // 2) == by_prefix
        return (
            (prefix_len + suffix_len >= np.maximum(*lengths) - 1)
            & is_canonical_order
            & is_canonical_half
        )


def _high_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int64)


def _find_matching_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs at which `keys` and `sorted_keys` are equal."""
    first_match = np.searchsorted(sorted_keys, keys)
    bounds = offsets(np.searchsorted(sorted_keys, keys, "right") - first_match)
    for start in range(0, bounds[-1], _PAIRS_PER_BATCH):
        pair_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, bounds[-1]))
        key_idx = np.searchsorted(bounds, pair_idx, "right") - 1
        yield key_idx, first_match[key_idx] + pair_idx - bounds[key_idx]


def _common_run_length(
    letters: tuple, starts: tuple, limit: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive equal letters from each pair of `starts`, up to `limit`, with a doubling stride."""
    run_lengths = np.zeros(len(limit), np.int64)
    active, stride = np.flatnonzero(limit), 1
    while len(active):
        steps = run_lengths[active, None] + np.arange(stride)
        left, right = (
            chars.take(start[active, None] + direction * steps, mode="clip")
            for chars, start in zip(letters, starts)
        )
        is_equal = (left == right) & (steps < limit[active, None])
        n_matched = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        run_lengths[active] += n_matched
        active = active[n_matched == stride]
        stride = min(2 * stride, _PAIRS_PER_BATCH // max(len(active), 1) + 1)
    return run_lengths
