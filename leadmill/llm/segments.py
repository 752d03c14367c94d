"""Find all maximal-scoring segments of score sequences in linear time.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999).
A segment is maximal if all its proper subsegments score lower and no longer segment containing it
has the same property. Maximal segments never overlap.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from leadmill.llm.batches import offsets


class Segment(NamedTuple):
    """The half-open range [`start`, `end`), with the cumulative score `before` and `after` it."""

    start: int
    end: int
    before: int
    after: int

    @property
    def score(self) -> int:
        return self.after - self.before


def find_maximal_segments(
    scores: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, Segment]]:
    """Yield `(sequence index, segment)` for every maximal segment, in order.

    Sequence i is `scores[bounds[i]:bounds[i + 1]]`. Scores are integers, so prefix sums are exact
    and a sequence's result does not depend on its position in the batch. Only positive scores are
    iterated over; the rest just contribute to the prefix sums.
    """
    prefix_sums = offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    sequence_ids = np.searchsorted(bounds, positive_idx, "right") - 1
    entries = np.stack(
        [
            sequence_ids,
            positive_idx,
            prefix_sums[positive_idx],
            prefix_sums[positive_idx + 1],
        ],
        axis=1,
    ).tolist()
    for sequence_id, group in groupby(entries, itemgetter(0)):
        for segment in _scan(group):
            yield sequence_id, segment


def _scan(entries: Iterable[list[int]]) -> list[Segment]:
    # Each segment has a back pointer to the nearest earlier segment that starts at a lower prefix
    # sum. Following these pointers never traverses a segment twice.
    segments, back_pointers = [], []
    for _, position, before, after in entries:
        start, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].before >= before:
                prev_idx = back_pointers[prev_idx]
            if prev_idx < 0 or segments[prev_idx].after >= after:
                break
            merge_idx = prev_idx
            prev_idx = back_pointers[prev_idx]
            start = segments[merge_idx].start
            before = segments[merge_idx].before
            del segments[merge_idx:], back_pointers[merge_idx:]
        segments.append(Segment(start, position + 1, before, after))
        back_pointers.append(prev_idx)
    return segments
