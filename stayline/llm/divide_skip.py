"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from stayline.llm.ragged import RaggedArray

# Cost of a binary search probe relative to a merge step, taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of set ids. The sets must be non-empty."""

    def __init__(self, sets: RaggedArray) -> None:
        self._set_count = len(sets)
        self._elements, list_ids = np.unique(sets.values, return_inverse=True)
        # Store all posting lists in one sorted array so that a single call can probe many of them.
        self._postings = np.sort(list_ids * len(sets) + sets.owners)
        offsets = np.searchsorted(
            self._postings, np.arange(len(self._elements) + 1) * len(sets)
        )
        self._lists = RaggedArray(self._postings % len(sets), offsets)
        self._lengths = self._lists.lengths

    def search(
        self, query: np.ndarray, min_overlap: int, allowed_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the allowed sets that share at least ``min_overlap`` elements with the query.

        Posting lists are split into long and short ones. Merging the short lists yields candidates
        that occur often enough to match, and only those are looked up in the long lists. Returns
        the ids of the matching sets and their overlap counts.
        """
        positions = np.searchsorted(self._elements, query)
        list_ids = positions[self._elements.take(positions, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        cost_factor = _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        long_ids, short_ids = np.split(
            list_ids, [min(int(min_overlap / cost_factor), min_overlap - 1)]
        )

        short_lists = self._lists.take(short_ids)
        merged = merge_skip(
            short_lists.where(allowed_mask[short_lists.values]),
            min_overlap - len(long_ids),
        )
        candidates, counts = np.array(list(merged), np.int64).reshape(-1, 2).T
        probe_keys = long_ids[:, None] * self._set_count + candidates
        found_keys = self._postings.take(
            np.searchsorted(self._postings, probe_keys), mode="clip"
        )
        counts = counts + (found_keys == probe_keys).sum(axis=0)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]


def merge_skip(lists: RaggedArray, min_count: int) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value in at least ``min_count`` of the sorted lists.

    If the smallest value occurs too rarely, so does every value below the ``min_count``-th smallest
    list head, so the preceding lists skip ahead to that head by binary search.
    """
    values = lists.values.tolist()
    heap = [
        (values[pos], pos, end)
        for pos, end in pairwise(lists.offsets.tolist())
        if pos < end
    ]
    heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(values, target, pos, end)
            if pos < end:
                heappush(heap, (values[pos], pos, end))
