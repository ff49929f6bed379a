"""T-occurrence search (Li, Lu and Lu, 2008): find the sets on at least T posting lists of an inverted index segment."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from rowtide.llm.arrays import owners

# Coefficient from the paper that determines how many posting lists are probed instead of merged.
_PROBE_COST = 0.0085


def min_overlap(size: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum overlap with a set of this size that is needed to reach the similarity threshold."""
    return -(-size * threshold.numerator // threshold.denominator)


def merge_skip(
    postings: list[int], ranges: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value that occurs in at least ``min_count`` sorted ranges of ``postings``.

    If the smallest value occurs in too few ranges, the ``min_count - 1`` ranges at the top of the heap all skip ahead
    to the next value on the heap.
    """
    heap = [(postings[pos], pos, end) for pos, end in ranges if pos < end]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            skip_to = value + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(postings, skip_to, pos, end)) < end:
                heappush(heap, (postings[pos], pos, end))


class InvertedIndex:
    """Maps each term to a sorted posting list of set IDs. ``sizes`` may count unindexed terms unique to one set."""

    def __init__(self, set_terms: np.ndarray, bounds: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.terms, term_ids = np.unique(set_terms, return_inverse=True)
        self.entries = np.sort(term_ids * len(sizes) + owners(np.diff(bounds)))
        self.list_ends = np.cumsum(np.bincount(term_ids))
        self.postings = (self.entries % len(sizes)).tolist()

    def similar(
        self,
        query_terms: np.ndarray,
        query_size: int,
        threshold: Fraction,
        first: int = 0,
    ) -> np.ndarray:
        """Use DivideSkip to find the set IDs >= ``first`` whose Jaccard similarity to the query meets the threshold."""
        required_overlap = min_overlap(query_size, threshold)
        term_ids, starts, ends = self._lists(query_terms, first)
        if len(term_ids) < required_overlap:
            return np.empty(0, np.int64)
        num_long_lists = min(
            required_overlap - 1,
            int(
                required_overlap / (_PROBE_COST * math.log2(ends[-1] - starts[-1]) + 1)
            ),
        )
        short_lists = slice(len(term_ids) - num_long_lists)
        merged = merge_skip(
            self.postings,
            zip(starts[short_lists].tolist(), ends[short_lists].tolist()),
            required_overlap - num_long_lists,
        )
        candidates, overlaps = np.array(list(merged), np.int64).reshape(-1, 2).T

        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (query_size + self.sizes[candidates] - overlap) * threshold.numerator
            )

        may_match = meets_threshold(
            np.minimum(overlaps + num_long_lists, self.sizes[candidates])
        )
        candidates, overlaps = candidates[may_match], overlaps[may_match]
        return candidates[
            meets_threshold(
                overlaps + self._probe(term_ids[short_lists.stop :], candidates)
            )
        ]

    def _lists(
        self, query_terms: np.ndarray, first: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's non-empty posting lists, restricted to set IDs >= ``first`` and sorted shortest first."""
        query_terms = np.sort(query_terms)
        term_ids = np.searchsorted(self.terms, query_terms)
        term_ids = term_ids[self.terms.take(term_ids, mode="clip") == query_terms]
        starts = np.searchsorted(self.entries, term_ids * len(self.sizes) + first)
        ends = self.list_ends[term_ids]
        order = np.argsort(ends - starts)[np.count_nonzero(starts >= ends) :]
        return term_ids[order], starts[order], ends[order]

    def _probe(self, term_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count how many of the terms' posting lists contain each candidate, using binary search."""
        search_keys = np.sort(term_ids)[:, None] * len(self.sizes) + candidates
        return (
            self.entries.take(np.searchsorted(self.entries, search_keys), mode="clip")
            == search_keys
        ).sum(axis=0)
