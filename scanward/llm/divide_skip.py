"""T-occurrence search in the inverted index of one shard.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (ICDE 2008).
"""

import bisect
import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np

from scanward.llm.set_filters import Threshold

# The paper's coefficient for balancing the cost of merging short lists against that of probing long ones.
MERGE_COST = 0.0085


class InvertedIndex:
    """Map each token to a sorted posting list of set ids. A set's id is its position in the input."""

    def __init__(self, sets: list[np.ndarray], threshold: Threshold):
        self.sets, self.threshold = sets, threshold
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
        self.vocabulary = tokens[self.starts]
        self.lengths = np.diff(self.starts, append=len(tokens))
        # Flatten the posting lists into one sorted array so that a single call can binary-search many of them.
        self.entries = (
            np.repeat(np.arange(len(self.starts)), self.lengths) * len(sets)
            + self.members
        )
        self.shared_sizes = self.sizes - np.bincount(
            self.members[self.starts[self.lengths == 1]], minlength=len(sets)
        )

    def similar_to(
        self, tokens: np.ndarray, eligible: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield (set id, Jaccard similarity) for `eligible` sets whose similarity to `tokens` meets the threshold."""
        return self._divide_skip(tokens, eligible, len(tokens), self.sizes)

    def similar_to_member(
        self, set_id: int, eligible: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Like `similar_to`, for an indexed set that is not itself eligible. Tokens unique to one set cannot match."""
        return self._divide_skip(
            self.sets[set_id], eligible, self.shared_sizes[set_id], self.shared_sizes
        )

    def _divide_skip(
        self,
        tokens: np.ndarray,
        eligible: np.ndarray,
        max_overlap: int,
        max_overlaps: np.ndarray,
    ) -> Iterator[tuple[int, float]]:
        """Run DivideSkip: a set in T posting lists is in at least T - L after excluding the L longest."""
        size = len(tokens)
        min_count = size - self.threshold.spare(size)
        list_ids = np.searchsorted(self.vocabulary, tokens)
        list_ids = list_ids[self.vocabulary.take(list_ids, mode="clip") == tokens]
        max_overlap = min(max_overlap, len(list_ids))
        if max_overlap < min_count:
            return
        list_ids = list_ids[np.argsort(self.lengths[list_ids], kind="stable")]
        n_long = min(
            int(min_count / (MERGE_COST * math.log2(self.lengths[list_ids[-1]]) + 1)),
            min_count - 1,
        )
        short, long = np.split(list_ids, [len(list_ids) - n_long])

        bounds = np.append(0, np.cumsum(self.lengths[short]))
        set_ids = self.members[
            np.repeat(self.starts[short] - bounds[:-1], self.lengths[short])
            + np.arange(bounds[-1])
        ]
        required = self.threshold.required_overlap(size, self.sizes[set_ids])
        candidates = np.flatnonzero(
            eligible[set_ids]
            & (required <= np.minimum(max_overlaps[set_ids], max_overlap))
        )
        set_ids, bounds = (
            set_ids[candidates].tolist(),
            np.searchsorted(candidates, bounds).tolist(),
        )
        short_lists = [
            set_ids[start:end]
            for start, end in itertools.pairwise(bounds)
            if start < end
        ]

        for set_id, overlap in merge_skip(short_lists, min_count - n_long):
            probes = long * len(self.sets) + set_id
            overlap += np.count_nonzero(
                self.entries.take(np.searchsorted(self.entries, probes), mode="clip")
                == probes
            )
            if overlap >= self.threshold.required_overlap(size, self.sizes[set_id]):
                yield set_id, float(overlap / (size + self.sizes[set_id] - overlap))


def merge_skip(
    posting_lists: list[list[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for each value in at least `min_count` of the sorted, non-empty posting lists.

    If the smallest value occurs too few times, no value below the `min_count`-th smallest head can qualify, so
    all lists with a smaller head skip ahead to it.
    """
    heap = [(values[0], list_id) for list_id, values in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= min_count:
            yield min_value, len(popped)
            next_candidate = min_value + 1
        else:
            popped += [
                heapq.heappop(heap)[1] for _ in range(min_count - 1 - len(popped))
            ]
            next_candidate = heap[0][0]
        for list_id in popped:
            pos = bisect.bisect_left(posting_lists[list_id], next_candidate)
            if pos < len(posting_lists[list_id]):
                heapq.heappush(heap, (posting_lists[list_id][pos], list_id))
