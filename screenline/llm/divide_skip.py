"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from screenline.llm.arrays import contains, owners, run_offsets

# Cost of merging relative to probing (the coefficient mu in the paper).
_MERGE_COST = 0.0085


def merge_skip(
    postings: Sequence[int], list_ranges: Sequence[tuple[int, int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` in id order for each id in at least ``threshold`` posting lists.

    ``list_ranges`` gives the range of each sorted list within ``postings``. When the smallest id on
    the heap misses the threshold, ``threshold - 1`` lists skip ahead to the next viable candidate.
    """
    heap = [(postings[pos], pos, end) for pos, end in list_ranges if pos < end]
    heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(postings, target, pos, end)) < end:
                heappush(heap, (postings[pos], pos, end))


class InvertedIndex:
    """Index from each token to the sorted ids of the sets that contain it."""

    def __init__(self, offsets: np.ndarray, tokens: np.ndarray) -> None:
        self._bounds = offsets
        order = np.argsort(tokens, kind="stable")
        set_ids = owners(offsets)[order]
        # Encode each posting as list base + set id, so one sorted array holds all posting lists.
        bases = owners(run_offsets(tokens[order])) * len(offsets)
        self._keys = bases + set_ids
        self._postings = memoryview(set_ids)
        self._bases = np.empty_like(bases)
        self._bases[order] = bases

    def divide_skip(
        self, query_id: int, threshold: int, id_limit: int
    ) -> Iterator[tuple[int, int]]:
        """Find sets with id < ``id_limit`` sharing at least ``threshold`` tokens with ``query_id``.

        Yields each set id with its exact overlap. A match must appear in at least ``threshold - L``
        lists outside the L longest, so only the short lists are merged. The long lists are then
        probed for each candidate.
        """
        bases = self._bases[self._bounds[query_id] : self._bounds[query_id + 1]]
        starts = self._keys.searchsorted(bases)
        ends = self._keys.searchsorted(bases + id_limit)
        lengths = ends - starts
        if np.count_nonzero(lengths) < threshold:
            return
        n_long = min(
            int(threshold / (_MERGE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        short_idx, long_idx = np.split(
            np.argsort(lengths, kind="stable"), [len(bases) - n_long]
        )
        short_lists = list(zip(starts[short_idx].tolist(), ends[short_idx].tolist()))
        for candidate, short_count in merge_skip(
            self._postings, short_lists, threshold - n_long
        ):
            overlap = short_count + np.count_nonzero(
                contains(self._keys, bases[long_idx] + candidate)
            )
            if overlap >= threshold:
                yield candidate, int(overlap)
