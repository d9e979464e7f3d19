"""Multi-pattern search with words as the alphabet.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

from screenline.llm.arrays import concat_ranges
from screenline.llm.texts import TokenizedTexts

_LANE_WORDS = 128
_SLOTS_PER_BLOCK = 4
_HALF_BITS = np.uint64(32)


class WuManber:
    """Finds all occurrences of a set of distinct patterns, each ``size`` words long.

    ``phrases`` holds each pattern's text and ``pattern_starts`` its start index in ``words``.
    """

    def __init__(
        self,
        phrases: list[bytes],
        words: TokenizedTexts,
        pattern_starts: np.ndarray,
        size: int,
    ) -> None:
        self.phrases = phrases
        self.size = size
        self.block = min(3, (size + 1) // 2)
        n_blocks = size - self.block + 1
        table_size = (
            2 ** (_SLOTS_PER_BLOCK * n_blocks * len(pattern_starts)).bit_length()
        )
        self.shifts = np.full(table_size, n_blocks, np.min_scalar_type(n_blocks))
        for offset in range(n_blocks):
            block_hashes = words.hash_windows(pattern_starts + offset, self.block)
            self.shifts[self._slot(block_hashes)] = n_blocks - 1 - offset
        keys = self._bucket_keys(words, pattern_starts)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of each match within a single text."""
        candidates = self.stops(words)
        candidates = candidates[
            words.owner[candidates] == words.owner[candidates + self.size - 1]
        ]
        keys = self._bucket_keys(words, candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        bucket_sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        starts = np.repeat(candidates, bucket_sizes)
        pattern_ids = self.bucketed[concat_ranges(bucket_starts, bucket_sizes)]
        is_match = [
            words.phrase(start, self.size) == self.phrases[pattern_id]
            for start, pattern_id in zip(starts.tolist(), pattern_ids.tolist())
        ]
        return starts[is_match], pattern_ids[is_match]

    def stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the candidate positions that the shift table cannot rule out.

        To vectorize the scan, words are split into lanes whose cursors all advance in each step.
        """
        n_positions = len(words) - self.size + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slot(self._suffixes(words, cursors))]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _suffixes(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return words.hash_windows(starts + self.size - self.block, self.block)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self.shifts) - 1)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build keys that sort patterns by suffix block hash, then by prefix block hash."""
        prefix_hashes = words.hash_windows(starts, self.block)
        return (self._suffixes(words, starts) << _HALF_BITS) | (
            prefix_hashes >> _HALF_BITS
        )
