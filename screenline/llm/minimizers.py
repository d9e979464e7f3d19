"""Minimizers: content-defined anchors, so identical windows always get the same anchor.

Based on Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from typing import NamedTuple

import numpy as np

from screenline.llm.arrays import GOLDEN_RATIO_64, mix, concat_ranges
from screenline.llm.texts import Texts, sliding_uint64_windows

MAX_RUN_LENGTH = 255


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows sharing a minimizer, with text index, offset and window count."""

    anchors: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray


def find_minimizer_runs(
    texts: Texts, window: int, anchor: int, seed: int = 0
) -> MinimizerRuns:
    """Group all sliding windows of ``window`` bytes into runs that share a minimizer.

    A window's minimizer is the minimum hash of its substrings of ``anchor`` bytes. A smaller
    ``anchor`` produces fewer, longer runs; a larger one is more selective.
    """
    window_counts = np.maximum(texts.lengths - window + 1, 0)
    if not window_counts.any():
        return MinimizerRuns(
            np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
        )
    min_hashes = _substring_hashes(texts.data, anchor, seed)
    width = anchor
    while width < window:
        step = min(width - anchor + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    text_starts = texts.bounds[:-1]
    ends = texts.bounds[:-1] + window_counts
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
    n_segments = window_counts // MAX_RUN_LENGTH + 1
    is_boundary[
        np.repeat(text_starts, n_segments)
        + MAX_RUN_LENGTH * concat_ranges(0, n_segments)
    ] = True
    is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    first = np.searchsorted(boundaries, text_starts)
    last = np.searchsorted(boundaries, ends)
    run_idx = concat_ranges(first, last - first)
    text_idx = np.repeat(np.arange(len(texts)), last - first)
    starts = boundaries[run_idx]
    return MinimizerRuns(
        mix(min_hashes[starts]),
        text_idx,
        starts - text_starts[text_idx],
        boundaries[run_idx + 1] - starts,
    )


def _substring_hashes(data: bytes, length: int, seed: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each offset, doubling the hashed width on each pass."""
    width = min(length, 8)
    hashes = mix(
        (sliding_uint64_windows(data) & np.uint64(256**width - 1)) + np.uint64(seed)
    )
    multiplier = int(GOLDEN_RATIO_64)
    while width < length:
        step = min(width, length - width)
        hashes = hashes[:-step] * np.uint64(multiplier) + hashes[step:]
        width = width + step
        multiplier = multiplier * multiplier % 2**64
    return hashes
