"""Word shingle sets for near-duplicate detection."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from screenline.llm.arrays import lengths_to_offsets, distinct, concat_ranges
from screenline.llm.texts import Texts, TokenizedTexts


def compute_shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``size``-word shingles as bounds and sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``size``
    words produces a single shingle of all its words. A text with no words produces none.
    """
    words = TokenizedTexts(Texts.of(column, lower=True))
    n_windows = np.maximum(words.counts - size + 1, 0)
    bounds = lengths_to_offsets(np.maximum(n_windows, words.counts > 0))
    hashes = np.empty(bounds[-1], np.uint64)
    hashes[concat_ranges(bounds[:-1], n_windows)] = words.hash_windows(
        words.windows(size), size
    )
    for n_words in distinct(
        words.counts[(words.counts > 0) & (n_windows == 0)]
    ).tolist():
        short_text_idx = np.flatnonzero(words.counts == n_words)
        hashes[bounds[short_text_idx]] = words.hash_windows(
            words.bounds[short_text_idx], n_words
        )
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return np.searchsorted(unique_idx, bounds), hashes[unique_idx]


def compute_set_digests(bounds: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """Return a 128-bit hex digest of each shingle set."""
    sets = (
        hashes[start:end] for start, end in zip(bounds.tolist(), bounds[1:].tolist())
    )
    return pa.array(
        [blake2b(shingles, digest_size=16).hexdigest() for shingles in sets],
        pa.string(),
    )
