"""Per-line text statistics used by the quality operators."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from screenline.llm.arrays import GOLDEN_RATIO_64, owners, run_offsets, segment_sums
from screenline.llm.texts import Texts, TokenizedTexts, build_byte_table

# The leading byte of a non-ASCII character is treated as a lowercase letter.
_BYTE_KINDS = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "symbols": rb"[#*$%&|<>]",
    "stops": rb"[.]",
    "exclamations": rb"[!?]",
    "commas": rb"[,;:]",
    "other_marks": rb"[^a-z\x20\x09-\x0D\x80-\xFF]",
    "continuations": rb"[\x80-\xBF]",
}
_KIND_OF_BYTE = bytes(
    next(
        (
            i
            for i, pattern in enumerate(_BYTE_KINDS.values(), 1)
            if re.match(pattern, bytes([b]))
        ),
        0,
    )
    for b in range(256)
)
_IS_LETTER = np.frombuffer(build_byte_table(rb"[A-Za-z\x80-\xFF]"), bool)
_IS_SENTENCE_END = np.frombuffer(build_byte_table(rb"[.!?\"]"), bool)

COUNT_NAMES = (
    *list(_BYTE_KINDS)[:-1],
    "lines",
    "duplicate_lines",
    "closed_lines",
    "words",
    "word_chars",
    "letterless_words",
    "stuttered_words",
    "repeat_words",
)


@dataclass(frozen=True)
class LineCounts:
    """Statistics for each non-blank line in ``counts``, with per-text line offsets in ``bounds``.

    - ``duplicate_lines``: lines identical to an earlier line in the same text;
    - ``closed_lines``: lines that end with terminal punctuation;
    - ``letterless_words``: words that neither start nor end with a letter;
    - ``stuttered_words``: words identical to the previous word;
    - ``repeat_words``: words in a trigram that occurs more than once in the same text.
    """

    bounds: np.ndarray
    counts: dict[str, np.ndarray]

    @classmethod
    def of(cls, column: pa.Array) -> "LineCounts":
        """Compute counts over full texts, split on line feeds. Null or blank text has no lines."""
        texts = Texts.of(column)
        words = TokenizedTexts(texts)
        data = np.frombuffer(texts.data, np.uint8)
        line_offsets = np.append(0, np.flatnonzero(data == ord("\n")) + 1)
        word_offsets = np.searchsorted(words.starts, line_offsets)
        nonblank_lines = np.flatnonzero(np.diff(word_offsets))
        starts = line_offsets[nonblank_lines]
        ends = line_offsets[nonblank_lines + 1] - 1
        word_offsets = np.append(word_offsets[nonblank_lines], len(words))
        text_offsets = np.searchsorted(starts, texts.bounds)

        byte_kinds = texts.classify(_KIND_OF_BYTE)
        byte_idx = np.flatnonzero(byte_kinds != 0)
        line_idx = owners(np.searchsorted(byte_idx, np.append(starts, len(data))))
        shape = (len(starts), len(_BYTE_KINDS))
        kind_counts = np.bincount(
            line_idx * shape[1] + byte_kinds[byte_idx] - 1,
            minlength=shape[0] * shape[1],
        )
        counts = dict(zip(_BYTE_KINDS, kind_counts.reshape(shape).T))

        has_edge_letter = (
            _IS_LETTER[data[words.starts]] | _IS_LETTER[data[words.ends - 1]]
        )
        equals_previous = np.zeros(len(words), bool)
        equals_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.owner) == 0)
        word_bytes = segment_sums(words.ends - words.starts, word_offsets)
        counts |= {
            "lines": np.ones(len(starts), np.int64),
            "duplicate_lines": _duplicate_line_mask(
                owners(text_offsets).tolist(), texts.cut(starts, ends)
            ),
            "closed_lines": _IS_SENTENCE_END[
                data[words.ends[word_offsets[1:] - 1] - 1]
            ],
            "words": np.diff(word_offsets),
            "word_chars": word_bytes - counts.pop("continuations"),
            "letterless_words": segment_sums(~has_edge_letter, word_offsets),
            "stuttered_words": segment_sums(equals_previous, word_offsets),
            "repeat_words": segment_sums(_repeated_window_mask(words, 3), word_offsets),
        }
        return cls(text_offsets, counts)

    def per_text(self) -> dict[str, np.ndarray]:
        """Sum each count over the lines of each text, in ``COUNT_NAMES`` order."""
        return {
            name: segment_sums(self.counts[name], self.bounds) for name in COUNT_NAMES
        }


def _duplicate_line_mask(text_idx: list[int], lines: list[bytes]) -> np.ndarray:
    first_seen: dict[tuple[int, bytes], int] = {}
    first_idx = [
        first_seen.setdefault(key, i) for i, key in enumerate(zip(text_idx, lines))
    ]
    return np.arange(len(first_idx)) != first_idx


def _repeated_window_mask(words: TokenizedTexts, size: int) -> np.ndarray:
    starts = words.windows(size)
    keys = (
        words.hash_windows(starts, size)
        + words.owner[starts].view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    repeated_starts = starts[order[np.repeat(run_lengths > 1, run_lengths)]]
    mask = np.zeros(len(words), bool)
    for offset in range(size):
        mask[repeated_starts + offset] = True
    return mask
