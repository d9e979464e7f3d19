"""Batches of texts stored in a contiguous UTF-8 buffer, with word tokenization and hashing."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    owners,
    batch_slices,
    concat_ranges,
    segment_sums,
    true_runs,
)

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 2**19


def build_byte_table(character_class: bytes) -> bytes:
    """Build a ``bytes.translate`` table: 1 for bytes in a regex character class, otherwise 0."""
    return bytes(
        re.fullmatch(character_class, bytes([byte])) is not None for byte in range(256)
    )


NON_WHITESPACE_TABLE = build_byte_table(rb"[^\x20\x09-\x0D]")


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a text column into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    return batch_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def sliding_uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


class Texts:
    """A batch of texts concatenated in ``data``, with a newline appended to each."""

    def __init__(self, texts: Sequence[bytes], *, lower: bool = False) -> None:
        data = b"\n".join([*texts, b""])
        self.data = data.lower() if lower else data
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = lengths_to_offsets(self.lengths + 1)

    @classmethod
    def of(cls, column: pa.Array, *, lower: bool = False) -> "Texts":
        """Build from an Arrow column, treating nulls as empty. ``lower`` lowercases ASCII only."""
        return cls(
            column.cast(pa.large_binary()).fill_null(b"").to_pylist(), lower=lower
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def classify(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each ``[start, end)`` range."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each range, reading eight at a time."""
        windows = sliding_uint64_windows(self.data)
        lengths = ends - starts
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix(windows[starts] & masks.take(lengths, mode="clip"))
        long_ranges = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_ranges] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        range_ids = np.repeat(long_ranges, n_tail_blocks)
        tail_blocks = windows[starts[range_ids] + offsets] & masks.take(
            lengths[range_ids] - offsets, mode="clip"
        )
        hashes[long_ranges] += segment_sums(
            mix(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_tail_blocks),
        )
        return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


class TokenizedTexts:
    """Texts tokenized into words: maximal runs of the bytes flagged in a lookup table."""

    def __init__(self, texts: Texts, table: bytes = NON_WHITESPACE_TABLE) -> None:
        self.texts = texts
        self.starts, self.ends = true_runs(texts.classify(table).view(bool))
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.owner = owners(self.bounds)
        self.hashes = texts.hash(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def phrase(self, start: int, size: int) -> bytes:
        """Return ``size`` consecutive words from word index ``start``, joined by single spaces."""
        span = slice(start, start + size)
        return b" ".join(self.texts.cut(self.starts[span], self.ends[span]))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def hash_windows(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Compute a 64-bit hash of the ``size``-word window at each given word index."""
        hashes = self.hashes[window_starts]
        for offset in range(1, size):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset:][window_starts]
        return mix(hashes)
