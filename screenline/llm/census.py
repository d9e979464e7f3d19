"""Prefilter for tokens that occur in more than one text of a corpus.

Most shingles and passages occur only once, so filtering them out first removes nearly all the work
from the exact operators. There are hundreds of entries per document, so they are shuffled as
packed byte strings rather than as individual rows.

The filter has no false negatives: a token shared by two texts is always reported. Occasional false
positives are possible.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.llm.arrays import contains, distinct, run_offsets
from screenline.llm.texts import iter_text_chunks

ENTRIES_PER_BUCKET = 2**20
_OWNER_BYTES = 6
_TAG_BYTES = 4
_CHUNK_BYTES = 2**22
_KNOWN_SHARED = 0
_NO_OWNER = 0
_PACKED_BUCKET_SCHEMA = "bucket long, entries binary"


class TokenOccurrences(NamedTuple):
    """64-bit token hashes, each with its text index and a pass-through payload (``notes``)."""

    tokens: np.ndarray
    texts: np.ndarray
    notes: np.ndarray


def owner_key(content: Column | str) -> Column:
    """Truncate a 64-bit ``content`` hash to the nonzero key that identifies its text."""
    return F.greatest(F.shiftrightunsigned(content, 64 - 8 * _OWNER_BYTES), F.lit(1))


def summarize_shared_occurrences(
    texts: DataFrame,
    tokenize: Callable[[pa.Array], TokenOccurrences],
    summarize: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
    *,
    expected_tokens: int,
    note_bytes: int = 0,
) -> DataFrame:
    """Summarize the occurrences of shared tokens in ``(content, text)`` rows.

    ``summarize`` receives the owner keys and payloads of all shared occurrences for a subset of
    texts. Neither frequent tokens nor duplicate texts cause skew: each task deduplicates its texts
    and marks repeated tokens as shared locally, sending a single marker to the token's bucket.
    """
    num_buckets = expected_tokens // ENTRIES_PER_BUCKET + 1
    widths = (_TAG_BYTES, _OWNER_BYTES, note_bytes)

    def bucket_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_shared = np.empty(0, np.uint64)
        for batch in _deduplicate_batches(batches):
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                tokens, owners, payloads = _tokenize_and_sort(batch[chunk], tokenize)
                offsets = run_offsets(tokens)
                is_known = contains(known_shared, tokens[offsets[:-1]])
                is_repeated = np.diff(offsets) > 1
                is_shared = np.repeat(is_known | is_repeated, np.diff(offsets))
                if is_shared.any():
                    tags = np.full(is_shared.sum(), _KNOWN_SHARED)
                    entries = _pack(
                        (tags, owners[is_shared], payloads[is_shared]), widths
                    )
                    yield _build_bucket_batch(
                        np.full(len(tags), owners.sum() % num_buckets), entries
                    )
                marker_idx = offsets[:-1][is_repeated & ~is_known]
                known_shared = np.sort(
                    np.concatenate((known_shared, tokens[marker_idx]))
                )
                owners[marker_idx], is_shared[marker_idx] = _NO_OWNER, False
                emit_idx = np.flatnonzero(~is_shared)
                buckets = (tokens[emit_idx] >> np.uint64(32)) * np.uint64(
                    num_buckets
                ) >> np.uint64(32)
                yield _build_bucket_batch(
                    buckets,
                    _pack(
                        (tokens[emit_idx], owners[emit_idx], payloads[emit_idx]), widths
                    ),
                )

    def filter_shared(token_bucket: pa.Table) -> pa.Table:
        tags, owners, payloads = _unpack(token_bucket["entries"], widths)
        order = np.sort(tags << 31 | np.arange(len(tags))) & (2**31 - 1)
        tags, owners = tags[order], owners[order]
        offsets = run_offsets(tags)
        has_multiple_owners = np.minimum.reduceat(
            owners, offsets[:-1]
        ) != np.maximum.reduceat(owners, offsets[:-1])
        is_shared = (
            np.repeat(has_multiple_owners, np.diff(offsets)) | (tags == _KNOWN_SHARED)
        ) & (owners != _NO_OWNER)
        owners = owners[is_shared]
        payloads = payloads[order[is_shared]]
        order = np.argsort(owners % num_buckets)
        entries = _pack((owners[order], payloads[order]), widths[1:])
        return pa.table(_build_bucket_batch(owners[order] % num_buckets, entries))

    def summarize_bucket(owner_bucket: pa.Table) -> pa.Table:
        return summarize(*_unpack(owner_bucket["entries"], widths[1:]))

    keyed_df = texts.select("content", owner_key("content").alias("owner"), "text")
    shared_df = (
        keyed_df.mapInArrow(bucket_tokens, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(filter_shared, _PACKED_BUCKET_SCHEMA)
    )
    return shared_df.groupBy("bucket").applyInArrow(summarize_bucket, schema)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.empty(0, np.int64)
    for batch in batches:
        content_hashes, first_idx = np.unique(
            batch["content"].to_numpy(), return_index=True
        )
        yield batch.take(np.sort(first_idx[~contains(seen, content_hashes)]))
        seen = distinct(np.concatenate((seen, content_hashes)))


def _tokenize_and_sort(
    batch: pa.RecordBatch, tokenize: Callable
) -> tuple[np.ndarray, ...]:
    owner_keys, parts = batch["owner"].to_numpy(), []
    for chunk in iter_text_chunks(batch["text"]):
        tokens, text_idx, payloads = tokenize(batch["text"][chunk])
        parts.append((tokens, owner_keys[chunk][text_idx], payloads))
    tokens, owners, payloads = map(np.concatenate, zip(*parts))
    order = np.argsort(tokens)
    return tokens[order], owners[order], payloads[order]


def _pack(columns: tuple[np.ndarray, ...], widths: tuple[int, ...]) -> np.ndarray:
    """Pack the low-order bytes of each 64-bit column into one fixed-width row per entry."""
    return np.hstack(
        [c.view(np.uint8).reshape(-1, 8)[:, :w] for c, w in zip(columns, widths)]
    )


def _unpack(entries: pa.ChunkedArray, widths: tuple[int, ...]) -> Iterator[np.ndarray]:
    padded = b"".join([*entries.to_pylist(), bytes(8)])
    entry_size = sum(widths)
    offset = 0
    count = (len(padded) - 8) // entry_size
    for width in widths:
        yield np.ndarray(count, "<i8", padded, offset, (entry_size,)) & (256**width - 1)
        offset += width


def _build_bucket_batch(buckets: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    """Build a record batch with one row per bucket from entries already sorted by bucket."""
    offsets = run_offsets(buckets)
    packed = [entries[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    columns = [
        pa.array(buckets[offsets[:-1]], pa.int64()),
        pa.array(packed, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "entries"])
