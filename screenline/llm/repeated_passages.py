"""Exact substring deduplication against earlier documents, using sharded suffix arrays.

A suffix array only finds duplicates within its own input, so identical windows must share a shard:

1. Count anchor (minimizer) occurrences to filter out windows that cannot occur in any other text.
2. Split the rest into *pieces*, runs of windows with the same anchor, and partition them by anchor.
3. Build a suffix array per shard. Adjacent suffixes with a common prefix of at least one window
   are duplicates, and only the occurrences in the earliest document are kept.

Oversized shards are split into parts, and their remaining passages are repartitioned by longer
anchors. This handles skew: neither a passage found in every document nor a very common anchor has
to fit into one task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.llm import arrays
from screenline.llm.census import (
    TokenOccurrences,
    owner_key,
    summarize_shared_occurrences,
)
from screenline.llm.frames import (
    temp_column_name,
    stored,
    sum_column,
    with_struct_fields,
)
from screenline.llm.minimizers import MAX_RUN_LENGTH, find_minimizer_runs
from screenline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from screenline.llm.texts import Texts, iter_text_chunks

# A passage occurs at each of ``offsets`` in the text identified by ``content`` hash and ``doc_id``.
_PASSAGE_SCHEMA = "content long, doc_id long, bytes binary, offsets array<int>"
_TEXT_KEY = ["content", "doc_id"]
_RESULT_SCHEMA = """
    n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary
"""
_MAX_DOC_ID = np.iinfo(np.int64).max
_SHARD_HEADROOM = 3


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove from each ``text`` every window that also occurs under a smaller ``doc_id``.

    A window is any ``window`` consecutive bytes of one UTF-8 text. Windows are matched against the
    original input, so removals neither create nor hide duplicates. Adds these columns:

    - ``n_bytes`` and ``n_removed``.
    - ``removed_spans``: the maximal ranges of removed bytes as ``(start, end)``.
    - ``kept``: the remaining bytes. A removal may split a multi-byte character.

    Null text is treated as empty. Duplicates within a document, or across rows with the same
    ``doc_id``, are kept. A null ``doc_id`` sorts last. Duplicate rows get the same result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    content_hash = F.xxhash64("text")
    texts = docs.filter(F.octet_length("text") >= window).select(
        content_hash.alias("content"), doc_id.alias("doc_id"), "text"
    )
    originals, duplicates = _split_originals_and_duplicates(texts)
    passages = _find_candidate_passages(texts, originals, window)
    spans = reduce(
        DataFrame.union, _find_repeated_spans(passages, window, shard_bytes), duplicates
    )

    temp_cols = hash_col, id_col, spans_col = (
        temp_column_name(),
        temp_column_name(),
        temp_column_name(),
    )
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    text_spans = stored(
        spans.groupBy(_TEXT_KEY).agg(F.collect_list(packed_span)).toDF(*temp_cols),
        "cuts",
    )
    join_cond = (content_hash == F.col(hash_col)) & (doc_id == F.col(id_col))
    remove_udf = F.arrow_udf(_remove_spans, _RESULT_SCHEMA).asNondeterministic()
    return with_struct_fields(
        docs.join(text_spans, join_cond, "left"), remove_udf("text", spans_col)
    ).drop(*temp_cols)


def min_doc_id_per_window(
    pieces: Texts, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return, for the window starting at each byte, the minimum doc id of the pieces containing it.

    Positions where a full window does not fit in the piece get ``_MAX_DOC_ID``.
    """
    # Vary the separator bytes so that similar pieces do not form long periodic sequences.
    symbols = np.frombuffer(pieces.data, np.uint8).copy()
    symbols[pieces.bounds[1:] - 1] = arrays.mix(
        pieces.bounds[1:].view(np.uint64)
    ).astype(np.uint8)
    data = symbols.tobytes()
    window_counts = pieces.lengths - window + 1
    starts = arrays.concat_ranges(pieces.bounds[:-1], window_counts)
    min_ids = np.full(len(data), _MAX_DOC_ID)
    min_ids[starts] = np.repeat(doc_ids, window_counts)

    suffix_array = build_suffix_array(data)
    same_as_previous = (compute_permuted_lcp(data, suffix_array) >= window).take(
        suffix_array
    )
    match_idx = np.flatnonzero(same_as_previous | np.roll(same_as_previous, -1))
    suffixes = suffix_array[match_idx]
    group_starts = np.flatnonzero(~same_as_previous[match_idx])
    group_min_ids = np.minimum.reduceat(min_ids[suffixes], group_starts)
    min_ids[suffixes] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(suffixes))
    )
    result = np.full(len(data), _MAX_DOC_ID)
    result[starts] = min_ids[starts]
    return result


def _split_originals_and_duplicates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each text's first document with its ``length``, and a full span per duplicate."""
    digests = texts.selectExpr(
        *_TEXT_KEY, "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS length"
    )
    digests = stored(digests, "catalogue")
    first_docs = digests.groupBy("digest", "content", "length").agg(
        F.min("doc_id").alias("doc_id")
    )
    originals = stored(first_docs.drop("digest"), "originals")
    duplicates = digests.join(originals, _TEXT_KEY, "left_anti")
    return (
        originals,
        duplicates.selectExpr(*_TEXT_KEY, "0 AS start", "length AS end").distinct(),
    )


def _find_candidate_passages(
    texts: DataFrame, originals: DataFrame, window: int
) -> DataFrame:
    """Extract the passages of each original text whose anchors also occur elsewhere."""
    anchor_length = max(window * 2 // 3, 1)
    radix = MAX_RUN_LENGTH + 1

    def tokenize(column: pa.Array) -> TokenOccurrences:
        runs = find_minimizer_runs(Texts.of(column), window, anchor_length)
        return TokenOccurrences(
            runs.anchors, runs.texts, runs.offsets * radix + runs.windows
        )

    def group_runs_by_owner(
        owner_keys: np.ndarray, packed_runs: np.ndarray
    ) -> pa.Table:
        order = np.lexsort((packed_runs, owner_keys))
        order = order[arrays.run_offsets(owner_keys[order], packed_runs[order])[:-1]]
        bounds = arrays.run_offsets(owner_keys[order])
        runs = arrays.to_list_array(bounds, packed_runs[order])
        return pa.table({"owner": owner_keys[order[bounds[:-1]]], "runs": runs})

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            chunk_texts, (bounds, packed_runs) = Texts.of(
                rows["text"]
            ), arrays.flatten_list_array(rows["runs"])
            text_idx, (offsets, n_windows) = arrays.owners(bounds), np.divmod(
                packed_runs.to_numpy(), radix
            )
            # Texts with colliding owner keys also get each other's runs, which may be out of bounds.
            in_bounds = (
                offsets + n_windows + window - 1 <= chunk_texts.lengths[text_idx]
            )
            starts = (chunk_texts.bounds[text_idx] + offsets)[in_bounds]
            starts, ends = arrays.merge_ranges(starts, starts + n_windows[in_bounds])
            text_idx = chunk_texts.owner_of(starts)
            offsets = (starts - chunk_texts.bounds[text_idx]).astype(np.int32)
            yield pa.record_batch(
                {
                    "content": rows["content"].take(text_idx),
                    "doc_id": rows["doc_id"].take(text_idx),
                    "bytes": pa.array(
                        chunk_texts.cut(starts, ends + window - 1), pa.binary()
                    ),
                    "offsets": arrays.to_list_array(
                        np.arange(len(text_idx) + 1), offsets
                    ),
                }
            )

    runs = summarize_shared_occurrences(
        texts,
        tokenize,
        group_runs_by_owner,
        "owner long, runs array<long>",
        expected_tokens=2
        * sum_column(originals, "length")
        // (window - anchor_length + 2),
        note_bytes=5,
    )
    candidates = originals.join(runs, owner_key("content") == F.col("owner"))
    candidates = stored(candidates.select(*_TEXT_KEY, "runs"), "suspects")
    return texts.join(candidates, _TEXT_KEY).mapInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )


def _find_repeated_spans(
    passages: DataFrame, window: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield the spans to remove from each pass, iterating until no shard needs to be split."""

    def deduplicate(shard: pa.Table) -> pa.Table:
        return _deduplicate_shard(shard.combine_chunks(), window)

    for pass_idx in count():
        anchor_length = min(max(window // 4, 1) * 2**pass_idx, window)
        split_fn = partial(
            _split_passages, window=window, anchor=anchor_length, seed=pass_idx
        )
        pieces = stored(
            passages.mapInArrow(split_fn, f"{_PASSAGE_SCHEMA}, anchor int, load int"),
            "pieces",
        )
        n_shards = sum_column(pieces, "load") // shard_bytes + 1
        pieces = pieces.withColumn("shard", F.pmod("anchor", F.lit(n_shards)))
        # Double the limit on each pass to guarantee termination even if splitting makes no progress.
        size_limit = shard_bytes * _SHARD_HEADROOM * 2**pass_idx
        part_counts = pieces.groupBy("shard").agg(
            F.ceil(F.sum("load") / size_limit).alias("parts")
        )
        oversized_shards = stored(part_counts.filter("parts > 1"), "crowded")
        parts = pieces.join(oversized_shards, "shard", "left").selectExpr(
            "shard", "pmod(content, parts) AS part", *_TEXT_KEY, "bytes", "offsets"
        )
        result = parts.groupBy("shard", "part").applyInArrow(
            deduplicate, f"{_PASSAGE_SCHEMA}, length int"
        )
        result = stored(result, "settled")
        removed = result.filter("bytes IS NULL").withColumn(
            "start", F.explode("offsets")
        )
        yield removed.selectExpr("content", "doc_id", "start", "start + length AS end")
        if oversized_shards.isEmpty():
            return
        passages = result.filter("bytes IS NOT NULL")


def _split_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into pieces, emitting each distinct piece once per text with all offsets."""
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_text_chunks(batch["bytes"])
    ):
        passages = Texts.of(rows["bytes"])
        runs = find_minimizer_runs(passages, window, anchor, seed)
        starts = passages.bounds[runs.texts] + runs.offsets
        lengths = runs.windows + window - 1
        pieces = pa.array(passages.cut(starts, starts + lengths), pa.binary())
        piece_idx = pieces.dictionary_encode().indices.to_numpy()
        content_hashes, doc_ids = (
            rows[name].to_numpy()[runs.texts] for name in _TEXT_KEY
        )
        order = np.argsort(piece_idx, kind="stable")
        group_bounds = arrays.run_offsets(
            piece_idx[order], content_hashes[order], doc_ids[order]
        )
        bounds, offsets = _shift_offsets(
            rows["offsets"], runs.texts[order], runs.offsets[order]
        )
        first_idx = order[group_bounds[:-1]]
        yield pa.record_batch(
            {
                "content": content_hashes[first_idx],
                "doc_id": doc_ids[first_idx],
                "bytes": pieces.take(first_idx),
                "offsets": arrays.to_list_array(bounds[group_bounds], offsets),
                "anchor": runs.anchors[first_idx].astype(np.int32),
                "load": (lengths[first_idx] + 4 * np.diff(bounds[group_bounds])).astype(
                    np.int32
                ),
            }
        )


def _deduplicate_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return duplicate passages with null ``bytes``, plus unresolved ones if the shard was split."""
    encoded = shard["bytes"].chunk(0).dictionary_encode()
    piece_idx = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    pieces = Texts.of(encoded.dictionary)
    piece_min_ids = np.full(len(pieces), _MAX_DOC_ID)
    np.minimum.at(piece_min_ids, piece_idx, doc_ids)
    min_ids = min_doc_id_per_window(pieces, piece_min_ids, window)

    # Allocate one slot per window in each row, plus a sentinel to terminate the row's last run.
    n_slots = pieces.lengths[piece_idx] - window + 2
    bounds = arrays.lengths_to_offsets(n_slots)
    is_duplicate = min_ids[
        arrays.concat_ranges(pieces.bounds[piece_idx], n_slots)
    ] < np.repeat(doc_ids, n_slots)

    def build_passages(mask: np.ndarray, with_bytes: bool) -> pa.Table:
        mask[bounds[1:] - 1] = False
        starts, ends = arrays.true_runs(mask)
        row_idx = np.searchsorted(bounds, starts, "right") - 1
        shifts = starts - bounds[row_idx]
        lengths = ends - starts + window - 1
        byte_starts = pieces.bounds[piece_idx[row_idx]] + shifts
        text = (
            pieces.cut(byte_starts, byte_starts + lengths)
            if with_bytes
            else [None] * len(row_idx)
        )
        return pa.table(
            {
                "content": shard["content"].take(row_idx),
                "doc_id": doc_ids[row_idx],
                "bytes": pa.array(text, pa.binary()),
                "offsets": arrays.to_list_array(
                    *_shift_offsets(shard["offsets"], row_idx, shifts)
                ),
                "length": lengths.astype(np.int32),
            }
        )

    is_split = shard["part"][0].is_valid
    return pa.concat_tables(
        [
            build_passages(is_duplicate, False),
            build_passages(~is_duplicate & is_split, True),
        ]
    )


def _shift_offsets(
    offsets: pa.Array, row_idx: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add a per-row shift to the selected offset lists and return their bounds and flat values."""
    bounds, values = arrays.flatten_list_array(offsets.take(row_idx))
    return bounds, (values.to_numpy() + np.repeat(shifts, np.diff(bounds))).astype(
        np.int32
    )


def _remove_spans(column: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove spans from each text. Spans may overlap and are packed as ``(start << 32) + end``."""

    def process_chunk(chunk: slice) -> pa.StructArray:
        texts, (bounds, packed_spans) = Texts.of(
            column[chunk]
        ), arrays.flatten_list_array(cuts[chunk])
        text_starts = texts.bounds[arrays.owners(bounds)]
        starts, ends = arrays.merge_ranges(
            *(np.divmod(packed_spans.to_numpy(), 2**32) + text_starts)
        )
        bounds = np.searchsorted(starts, texts.bounds)
        text_starts = texts.bounds[arrays.owners(bounds)]
        n_removed = arrays.segment_sums(ends - starts, bounds)
        remaining = b"".join(
            texts.cut(np.append(0, ends), np.append(starts, len(texts.data)))
        )
        offsets = arrays.lengths_to_offsets(texts.lengths - n_removed + 1).tolist()
        spans = arrays.to_struct_array(
            start=starts - text_starts, end=ends - text_starts
        )
        return arrays.to_struct_array(
            n_bytes=texts.lengths,
            n_removed=n_removed,
            removed_spans=arrays.to_list_array(bounds, spans),
            kept=pa.array(
                [
                    remaining[start : end - 1]
                    for start, end in zip(offsets, offsets[1:])
                ],
                pa.binary(),
            ),
        )

    return pa.concat_arrays(
        [process_chunk(chunk) for chunk in iter_text_chunks(column)]
    )
