"""Detect benchmark contamination in training documents to prevent test set leakage."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    distinct,
    merge_ranges,
    concat_ranges,
)
from screenline.llm.expressions import let, prefix_scan
from screenline.llm.frames import per_text, temp_column_name, stored, flatten_struct
from screenline.llm.texts import Texts, TokenizedTexts, build_byte_table
from screenline.llm.wu_manber import WuManber

WORD_BYTES = build_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Flag the words in each ``text`` that match an n-gram from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits.
    Non-ASCII characters count as letters, and only A-Z are lowercased. An n-gram is ``window``
    consecutive words of an item; a shorter item is treated as a single n-gram. Added columns:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a match;
    - ``hit_spans``: contiguous runs of matched words, as ``(start, end)`` word offsets;
    - ``item_ids``: sorted ids of the items with a matching n-gram;
    - ``contaminated``: whether any word matched.

    The benchmark is split into blocks of at most ``block_bytes`` plus one item. Each block is
    broadcast and requires one scan of the documents; a single block needs no shuffle.

    Null or empty documents and items have no words. Items with a null id still match but are
    omitted from ``item_ids``. Benchmark items are deduplicated; duplicate documents are preserved.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_schema = f"n_words long, spans array<struct<start: long, end: long>>, items array<{id_type}>"
    search_exprs = (
        per_text(BenchmarkIndex(block, window).search, result_schema)("text")
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    result_col = temp_column_name()
    annotated_df = docs.withColumn(result_col, next(search_exprs))
    spans = F.col(result_col)["spans"]
    items = F.col(result_col)["items"]
    if extra_hit_dfs := [
        stored(_find_matches_by_text(docs, expr), "hits") for expr in search_exprs
    ]:
        digest_col = temp_column_name()
        extra_results_col = temp_column_name()
        hits = reduce(DataFrame.union, extra_hit_dfs).groupBy(
            F.col("digest").alias(digest_col)
        )
        hits = hits.agg(F.collect_list("found").alias(extra_results_col))
        annotated_df = annotated_df.join(
            hits, F.sha2("text", 256) == F.col(digest_col), "left"
        )
        block_results = F.array_append(
            F.coalesce(extra_results_col, F.array()), F.col(result_col)
        )
        spans = _merge_spans(F.flatten(block_results["spans"]))
        items = F.flatten(block_results["items"])
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    result = F.struct(
        F.col(result_col)["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        F.sort_array(F.array_distinct(F.array_compact(items))).alias("item_ids"),
        (F.size(spans) > 0).alias("contaminated"),
    )
    temp_cols = set(annotated_df.columns) - set(docs.columns)
    return flatten_struct(annotated_df.withColumn(result_col, result), result_col).drop(
        *temp_cols
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    annotated_df = find_contamination(wrapped_df, benchmark, **options)
    return annotated_df.filter(~F.col("contaminated")).select("row.*")


class BenchmarkIndex:
    """Index from distinct benchmark n-grams to the items that contain them.

    Each n-gram length gets its own matcher, because a Wu-Manber shift can never exceed the length
    of the shortest pattern in the table.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        self.ids = items["item_id"].combine_chunks()
        words = TokenizedTexts(Texts.of(items["text"], lower=True), WORD_BYTES)
        sizes = np.minimum(words.counts, window)
        self.matchers = []
        for size in distinct(sizes[sizes > 0]).tolist():
            starts, starts_by_ngram = words.windows(size), defaultdict(list)
            for start in starts[sizes[words.owner[starts]] == size].tolist():
                starts_by_ngram[words.phrase(start, size)].append(start)
            offsets = lengths_to_offsets(
                [len(group) for group in starts_by_ngram.values()]
            )
            starts = np.array(
                [start for group in starts_by_ngram.values() for start in group]
            )
            matcher = WuManber(list(starts_by_ngram), words, starts[offsets[:-1]], size)
            self.matchers.append((matcher, offsets, words.owner[starts]))

    def search(self, column: pa.Array) -> pa.StructArray:
        """Return the word count, matched spans and matching item ids for each text."""
        words = TokenizedTexts(Texts.of(column, lower=True), WORD_BYTES)
        starts, ends, text_item_keys = ([np.empty(0, np.int64)] for _ in range(3))
        for matcher, offsets, items in self.matchers:
            match_starts, patterns = matcher.search(words)
            text_idx = words.owner[match_starts]
            # Leave a gap after each text so that spans from adjacent texts are not merged.
            starts.append(match_starts + text_idx)
            ends.append(match_starts + text_idx + matcher.size)
            text_idx, patterns = np.divmod(
                distinct(text_idx * len(offsets) + patterns), len(offsets)
            )
            counts = offsets[patterns + 1] - offsets[patterns]
            item_idx = items[concat_ranges(offsets[patterns], counts)]
            text_item_keys.append(np.repeat(text_idx, counts) << 32 | item_idx)
        row_idx = np.arange(len(column) + 1)
        starts, ends = merge_ranges(np.concatenate(starts), np.concatenate(ends))
        span_offsets = np.searchsorted(starts, words.bounds + row_idx)
        text_starts = np.repeat((words.bounds + row_idx)[:-1], np.diff(span_offsets))
        text_idx, item_idx = np.divmod(distinct(np.concatenate(text_item_keys)), 2**32)
        return to_struct_array(
            n_words=words.counts,
            spans=to_list_array(
                span_offsets,
                to_struct_array(start=starts - text_starts, end=ends - text_starts),
            ),
            items=to_list_array(
                np.searchsorted(text_idx, row_idx), self.ids.take(item_idx)
            ),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition distinct items into one or more blocks, checking sizes before collecting."""
    items = benchmark.filter("text != ''").select("item_id", "text").distinct()
    text_bytes = F.octet_length("text")
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(text_bytes) - F.max(text_bytes)).alias("load")
        )
        max_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if max_size <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        n_blocks = -(-n_blocks * max_size // block_bytes)


def _find_matches_by_text(docs: DataFrame, search_expr: Column) -> DataFrame:
    results_df = docs.select(
        F.sha2("text", 256).alias("digest"), search_expr.alias("found")
    )
    return results_df.filter("size(found.spans) > 0").distinct()


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge(starts: Column, max_ends: Column) -> Column:
        def can_merge(start: Column, end: Column) -> Column:
            return F.coalesce(start <= end, F.lit(False))

        return F.zip_with(
            F.filter(
                starts, lambda start, i: ~can_merge(start, F.get(max_ends, i - 1))
            ),
            F.filter(max_ends, lambda end, i: ~can_merge(F.get(starts, i + 1), end)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_spans = F.sort_array(spans)
    max_ends = prefix_scan(sorted_spans["end"], F.greatest)
    return let(
        sorted_spans["start"],
        lambda starts: let(max_ends, lambda ends: merge(starts, ends)),
    )
