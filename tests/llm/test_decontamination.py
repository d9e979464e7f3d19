"""Tests comparing Wu-Manber search with a brute-force scan."""

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from screenline.llm.corpus import read_table
from screenline.llm.decontamination import (
    WORD_BYTES,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from screenline.llm.queries import benchmark_overlap
from screenline.llm.texts import Texts, TokenizedTexts
from tests.llm import samples
from tests.llm.samples import normalise_rows, random_text, table

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(docs, items, window=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hits.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]] - {None}
        yield doc_id, len(words), len(hits), samples.find_contiguous_ranges(
            hits
        ), sorted(matched_ids), bool(hits)


@pytest.mark.parametrize(
    "block_bytes", [2**20, 150], ids=["one_block", "several_blocks"]
)
def test_hits_match_brute_force_on_small_vocabulary_and_edge_cases(spark, block_bytes):
    items = [(n, random_text(n, 3 + n, vocabulary=4)) for n in range(14)]
    items += [(20, None), (21, "?!"), (22, "É"), (None, "again AND again"), items[5]]
    docs = samples.with_edge_case_rows(
        [random_text(-n, 9 * n, vocabulary=4).upper() for n in range(1, 40)]
    )
    result = find_contamination(
        samples.with_conflicting_columns(
            table(spark, docs), "n_hit", "digest", "found"
        ),
        table(spark, items, ITEMS_SCHEMA),
        window=6,
        block_bytes=block_bytes,
    )
    assert normalise_rows(result.select(*RESULT_COLUMNS)) == normalise_rows(
        brute_force(docs, items, 6)
    )
    samples.assert_columns_preserved(result, "digest", "found")


def test_window_does_not_cross_document_boundaries(spark):
    words = random_text(1, 10).split()
    docs = [(1, " ".join(words[:5])), (2, " ".join(words[5:])), (3, ",\n".join(words))]
    input_df = samples.with_conflicting_columns(
        table(spark, docs), "row", "contaminated"
    )
    clean_df = drop_contaminated(
        input_df, table(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    )
    assert normalise_rows(clean_df.select("doc_id", "text")) == docs[:2]
    samples.assert_columns_preserved(clean_df, "row", "contaminated")


def test_shift_table_skips_most_positions(monkeypatch):
    items = pa.table(
        {"item_id": range(50), "text": [random_text(n, 40) for n in range(50)]}
    )
    [(matcher, _, _)] = BenchmarkIndex(items, 10).matchers
    words = TokenizedTexts(Texts([random_text("clean", 20_000).encode()]), WORD_BYTES)
    probed = []
    hash_windows = words.hash_windows
    monkeypatch.setattr(
        words,
        "hash_windows",
        lambda positions, size: probed.extend(positions)
        or hash_windows(positions, size),
    )
    matcher.stops(words)
    assert len(probed) < len(words) / 5


def test_handles_empty_inputs(spark):
    docs = table(spark, [(1, "some words")])
    empty_items = table(spark, [], ITEMS_SCHEMA)
    result = find_contamination(docs, empty_items).select(*RESULT_COLUMNS)
    assert normalise_rows(result) == [(1, 2, 0, (), (), False)]
    assert find_contamination(table(spark, []), docs.toDF("item_id", "text")).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, corpus, documents):
    items = read_table(spark, corpus, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, _, ids, contaminated in brute_force(
            documents["doc_id", "text"].collect(), items
        )
    ]
    assert any(row[-1] for row in expected)
    assert normalise_rows(benchmark_overlap(spark, corpus)) == normalise_rows(expected)
