"""Test suffix arrays against naive sorting and sharded passage removal against brute force."""

import random
from hashlib import sha256
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from screenline.llm import census, queries, repeated_passages
from screenline.llm.minimizers import find_minimizer_runs
from screenline.llm.repeated_passages import remove_repeated_passages
from screenline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from screenline.llm.texts import Texts
from tests.llm import samples
from tests.llm.samples import normalise_rows, random_text, table

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept")
SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=200).map(bytes)


def brute_force(docs, window=50):
    ranked = [
        (float("inf") if n is None else n, n, (text or "").encode()) for n, text in docs
    ]
    first_rank = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - window + 1):
            first_rank.setdefault(data[start : start + window], rank)
    for rank, doc_id, data in ranked:
        starts = {
            n
            for n in range(len(data) - window + 1)
            if first_rank[data[n : n + window]] < rank
        }
        removed = {
            n
            for start, end in samples.find_contiguous_ranges(starts)
            for n in range(start, end + window - 1)
        }
        kept_bytes = bytes(byte for n, byte in enumerate(data) if n not in removed)
        yield doc_id, len(data), len(removed), samples.find_contiguous_ranges(
            removed
        ), kept_bytes


@settings(deadline=None, database=None)
@given(
    st.binary(max_size=200)
    | SMALL_ALPHABET_BYTES
    | SMALL_ALPHABET_BYTES.map(lambda data: data[:9] * 20)
)
def test_suffix_array_and_lcp_match_brute_force(data):
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *suffix_array], suffix_array)
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, database=None)
@given(
    st.lists(SMALL_ALPHABET_BYTES, max_size=4), st.integers(1, 12), st.integers(0, 6)
)
def test_runs_cover_each_window_once_and_equal_windows_share_minimizer(
    texts, anchor_size, extra_bytes
):
    texts, window, minimizers, covered = (
        [*texts, b"".join(texts)],
        anchor_size + extra_bytes,
        {},
        [],
    )
    for minimizer, text_index, offset, count in zip(
        *find_minimizer_runs(Texts(texts), window, anchor_size)
    ):
        for start in range(offset, offset + count):
            assert (
                minimizers.setdefault(
                    texts[text_index][start : start + window], minimizer
                )
                == minimizer
            )
            covered.append((text_index, start))
    assert covered == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_removal_matches_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(census, "ENTRIES_PER_BUCKET", 5000)
    rng = random.Random(3)
    source = random_text(0, 400) + " é😀" * 40

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([49, 50, 51, 120])]

    texts = [
        f"{random_text(n, 20)}#{sample_excerpt()}{n}{sample_excerpt()}"
        for n in range(1, 40)
    ]
    texts += [
        texts[3],
        "z" * 49,
        "z" * 49,
        random_text("own", 30) * 2,
        "y" * 50,
        "and again " * 9000,
    ]
    docs = samples.with_edge_case_rows(texts)
    input_df = samples.with_conflicting_columns(
        table(spark, docs).repartition(3), "kept", "row", "start"
    )
    result_df = remove_repeated_passages(input_df, shard_bytes=20_000)
    assert normalise_rows(result_df.select(*RESULT_COLUMNS)) == normalise_rows(
        brute_force(docs)
    )
    samples.assert_columns_preserved(result_df, "row", "start")


def test_skewed_passage_is_split_across_tasks_and_removed(at_scale, monkeypatch):
    labels = []
    original_stored = repeated_passages.stored
    monkeypatch.setattr(
        repeated_passages,
        "stored",
        lambda df, label: labels.append(label) or original_stored(df, label),
    )
    docs = [
        (
            n,
            f"{random_text(n, 9, 3)} {random_text('common', 6)} {random_text(-n, 9, 3)}",
        )
        for n in range(400)
    ]
    result_df = remove_repeated_passages(
        table(at_scale, docs), window=24, shard_bytes=2000
    )
    assert labels.count("settled") > 1
    assert normalise_rows(result_df.select(*RESULT_COLUMNS)) == normalise_rows(
        brute_force(docs, 24)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, corpus, documents):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force(
            documents["doc_id", "text"].collect()
        )
    ]
    assert normalise_rows(queries.repeated_passages(spark, corpus)) == normalise_rows(
        expected
    )
