"""Pipeline tests on the sample corpus plus synthetic duplicates, benchmark leaks, PII and edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenline.llm.corpus import read_table
from screenline.llm.frames import stored
from tests.llm import samples
from tests.llm.samples import table

ORIGINAL, COPY, NEAR_COPY, LEAK, PRIVATE, JUNK = range(-9, -3)


@pytest.fixture(scope="module")
def results(spark, corpus, documents, labels):
    """Run the stages in sequence and return the input followed by each stage's output."""
    good_docs = documents.join(labels, "doc_id").filter(
        "quality = 1 AND n_chars BETWEEN 2000 AND 4000"
    )
    # Reversing the word order keeps a good text prose-like but avoids overlap with the sample.
    text_a, text_b, text_c = (
        " ".join(reversed(row.text.split()))
        for row in good_docs.orderBy("doc_id").take(3)
    )
    benchmark_text = read_table(spark, corpus, "benchmark").first().text
    injected = {
        ORIGINAL: text_a,
        COPY: text_a,
        NEAR_COPY: f"{text_a} The end.",
        LEAK: f"{text_b}\n{benchmark_text}",
        PRIVATE: f"{text_c} Quillon to ann@host.example.",
        JUNK: text_c.replace(" ", "### "),
    }
    rows = [
        *injected.items(),
        (ORIGINAL, text_a),
        *((None, text) for text in samples.EDGE_CASE_TEXTS),
    ]
    docs = documents.unionByName(table(spark, rows), allowMissingColumns=True)
    dfs = [samples.with_conflicting_columns(docs, "score", "row", "spans", "size")]
    for name, stage in corpus_pipeline.STAGES:
        dfs.append(stored(stage(spark, dfs[-1], corpus), name))
    return dfs


def test_injected_rows_are_dropped_at_expected_stages(results):
    injected_ids = [
        sorted(row.doc_id for row in df.filter("doc_id < 0").collect())
        for df in results
    ]
    assert injected_ids[1:5] == [
        [ORIGINAL, ORIGINAL, COPY, NEAR_COPY, LEAK, PRIVATE],
        [ORIGINAL, LEAK, PRIVATE],
        [ORIGINAL, PRIVATE],
        [ORIGINAL, PRIVATE],
    ]


def test_pii_is_redacted_and_other_texts_are_unchanged(results):
    before, after = (dict(df["doc_id", "text"].collect()) for df in results[3:5])
    assert after[PRIVATE].endswith(" to [EMAIL].") and "Quillon" not in after[PRIVATE]
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not set(text) & set("@0123456789")
    )
    assert results[4].filter("n_chars != length(text)").isEmpty()


def test_stages_preserve_schema_and_most_documents(results):
    assert all(df.dtypes == results[0].dtypes for df in results[1:5])
    samples.assert_columns_preserved(results[-1], "score", "row", "spans", "size")
    assert results[4].count() > 0.7 * results[0].count()


def test_mixing_increases_word_count_by_50_percent(results):
    word_count = F.sum(F.regexp_count("text", F.lit(r"\S+")))
    before, after = (df.agg(word_count).first()[0] for df in results[4:])
    assert after == pytest.approx(1.5 * before, rel=0.02)


@pytest.mark.parametrize(("stage", "kept"), [(1, 11), (2, 13), (3, 13)])
def test_downstream_stages_handle_edge_case_rows(spark, corpus, stage, kept):
    rows = samples.with_edge_case_rows([samples.random_text(n, 40) for n in range(3)])
    docs = table(spark, [row for row in rows if row[1] != "x"])
    assert corpus_pipeline.STAGES[stage][1](spark, docs, corpus).count() == kept


def test_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
