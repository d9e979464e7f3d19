"""Tests for language identification on held-out documents, unknown languages and edge cases."""

import pyarrow as pa
import pytest

from screenline.llm.language import LanguageModel, ngram_counts
from screenline.llm.queries import languages
from tests.llm import samples
from tests.llm.samples import normalise_rows, table

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(documents):
    return LanguageModel.fit(documents, max_documents=150)


def test_ngrams_ignore_case_punctuation_and_adjacent_texts():
    def get_ngrams(texts, i):
        offsets, features, counts = ngram_counts(pa.array(texts))
        return dict(
            zip(
                features[offsets[i] : offsets[i + 1]],
                counts[offsets[i] : offsets[i + 1]],
            )
        )

    baseline = get_ngrams(["été ab"], 0)
    assert get_ngrams(["x", None, "(ÉTÉ, 12 Ab)\n", "y"], 2) == baseline
    assert sum(baseline.values()) == 8 + 7 + 6 + 5


def test_identifies_language_of_held_out_documents(spark, corpus, documents):
    rows = (
        languages(spark, corpus).join(documents, "doc_id").where("held_out").toPandas()
    )
    assert (rows.lang == rows.lang_pred).mean() > 0.98 and rows.rejected.mean() < 0.02


def test_each_language_has_multiple_centroids(model):
    assert all(model.languages.count(lang) > 1 for lang in ("de", "en", "es", "fr"))


@pytest.mark.parametrize("repeated", ["слово за слово", "12345"])
@pytest.mark.parametrize("max_documents", [1, 20])
def test_duplicates_do_not_shrink_language_sample(spark, repeated, max_documents):
    rows = [(f"слово {'да' * n}", "xx") for n in range(30)] + [("plain words", "yy")]
    docs = table(spark, rows + [(repeated, "xx")] * 50_000, LABELLED_SCHEMA)
    model = LanguageModel.fit(docs, max_documents=max_documents)
    # A second centroid requires at least 20 texts.
    assert model.languages == ["xx"] * (1 + max_documents // 20) + ["yy"]
    assert model.identify(table(spark, [(1, "слово")])).first().nearest == "xx"


def test_texts_far_from_all_centroids_are_rejected(spark, model):
    unknown_language_texts = [
        "Καλημέρα, τι κάνετε σήμερα; Ο καιρός είναι ωραίος.",
        "Сегодня хорошая погода.",
    ]
    result = model.identify(table(spark, enumerate(unknown_language_texts)))
    assert {
        (r.language, r.rejected, r.nearest in model.languages) for r in result.collect()
    } == {("und", True, True)}


def test_nearest_language_is_undetermined_only_for_texts_without_letters(spark, model):
    docs = samples.with_edge_case_rows(["12 + 3 = 15", "\u0301😀", "the"])
    result = model.identify(
        samples.with_conflicting_columns(table(spark, docs), "score", "lang", "draw")
    )
    rows = result.select("text", "nearest", "score").collect()
    assert len(rows) == len(docs)
    for text, nearest, score in rows:
        assert (nearest != "und") == any(
            map(str.isalpha, text or "")
        ) and 0 <= score <= 1
    samples.assert_columns_preserved(result, "lang", "draw")


def test_ties_break_alphabetically_and_fit_ignores_nulls(spark):
    docs = table(
        spark,
        [("same", "yy"), ("same", "xx"), ("same", None), (None, "aa")],
        LABELLED_SCHEMA,
    )
    result = LanguageModel.fit(docs).identify(docs)
    assert normalise_rows(result.select("nearest")) == [
        ("und",),
        ("xx",),
        ("xx",),
        ("xx",),
    ]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = LanguageModel.fit(empty_df)
    assert model.identify(table(spark, [(1, "words")])).first().nearest == "und"
    assert model.identify(empty_df).isEmpty()
