"""Tests for the line classifier and voting rules.

Exact computations are checked against brute force, and models against labels.
"""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenline.llm.crf import ChainCrf
from screenline.llm.quality_classifier import QualityClassifier
from screenline.llm.quality_rules import RULES, LabelModel
from screenline.llm.queries import quality_scores, quality_verdicts
from tests.llm import samples
from tests.llm.samples import normalise_rows, random_text, table

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(text):
    def split_words(part):
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    symbols, duplicates = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, duplicates, repeats, failed


@pytest.fixture(scope="module")
def classifier(documents, labels):
    return QualityClassifier.fit(documents, labels)


def test_forward_backward_matches_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 4, 4, 5, 11])
    features = rng.normal(size=(11, 3))
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    marginals = []
    log_partition = 0
    transition_counts = np.zeros((2, 2))
    for emissions in filter(len, np.split(features @ crf.weights, offsets[1:-1])):
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals.extend(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    assert crf.marginals(features, offsets) == pytest.approx(marginals)
    actual_log_partition, expectations = crf.expectations(features, offsets)
    assert [actual_log_partition, *expectations[-4:]] == pytest.approx(
        [log_partition, *transition_counts.ravel()]
    )


def test_held_out_predictions_match_labels(spark, corpus, labels):
    scored = (
        quality_scores(spark, corpus)
        .join(labels, "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (scored.predicted == scored.quality).groupby(
        scored.quality
    ).mean().min() > 0.94


def test_junk_lines_score_low_and_document_score_is_length_weighted(
    spark, classifier, documents, labels
):
    def get_longest_lines(df):
        lines = df.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
        return [
            line for (line,) in lines.orderBy(F.length("line").desc(), "line").take(4)
        ]

    labelled = documents.join(labels, "doc_id")
    good_lines = get_longest_lines(labelled.where("quality = 1"))
    junk_lines = get_longest_lines(labelled.where("quality = 0 AND text LIKE '%###%'"))
    lines = [*good_lines, junk_lines[0][:200], junk_lines[1][:200]]
    row = classifier.score(table(spark, [(1, "\n".join(lines))])).first()
    assert row.line_scores[0] > row.line_scores[-1] and row.line_scores[-1] < 0.5
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=lengths), abs=1e-6
    )


def test_scores_edge_case_rows(spark, classifier):
    docs = samples.with_edge_case_rows([random_text(n, 60) for n in range(3)])
    input_df = samples.with_conflicting_columns(table(spark, docs), "score", "good")
    scored = classifier.score(input_df)
    rows = scored.select("text", "score", "predicted").collect()
    assert len(rows) == len(docs) and all(0 <= score <= 1 for _, score, _ in rows)
    assert {row[1:] for row in rows if not (row.text or "").strip()} == {(0, 0)}
    samples.assert_columns_preserved(scored, "good")
    assert classifier.keep_good(input_df).columns == input_df.columns


def test_null_conflicting_and_unmatched_labels_do_not_bias_classifier(spark):
    docs = table(spark, [(1, "one"), (2, "two"), (None, "three")])
    label_rows = [(1, 0), (1, 1), (2, None), (None, 0), (9, 0)]
    labels = table(spark, label_rows, "doc_id long, quality int")
    model = QualityClassifier.fit(docs, labels)
    assert {row.score for row in model.score(docs).collect()} == {0.5}
    assert model.score(table(spark, [])).isEmpty()


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    texts = [
        random_text(n, 7 * n, vocabulary=3 + n).replace("w1 ", "\n") for n in range(30)
    ]
    docs = samples.with_edge_case_rows(
        [*texts, "a\r\na\n \n \na\r\n<b>|#", "a a a a", "a b c"]
    )
    input_df = samples.with_conflicting_columns(table(spark, docs), "kept", "counts")
    predictions = LabelModel.fit(input_df).judge(input_df)
    expected = [(doc_id, *expected_metrics(text or "")) for doc_id, text in docs]
    assert normalise_rows(
        predictions.select("doc_id", *METRIC_COLUMNS)
    ) == normalise_rows(expected)
    assert predictions.where("kept AND base_failed OR kept IS NULL").isEmpty()
    samples.assert_columns_preserved(predictions, "counts")


def test_expectation_maximisation_recovers_rule_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.75, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.from_votes(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.75, *accuracies], abs=0.02
    )


def test_rule_predictions_match_unseen_labels(spark, corpus, labels):
    predictions = (
        quality_verdicts(spark, corpus)
        .where("NOT base_failed")
        .select("doc_id", "kept")
    )
    rows = predictions.join(labels, "doc_id").toPandas()
    assert (rows.kept == rows.quality).groupby(rows.quality).mean().min() > 0.95


def test_single_negative_vote_does_not_reject_document(documents):
    no_trailing_periods_df = documents.withColumn(
        "text", F.regexp_replace("text", r"(?m)\.$", "")
    )
    predictions = LabelModel.fit(documents).judge(no_trailing_periods_df)
    single_negative_df = predictions.where(F.array_remove("votes", 1) == F.lit([-1]))
    assert (
        single_negative_df.count() > 100
        and single_negative_df.where("NOT base_failed AND NOT kept").isEmpty()
    )


def test_rules_handle_empty_input(spark):
    empty_df = table(spark, [])
    assert LabelModel.fit(empty_df).judge(empty_df).collect() == []
