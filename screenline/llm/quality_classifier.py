"""Learned quality scoring: classify each line as good or bad using its neighbours as context."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    flatten_list_array,
)
from screenline.llm.crf import ChainCrf
from screenline.llm.frames import per_text, with_struct_fields
from screenline.llm.line_counts import LineCounts

_PER_CHARACTER_COUNTS = (
    "capitals",
    "digits",
    "symbols",
    "stops",
    "exclamations",
    "commas",
    "other_marks",
)
_PER_WORD_COUNTS = ("letterless_words", "stuttered_words", "repeat_words")
_PER_LINE_COUNTS = ("duplicate_lines", "closed_lines")
_TRAINING_CHAIN_LENGTH = 48


@dataclass(frozen=True)
class QualityClassifier:
    """A quality classifier that uses a conditional random field (CRF) over the lines of a text."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_documents: int = 5000,
        max_lines: int = 24
    ) -> "QualityClassifier":
        """Train on rows ``(doc_id, text)`` and labels ``(doc_id, quality)``, where 1 means good.

        The sample is limited to the ``max_documents`` labelled ids with the lowest hashes and the
        middle ``max_lines`` lines of each text. Lines inherit their document's label. Training
        chains span document boundaries so that the model also sees label transitions.

        Null labels and ids with conflicting labels are ignored. If there are no labelled lines,
        the model assigns every line a probability of 0.5.
        """
        labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
        valid_labels = labels_by_doc.agg(F.expr("avg(int(quality)) AS good")).filter(
            "good IN (0, 1)"
        )
        sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
        sample = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = sample.groupBy("doc_id", "good").agg(F.min("text").alias("text"))

        def featurize_middle_lines(column: pa.Array) -> pa.ListArray:
            lines = LineCounts.of(column)
            sample_sizes = np.minimum(np.diff(lines.bounds), max_lines)
            starts = (lines.bounds[:-1] + lines.bounds[1:] - sample_sizes) // 2
            rows = line_features(lines)[concat_ranges(starts, sample_sizes)].astype(
                np.float32
            )
            return to_list_array(
                lengths_to_offsets(sample_sizes) * rows.shape[1], rows.ravel()
            )

        features_col = per_text(featurize_middle_lines, "array<float>")("text").alias(
            "features"
        )
        table = sample.select(
            F.xxhash64("doc_id").alias("draw"), "good", features_col
        ).toArrow()
        table = table.sort_by("draw")
        n_features = line_features(LineCounts.of(pa.array([], pa.string()))).shape[1]
        bounds, values = flatten_list_array(table["features"])
        features = values.to_numpy().reshape(-1, n_features).astype(np.float64)
        targets = np.repeat(table["good"].to_numpy(), np.diff(bounds) // n_features)
        chain_bounds = np.append(
            np.arange(0, len(targets), _TRAINING_CHAIN_LENGTH), len(targets)
        )
        return cls(ChainCrf.fit(features, targets, chain_bounds, penalty=0.1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every line of each ``text`` and add these columns:

        - ``line_scores``: for each line containing a word, the probability that it is good.
        - ``score``: the mean line score, weighted by line length; 0 for null or blank text.
        - ``predicted``: 1 if the score is at least 0.5, else 0.
        """
        return with_struct_fields(docs, self._judge())

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows predicted to be good, with the schema unchanged."""
        return docs.filter(self._judge()["predicted"] == 1)

    def _judge(self) -> Column:
        crf = self.crf

        def score_batch(column: pa.Array) -> pa.StructArray:
            lines = LineCounts.of(column)
            probs = crf.marginals(line_features(lines), lines.bounds)
            text_idx = owners(lines.bounds)
            weights = lines.counts["word_chars"]
            weight_sums = np.maximum(np.bincount(text_idx, weights, len(column)), 1.0)
            # Round away floating-point noise that depends on how the rows are batched.
            score = np.round(
                np.bincount(text_idx, probs * weights, len(column)) / weight_sums, 9
            )
            return to_struct_array(
                score=score,
                predicted=(score >= 0.5).astype(np.int32),
                line_scores=to_list_array(lines.bounds, probs.astype(np.float32)),
            )

        return per_text(
            score_batch, "score double, predicted int, line_scores array<float>"
        )("text")


def line_features(lines: LineCounts) -> np.ndarray:
    """Build a feature row per line from the rates of the line, its two neighbours and its text."""
    rates = _smoothed_rates(lines.counts)
    text_idx = owners(lines.bounds)
    prev_rates = np.zeros_like(rates)
    next_rates = np.zeros_like(rates)
    pair_starts = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    prev_rates[pair_starts + 1], next_rates[pair_starts] = (
        rates[pair_starts],
        rates[pair_starts + 1],
    )
    return np.hstack(
        (rates, prev_rates, next_rates, _smoothed_rates(lines.per_text())[text_idx])
    )


def _smoothed_rates(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute rate features, smoothed towards zero for short texts."""
    characters = counts["word_chars"] + 10
    words = counts["words"] + 3
    return np.column_stack(
        [
            np.ones(len(words)),
            np.log(words) / 5,
            np.log(characters / words),
            np.log1p(counts["repeat_words"]) / 5,
            *(np.sqrt(counts[name] / characters) for name in _PER_CHARACTER_COUNTS),
            *(counts[name] / words for name in _PER_WORD_COUNTS),
            *(
                counts[name] / np.maximum(counts["lines"], 1)
                for name in _PER_LINE_COUNTS
            ),
        ]
    )
