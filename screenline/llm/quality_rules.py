"""Weakly supervised quality scoring: estimate rule accuracies from vote agreement, without labels.

Based on Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979), and Ratner et al., "Data Programming" (2016). No single rule can reject a text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.llm.arrays import to_struct_array
from screenline.llm.frames import per_text, temp_column_name, flatten_struct
from screenline.llm.line_counts import COUNT_NAMES, LineCounts

BAD, ABSTAIN, GOOD = -1, 0, 1
# The model is fitted on vote pattern counts, and there can be up to 3 ** len(rules) patterns.
MAX_RULES = 12
# Pseudocounts (bad, abstain, good) for each rule on bad and on good texts. They break the symmetry
# between the classes and act as a fallback where the corpus has too little evidence.
_PRIOR_VOTES = np.array([[2.0, 1.0, 1.0], [0.2, 1.0, 2.8]])
# Floor on vote likelihoods, regardless of corpus size. Without it, a rule that happens to define
# the classes is estimated to be perfectly accurate and can override all others.
_MIN_RATE = 0.01


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule based on the ratio of two counts from :mod:`~screenline.llm.line_counts`.

    Votes good within ``usual`` and bad outside ``tolerable``. Abstains in between or if the
    denominator is zero. If the ``per`` count is below ``evidence``, abstains instead of voting bad.
    """

    count: str
    per: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    evidence: int = 1

    def vote(self, counts: Column) -> Column:
        """Return this rule's vote for a struct column of counts."""
        ratio = F.try_divide(counts[self.count], counts[self.per])
        is_bad = ~ratio.between(*self.tolerable) & (counts[self.per] >= self.evidence)
        return (
            F.when(ratio.between(*self.usual), GOOD)
            .when(is_bad, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "words", (0, 0.02), (0, 0.1), evidence=10),
    QualityRule("symbols", "word_chars", (0, 0.01), (0, 0.08), evidence=50),
    QualityRule("letterless_words", "words", (0, 0.1), (0, 0.25), evidence=30),
    QualityRule("capitals", "word_chars", (0, 0.15), (0, 0.4), evidence=50),
    QualityRule("exclamations", "words", (0, 0.05), (0, 0.3), evidence=10),
    QualityRule("digits", "word_chars", (0, 0.1), (0, 0.3), evidence=200),
    QualityRule("word_chars", "words", (3.5, 7), (3, 8), evidence=30),
    QualityRule("stops", "words", (0.025, 0.3), (0.012, 0.5), evidence=100),
    QualityRule("closed_lines", "lines", (0.9, 1), (0.7, 1)),
    QualityRule("duplicate_lines", "lines", (0, 0.2), (0, 0.4), evidence=5),
    QualityRule("repeat_words", "words", (0, 0.2), (0, 0.4), evidence=30),
    QualityRule("stuttered_words", "words", (0, 0.05), (0, 0.15), evidence=20),
)


@dataclass(frozen=True)
class LabelModel:
    """``likelihoods[r, g, v + 1]`` is P(rule r votes v | class g), with g = 0 (bad) or 1 (good)."""

    rules: Sequence[QualityRule]
    good_share: float
    likelihoods: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> "LabelModel":
        """Estimate the rules' accuracies from their votes on every ``text``.

        Texts on which all rules abstain, such as null texts, are ignored. If no texts remain,
        all rules get the same weight.
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be 1 to {MAX_RULES} rules, not {len(rules)}")
        doc_counts = docs.select(_text_counts().alias("counts"))
        patterns = doc_counts.groupBy(
            *(rule.vote(F.col("counts")) for rule in rules)
        ).count()
        names = map(str, range(len(rules) + 1))
        *votes, counts = (
            column.to_numpy() for column in patterns.toDF(*names).toArrow().columns
        )
        order = np.lexsort(votes)
        return cls.from_votes(rules, np.column_stack(votes)[order], counts[order])

    @classmethod
    def from_votes(
        cls,
        rules: Sequence[QualityRule],
        votes: np.ndarray,
        counts: np.ndarray,
        tolerance: float = 1e-8,
    ) -> "LabelModel":
        """Fit by expectation-maximisation on rows of ``votes`` with frequencies ``counts``."""
        counts = counts * (votes != ABSTAIN).any(axis=1)
        one_hot_votes = np.eye(3)[votes + 1]
        posterior = 0.5 ** (votes == BAD).sum(axis=1)
        while True:
            weights = np.column_stack((1 - posterior, posterior)) * counts[:, None]
            vote_counts = (
                np.einsum("pg,prv->rgv", weights, one_hot_votes) + _PRIOR_VOTES
            )
            good_share = (weights[:, 1].sum() + 1) / (counts.sum() + 2)
            rates = np.maximum(
                vote_counts / vote_counts.sum(axis=2, keepdims=True), _MIN_RATE
            )
            model = cls(rules, good_share, rates / rates.sum(axis=2, keepdims=True))
            log_odds = model._prior_odds + np.einsum(
                "prv,rv->p", one_hot_votes, model._evidence
            )
            posterior, prev_posterior = 0.5 + 0.5 * np.tanh(log_odds / 2), posterior
            if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
                return model

    @property
    def accuracies(self) -> np.ndarray:
        """For each rule, the probability that it is correct when it does not abstain."""
        joint = self.likelihoods * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return correct / (correct + incorrect)

    def judge(
        self,
        docs: DataFrame,
        *,
        min_words: int = 50,
        max_repeat_percent: int = 50,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Score each whole ``text`` by a weighted vote of the rules and add these columns:

        - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
        - ``base_failed``: whether the text fails the base filter (too short or too repetitive).
        - ``votes``: one vote per rule.
        - ``quality``: the probability that the text is good.
        - ``kept``: whether the text passes the base filter with quality at least ``threshold``.

        A null or empty text has no words and fails the base filter. Duplicate rows are preserved.
        """
        temp_name = temp_column_name()
        counts = F.col(temp_name)
        votes = [rule.vote(counts) for rule in self.rules]
        log_ratio = sum(
            F.lit(row.tolist())[vote + 1] for row, vote in zip(self._evidence, votes)
        )
        quality = 1 / (1 + F.exp(-log_ratio - self._prior_odds))
        is_repetitive = (
            100 * counts["repeat_words"] > max_repeat_percent * counts["words"]
        )
        base_failed = (counts["words"] < min_words) | is_repetitive
        result = F.struct(
            counts["words"].alias("n_words"),
            counts["word_chars"].alias("word_chars"),
            counts["symbols"].alias("n_symbols"),
            counts["duplicate_lines"].alias("n_dup_lines"),
            counts["repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            F.array(*votes).alias("votes"),
            quality.alias("quality"),
            (~base_failed & (quality >= threshold)).alias("kept"),
        )
        return flatten_struct(
            docs.withColumn(temp_name, _text_counts()).withColumn(temp_name, result),
            temp_name,
        )

    @property
    def _prior_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def _evidence(self) -> np.ndarray:
        return np.log(self.likelihoods[:, 1] / self.likelihoods[:, 0])


def _text_counts() -> Column:
    def compute_counts(column: pa.Array) -> pa.StructArray:
        return to_struct_array(**LineCounts.of(column).per_text())

    return per_text(compute_counts, ", ".join(f"{name} long" for name in COUNT_NAMES))(
        "text"
    )
