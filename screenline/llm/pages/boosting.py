"""Histogram-based gradient-boosted decision trees for binary classification.

Based on Friedman, "Stochastic Gradient Boosting" (2002), with Newton steps for the leaf values.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 32
_LEAF_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree: node n has the children 2n and 2n + 1, and the root is node 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample in an (n_features, n_samples) matrix."""
        sample_idx = np.arange(matrix.shape[1])
        node = np.ones_like(sample_idx)
        row_offsets = self.features * len(sample_idx)
        for _ in range(len(self.leaves).bit_length() - 1):
            value = matrix.take(row_offsets.take(node) + sample_idx)
            node = 2 * node + (value > self.thresholds.take(node))
        return self.leaves.take(node - len(self.leaves))


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        matrix: np.ndarray,
        labels: np.ndarray,
        *,
        n_trees: int = 90,
        depth: int = 6,
        learning_rate: float = 0.25,
        samples_per_tree: int = 12_000,
    ) -> "BoostedTrees":
        """Fit each tree to the current residuals, using a random subsample and half the features."""
        rng = np.random.default_rng(0)
        edges = np.quantile(
            matrix, np.arange(_BINS - 1) / (_BINS - 1), axis=1, method="lower"
        ).T
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(edges, matrix)], np.uint8
        )
        edges = np.column_stack((edges, np.full(len(edges), np.inf, edges.dtype)))
        logits, trees = np.zeros(len(labels)), []
        for _ in range(n_trees):
            sample_idx = rng.permutation(len(labels))[:samples_per_tree]
            feature_idx = rng.permutation(len(matrix))[: len(matrix) // 2 + 1]
            probs = 0.5 + 0.5 * np.tanh(logits[sample_idx] / 2)
            subsample = binned[feature_idx].take(sample_idx, axis=1)
            split_features, bins, leaves = _grow_tree(
                subsample, labels[sample_idx] - probs, probs * (1 - probs), depth
            )
            trees.append(
                Tree(
                    feature_idx[split_features],
                    edges[feature_idx[split_features], bins],
                    learning_rate * leaves,
                )
            )
            logits += trees[-1].predict(matrix)
        return cls(trees)

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log odds for each sample in an (n_features, n_samples) matrix."""
        return sum(tree.predict(matrix) for tree in self.trees)


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level and return its split features, split bins and leaf values.

    Samples in bins up to and including the split bin go to the left child.
    """
    n_features = len(binned)
    sample_idx = np.arange(binned.shape[1])
    flat_bins = binned + np.arange(n_features)[:, None] * _BINS
    weights = [np.tile(values, n_features) for values in (residuals, hessians)]
    node, splits = np.zeros_like(sample_idx), [np.zeros(1, np.int64)]
    for n_nodes in 2 ** np.arange(depth):
        index, shape = (flat_bins + node * n_features * _BINS).ravel(), (
            n_nodes,
            n_features,
            _BINS,
        )
        histograms = (np.bincount(index, values, np.prod(shape)) for values in weights)
        residual_sum, hessian_sum = (
            histogram.reshape(shape).cumsum(axis=2) for histogram in histograms
        )
        gain = residual_sum**2 / (hessian_sum + _LEAF_PENALTY)
        gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _LEAF_PENALTY
        )
        splits.append(gain.reshape(n_nodes, -1).argmax(axis=1))
        split_feature, split_bin = np.divmod(splits[-1], _BINS)
        node = 2 * node + (binned[split_feature[node], sample_idx] > split_bin[node])
    residual_sum, hessian_sum = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    return *np.divmod(np.concatenate(splits), _BINS), residual_sum / (
        hessian_sum + _LEAF_PENALTY
    )
