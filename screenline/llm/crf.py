"""A linear-chain conditional random field with binary labels.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Chains are concatenated
and delimited by offsets, and each recursion step is vectorized over one position of all chains.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score label 1 against label 0; ``transitions[a, b]`` scores a followed by b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainCrf":
        """Fit by maximum likelihood with L2 regularization ``penalty / 2 * ||params||^2``."""
        labels = labels.astype(np.int64)
        next_idx = _indices_with_predecessor(offsets)
        transition_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        observed = np.append(labels @ features, transition_counts)
        scale = max(len(labels), 1)

        def build_model(params: np.ndarray) -> "ChainCrf":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(params).expectations(
                features, offsets
            )
            loss = log_partition - params @ (observed - penalty / 2 * params)
            return loss / scale, (expected - observed + penalty * params) / scale

        return build_model(_minimize_lbfgs(loss_and_gradient, np.zeros(len(observed))))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole chain."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        return _sigmoid(forward + backward - emissions)

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the total log partition function and expected feature and transition counts."""
        emissions, forward, backward = self._forward_backward(features, offsets)
        next_idx = _indices_with_predecessor(offsets)
        start_idx = offsets[:-1][np.diff(offsets) > 0]
        prev_probs = _label_probabilities(forward[next_idx - 1])
        next_probs = _label_probabilities(backward[next_idx])
        potentials = np.exp(self.transitions)
        messages = prev_probs @ potentials
        transition_counts = potentials * (
            prev_probs.T @ (next_probs / (messages * next_probs).sum(1, keepdims=True))
        )
        log_normalizers = np.logaddexp(
            np.log(messages[:, 0]), np.log(messages[:, 1]) + emissions[next_idx]
        )
        log_partition = (
            np.logaddexp(0, emissions[start_idx]).sum() + log_normalizers.sum()
        )
        return log_partition, np.append(
            _sigmoid(forward + backward - emissions) @ features, transition_counts
        )

    def _forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return emission, forward and backward log odds of label 1; all include the emission."""
        emissions = features @ self.weights
        backward = _forward_filter(
            emissions[::-1], offsets[-1] - offsets[::-1], self.transitions.T
        )[::-1]
        return (
            emissions,
            _forward_filter(emissions, offsets, self.transitions),
            backward,
        )


def _forward_filter(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    log_odds = emissions.copy()
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    positions = np.arange(1, lengths.max(initial=0))
    for position, num_active in zip(
        positions, np.searchsorted(-lengths[longest_first], -positions)
    ):
        idx = starts[:num_active] + position
        log_messages = np.logaddexp(
            transitions[0], transitions[1] + log_odds[idx - 1, None]
        )
        log_odds[idx] += log_messages[:, 1] - log_messages[:, 0]
    return log_odds


def _indices_with_predecessor(offsets: np.ndarray) -> np.ndarray:
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _label_probabilities(log_odds: np.ndarray) -> np.ndarray:
    probability = _sigmoid(log_odds)
    return np.column_stack((1 - probability, probability))


def _minimize_lbfgs(
    loss_fn: Callable, params: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS until it improves by less than ``tolerance``."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=20)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        # Cap the step size to avoid overflowing the transition potentials.
        direction = direction / max(np.abs(direction).max() / 4, 1)
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] < tolerance:
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
