"""Logistic regression on sparse rows, trained with follow-the-regularised-leader (FTRL).

Uses FTRL-Proximal with per-coordinate learning rates (McMahan et al., "Ad click prediction", 2013). The elastic-net
penalty keeps the weights of weak features at exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartcast.llm.sparse import SparseRows


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LinearModel:
    """A fixed-size linear model. `weights` has one row per hashed feature and one column per output."""

    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        return rows.dot(self.weights) + self.intercepts


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Each weight's learning rate is `rate / (smoothing + sqrt(sum of squared gradients))`.

    Training runs for `epochs` passes, or more if a small sample would otherwise get fewer than `min_updates` updates.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 2
    min_updates: int = 4000
    seed: int = 0

    def fit(
        self,
        rows: SparseRows,
        targets: np.ndarray,
        n_features: int,
        row_weights: np.ndarray | None = None,
    ) -> LinearModel:
        """Fit a model, skipping zero-weight rows. `targets` has one 0/1 column for a binary model, or one per class."""
        activation = sigmoid if targets.shape[1] == 1 else softmax
        row_weights = np.ones(len(rows)) if row_weights is None else row_weights
        active_rows = np.flatnonzero(row_weights)
        # z and n are the paper's adjusted and squared gradient sums. The last feature is the intercept, always 1.
        z, n = np.zeros((2, n_features + 1, targets.shape[1]))
        examples = list(rows)
        rng = np.random.default_rng(self.seed)
        for _ in range(max(self.epochs, self.min_updates // max(len(active_rows), 1))):
            for row in rng.permutation(active_rows):
                features = np.append(examples[row][0], n_features)
                values = np.append(examples[row][1], 1.0)
                z_i = z.take(features, axis=0)
                n_i = n.take(features, axis=0)
                sqrt_n = np.sqrt(n_i)
                weights = self._leader(z_i, sqrt_n)
                gradient = np.outer(
                    values,
                    row_weights[row] * (activation(values @ weights) - targets[row]),
                )
                n[features] = n_i = n_i + gradient**2
                z[features] = (
                    z_i + gradient - (np.sqrt(n_i) - sqrt_n) / self.rate * weights
                )
        weights = self._leader(z, np.sqrt(n))
        return LinearModel(np.asfortranarray(weights[:-1], np.float32), weights[-1])

    def _leader(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.smoothing + sqrt_n) / self.rate + self.l2
        )
