"""Sparse logistic regression and a small MLP classifier, trained on a bounded sample of labelled rows."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, using tanh to avoid overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the binary cross-entropy summed over all rows."""
    return float((np.logaddexp(0, logits) - targets * logits).sum())


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> Self:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def minus(self, other: Self) -> Self:
        """Return `self - other` in row-major order, with zero entries dropped."""
        flat_indices = np.concatenate(
            [matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(
            inverse, np.concatenate([self.values, -other.values])
        ).astype(float)
        return SparseMatrix(
            *np.divmod(unique_indices[values != 0], self.shape[1]),
            values[values != 0],
            self.shape
        )

    def gram(self) -> Self:
        """Return the Gram matrix X'X. Assumes entries are sorted by row, with few entries per row."""
        starts, ends = (
            np.searchsorted(self.rows, self.rows, side) for side in ("left", "right")
        )
        left_idx = np.repeat(np.arange(len(self.rows)), ends - starts)
        right_idx = np.arange(len(left_idx)) - np.repeat(
            np.cumsum(ends - starts) - ends, ends - starts
        )
        products = self.values[left_idx] * self.values[right_idx]
        return SparseMatrix(
            self.columns[left_idx],
            self.columns[right_idx],
            products,
            (self.shape[1],) * 2,
        )


def fit_sparse_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    l1: float,
    l2: float,
    penalty: SparseMatrix,
    n_steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit weights w >= 0 and a bias that minimise log loss + l1 * sum(w) + l2 * w'w + w' penalty w.

    Uses accelerated proximal gradient descent, scaling each weight's step by an upper bound on its curvature.
    """
    features_t = features.transposed()
    ones = np.ones(features.shape[1])
    row_sums = features.times(ones) + 1
    penalty_curvature = 2 * (
        l2 + replace(penalty, values=np.abs(penalty.values)).times(ones)
    )
    curvature = (
        np.append(
            features_t.times(row_sums) / 4 + penalty_curvature, row_sums.sum() / 4
        )
        + 1e-9
    )
    lower_bounds = np.append(0 * ones, -np.inf)

    current = lookahead = np.append(
        0 * ones, np.log(labels.mean() / (1 - labels.mean()))
    )
    for step in range(n_steps):
        errors = sigmoid(features.times(lookahead[:-1]) + lookahead[-1]) - labels
        grads = (
            features_t.times(errors)
            + l1
            + 2 * (l2 * lookahead[:-1] + penalty.times(lookahead[:-1]))
        )
        previous = current
        current = np.maximum(
            lookahead - np.append(grads, errors.sum()) / curvature, lower_bounds
        )
        lookahead = current + step / (step + 3) * (current - previous)
    return current[:-1], float(current[-1])


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs and one hidden ReLU layer.

    Logits are divided by `temperature` before the sigmoid is applied.
    """

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_hidden: int,
        sparsity: float,
        seed: int,
        n_steps: int = 2000,
    ) -> Self:
        """Minimise the mean log loss with Adam. `sparsity` scales a group lasso penalty on each input's weights."""
        rng = np.random.default_rng(seed)
        centre = inputs.mean(axis=0)
        scale = inputs.std(axis=0) + 1e-4
        scaled = (inputs - centre) / scale
        n_inputs = inputs.shape[1]
        w1 = rng.normal(0, n_inputs**-0.5, (n_inputs, n_hidden))
        w2 = rng.normal(0, 0.1, n_hidden)
        layers = (w1, np.zeros(n_hidden), w2, np.zeros(1))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in layers] for _ in range(2)
        )
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(inputs), size=128)
            hidden = np.maximum(scaled[batch] @ w1 + layers[1], 0)
            errors = (sigmoid(hidden @ w2 + layers[3]) - labels[batch]) / len(batch)
            deltas = np.outer(errors, w2) * (hidden > 0)
            lasso_grad = (
                sparsity * w1 / (np.linalg.norm(w1, axis=1, keepdims=True) + 1e-8)
            )
            grads = (
                scaled[batch].T @ deltas + lasso_grad,
                deltas.sum(axis=0),
                errors @ hidden + sparsity * w2,
                errors.sum(),
            )
            learning_rate = (
                0.01 * (1 - step / n_steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            )
            for param, grad, first_moment, second_moment in zip(
                layers, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(centre, scale, layers)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logits before temperature scaling."""
        w1, b1, w2, b2 = self.layers
        return np.maximum((inputs - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> Self:
        """Return the model with the temperature that minimises log loss on held-out rows.

        Labels are smoothed as in Platt scaling; otherwise perfectly classified rows would drive the temperature to zero.
        """
        if len(set(labels)) < 2:
            return self
        n_positive = labels.sum()
        logits = self.logits(inputs)
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        best = min(
            np.geomspace(0.1, 20, 400),
            key=lambda temperature: log_loss(logits / temperature, targets),
        )
        return replace(self, temperature=float(best))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.logits(inputs) / self.temperature)
