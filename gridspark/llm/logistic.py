"""Logistic regression on a small sparse matrix, using the Newton conjugate gradient method."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. `vector` has one value per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def mean_row(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean of the rows after multiplying each by its weight."""
        totals = np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )
        return totals / self.shape[0]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise the mean log loss plus `penalty` / 2 times the squared L2 norm."""
    if penalty <= 0:
        raise ValueError(
            "without a positive penalty, separable examples have no best weights"
        )

    def loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        log_loss = np.mean(np.logaddexp(0, logits) - labels * logits)
        return log_loss + penalty / 2 * weights @ weights

    def hessian_vector_product(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
        variances = probs * (1 - probs)
        return (
            features.mean_row(variances * features.times(direction))
            + penalty * direction
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features.times(weights))
        gradient = features.mean_row(probs - labels) + penalty * weights
        if np.linalg.norm(gradient) < _TOLERANCE:
            return weights
        step = _solve(partial(hessian_vector_product, probs), gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step


def _solve(matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve `matvec(x) = rhs` approximately using conjugate gradients.

    Stops at a relative residual of 0.1, which is accurate enough for a Newton step.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
