"""Logistic regression on bounded-size samples and aggregates."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NEWTON_STEPS = 25
CONJUGATE_GRADIENT_STEPS = 25


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.column, self.value * row_values[self.row], self.shape[1]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weight: np.ndarray | float,
    penalty: float,
) -> np.ndarray:
    """Fit weights that minimise cross-entropy against soft `targets` with an L2 `penalty`.

    Rows are weighted by `sample_weight`. To fit an intercept, include a constant feature; it is
    regularised like any other.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weight * (predicted - targets))
            + penalty * weights
        )
        variance = sample_weight * predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            lambda v: features.transposed_times(variance * features.times(v))
            + penalty * v,
            gradient,
        )
        weights -= step
        if step @ gradient < 1e-2:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradient, to the loose tolerance a Newton step needs."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    error = initial_error = residual @ residual
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        if error <= 1e-4 * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ residual, error
        direction = residual + error / previous_error * direction
    return solution
