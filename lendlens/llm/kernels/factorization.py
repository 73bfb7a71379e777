"""A second-order factorisation machine for binary labels (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendlens.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
)

BATCH_ROWS = 96
LEARNING_RATE = 0.03


class SparseRows(NamedTuple):
    """A CSR feature matrix with column indices in ``slots``. Every row must be non-empty."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = expand_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.slots[indices], self.values[indices]
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with linear coefficients in ``weights[0]`` and latent factors in ``weights[1:]``."""

    weights: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log odds, plus the row sums and weighted terms needed for the gradient.

        Pairwise interactions use sum <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2.
        """
        terms = self.weights.take(rows.slots, axis=1) * rows.values
        sums = rows.row_sums(terms)
        sum_squares = rows.row_sums(np.square(terms[1:]).sum(axis=0))
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2,
            sums,
            terms,
        )

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _logistic(self.log_odds(rows))

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss with respect to the weights."""
        log_odds, sums, terms = self._forward(rows)
        row = parent_indices(rows.bounds)
        grads = sums.take(row, axis=1) - terms
        grads[0] = 1
        grads *= ((_logistic(log_odds) - labels) / len(labels))[row] * rows.values
        return np.stack(
            [np.bincount(rows.slots, grad, self.weights.shape[1]) for grad in grads]
        )

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        steps: int,
        l2: float,
        seed: int,
    ) -> FactorizationMachine:
        """Train with Adam on random mini-batches, using linear learning rate decay."""
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, 0.01, (1 + rank, n_features))
        moment1 = np.zeros_like(weights)
        moment2 = np.zeros_like(weights)
        for step in range(1, steps + 1):
            batch = rng.choice(len(labels), min(BATCH_ROWS, len(labels)), replace=False)
            gradient = (
                cls(weights).gradient(rows.take(batch), labels[batch]) + l2 * weights
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (np.square(gradient) - moment2)
            step_size = LEARNING_RATE * (1 - (step - 1) / steps) / (1 - 0.9**step)
            weights -= (
                step_size * moment1 / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-4)
            )
        return cls(weights)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
