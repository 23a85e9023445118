"""A sparse matrix type, and logistic regression on a bounded sample of its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets, row_sums

_MOST_STEPS = 100
_REMEMBERED_STEPS = 6
_TOLERANCE = 1e-4
# Compute products in blocks of this many rows to keep temporary arrays small relative to the matrix.
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i spans ``offsets[i]:offsets[i + 1]`` of ``values`` and ``features`` (the column indices)."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> SparseRows:
        n_rows, n_features = matrix.shape
        return cls(
            np.tile(np.arange(n_features), n_rows),
            matrix.ravel(),
            np.arange(n_rows + 1) * n_features,
        )

    def where(self, row_mask: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)
        value_mask = np.repeat(row_mask, lengths)
        return SparseRows(
            self.features[value_mask],
            self.values[value_mask],
            lengths_to_offsets(lengths[row_mask]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = np.empty(len(self.offsets) - 1)
        for row_slice, block in self._blocks():
            products[row_slice] = row_sums(
                weights.take(block.features) * block.values, block.offsets
            )
        return products

    def add_to(self, sums: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
        """Add each row, scaled by its weight, to the per-feature ``sums`` in place and return ``sums``."""
        for row_slice, block in self._blocks():
            np.add.at(
                sums,
                block.features,
                np.repeat(row_weights[row_slice], np.diff(block.offsets))
                * block.values,
            )
        return sums

    def _blocks(self) -> Iterator[tuple[slice, SparseRows]]:
        for start in range(0, len(self.offsets) - 1, _BLOCK_ROWS):
            offsets = self.offsets[start : start + _BLOCK_ROWS + 1]
            value_slice = slice(offsets[0], offsets[-1])
            block = SparseRows(
                self.features[value_slice],
                self.values[value_slice],
                offsets - offsets[0],
            )
            yield slice(start, start + _BLOCK_ROWS), block


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: SparseRows,
    labels: np.ndarray,
    l2_penalty: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise the log loss plus ``sum(l2_penalty * (weights - prior_weights)**2) / 2``."""
    is_used = np.zeros(len(prior_weights), bool)
    is_used[rows.features] = True
    compact_indices = np.cumsum(is_used, dtype=np.int32) - 1
    n_features = is_used.sum()
    rows = SparseRows(compact_indices[rows.features], rows.values, rows.offsets)
    prior_logits, l2_penalty = rows.dot(prior_weights[is_used]), l2_penalty[is_used]
    # Diagonal preconditioning: rescale so that the loss has similar curvature in every direction.
    sum_squares = SparseRows(rows.features, rows.values**2, rows.offsets).add_to(
        np.zeros(n_features), np.ones(len(labels))
    )
    scale = 1 / np.sqrt(l2_penalty + 0.02 * sum_squares)

    def compute_loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        delta = x * scale
        logits = prior_logits + rows.dot(delta)
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum(l2_penalty * delta**2) / 2
        )
        return (
            loss,
            (
                rows.add_to(np.zeros(n_features), sigmoid(logits) - labels)
                + l2_penalty * delta
            )
            * scale,
        )

    weights = prior_weights.copy()
    weights[is_used] += (
        _minimise_lbfgs(compute_loss_and_gradient, np.zeros(n_features)) * scale
    )
    return weights


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its loss and gradient."""
    (loss, gradient), history = objective(x), []
    for _ in range(_MOST_STEPS):
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * gradient_delta
        if history:
            direction *= history[-1][2] / _dot(history[-1][1], history[-1][1])
        for (step, gradient_delta, curvature), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction += (alpha - _dot(gradient_delta, direction) / curvature) * step
        if -_dot(gradient, direction) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(x + direction))[0] > loss + _TOLERANCE * _dot(
            gradient, direction
        ):
            direction /= 2
        gradient_delta = trial[1] - gradient
        history = [
            *history[1 - _REMEMBERED_STEPS :],
            (direction, gradient_delta, _dot(direction, gradient_delta)),
        ]
        x, (loss, gradient) = x + direction, trial
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without the BLAS threads that a matrix product would start."""
    return np.einsum("i,i", left, right)
