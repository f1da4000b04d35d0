"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines")."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row, given one value per non-zero entry."""
        return np.bincount(self.rows, entry_values, self.count)


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. Small datasets run for extra ``epochs`` to reach roughly ``min_steps`` updates."""

    rank: int = 8
    epochs: int = 5
    min_steps: int = 300
    learning_rate: float = 0.1
    weight_penalty: float = 0.001
    factor_penalty: float = 0.05
    seed: int = 1


@dataclass
class FactorizationMachine:
    """A model with a linear weight and a latent vector (a column of ``factors``) per feature.

    The interaction weight of two features is the dot product of their latent vectors.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.margins(data)[0])

    def margins(self, data: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and the per-factor sum of terms for each row.

        The sum of pairwise products equals (square of the sum - sum of the squares) / 2, so the cost of a row is
        linear in its number of non-zero entries.
        """
        terms = self.factors.take(data.features, axis=1) * data.values
        factor_sums = np.array(
            [data.sums(factor_terms) for factor_terms in terms]
        ).reshape(-1, data.count)
        entry_terms = self.weights[data.features] * data.values - 0.5 * (
            terms * terms
        ).sum(axis=0)
        return (
            self.bias
            + data.sums(entry_terms)
            + 0.5 * (factor_sums * factor_sums).sum(axis=0),
            factor_sums,
        )

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[SparseRows, np.ndarray]],
        n_features: int,
        config: Training,
    ) -> FactorizationMachine:
        """Minimise log loss over (rows, labels) batches with AdaGrad. With no batches, the model predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        # Row 0 holds the linear weights; the remaining rows hold the factors.
        params = np.zeros((1 + config.rank, n_features), np.float32)
        model = cls(0.0, params[0], params[1:])
        if not batches:
            return model
        params[1:] = rng.normal(0, 0.01, params[1:].shape)
        penalties = np.float32(
            [config.weight_penalty] + [config.factor_penalty] * config.rank
        )[:, None]
        # Initialise the AdaGrad accumulators to 1 so that a feature seen only once does not take a full step.
        grad_sq_sum = np.ones_like(params)
        bias_grad_sq_sum = 1.0

        for _ in range(max(config.epochs, config.min_steps // len(batches))):
            for data, labels in (
                batches[batch_idx] for batch_idx in rng.permutation(len(batches))
            ):
                errors, active_features, gradient = model._gradient(data, labels)
                gradient += penalties * params[:, active_features]
                grad_sq_sum[:, active_features] = updated_sq_sum = (
                    grad_sq_sum[:, active_features] + gradient**2
                )
                params[:, active_features] -= (
                    config.learning_rate * gradient / np.sqrt(updated_sq_sum)
                )
                bias_grad_sq_sum += errors.sum() ** 2
                model.bias -= (
                    config.learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
                )
        return model

    def _gradient(
        self, data: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row errors, the features in the batch, and the gradient of their weights and factors."""
        margins, factor_sums = self.margins(data)
        errors = _sigmoid(margins) - labels
        active_features, inverse = np.unique(data.features, return_inverse=True)
        grads = errors[data.rows] * data.values
        other_sums = (
            factor_sums.take(data.rows, axis=1)
            - self.factors.take(data.features, axis=1) * data.values
        )
        return (
            errors,
            active_features,
            np.array([np.bincount(inverse, g) for g in (grads, *(other_sums * grads))]),
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
