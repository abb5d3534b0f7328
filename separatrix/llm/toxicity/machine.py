"""A second-order factorization machine (Rendle, 2010) over sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from separatrix.llm.batches import lengths_to_offsets, concat_ranges


class SparseFeatures(NamedTuple):
    """Sparse rows, each with ``counts[row]`` consecutive ``slots`` (indices) and ``values``."""

    slots: np.ndarray
    values: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Training:
    """Hyperparameters for minimising the logistic loss with Adam and proximal regularisation.

    Attributes:
        n_factors: Dimension of each term's latent vector. With 0 the model is additive.
        weight_penalty: L1 penalty on the weights, relative to the loss summed over all rows.
        factor_penalty: Group lasso penalty on each term's latent vector, on the same scale. It is
            ramped up gradually so that useful interactions can be learned first. Both penalties
            drive most terms to exactly zero, which prevents the thousands of harmless terms in a
            long text from accumulating into a false positive.
    """

    n_factors: int = 8
    weight_penalty: float = 0.5
    factor_penalty: float = 4.0
    steps: int = 1000
    batch_rows: int = 256
    learning_rate: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with log-odds ``bias`` + Σ wᵢxᵢ + Σ (vᵢ · vⱼ) xᵢxⱼ over i < j, where v is ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        n_terms: int,
        training: Training,
    ) -> FactorizationMachine:
        """Fit the model to rows with binary (0 or 1) ``labels``."""
        slots, values, counts = features
        rng = np.random.default_rng(training.seed)
        offsets = lengths_to_offsets(counts)
        # Column 0 holds the weights. The last row holds the bias, as a constant feature's weight.
        params = np.zeros((n_terms + 1, 1 + training.n_factors), np.float32)
        params[:-1, 1:] = rng.normal(scale=0.01, size=(n_terms, training.n_factors))
        moment1, moment2 = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, training.steps + 1):
            rows = rng.choice(
                len(labels), min(training.batch_rows, len(labels)), replace=False
            )
            batch = np.zeros((len(rows), n_terms), np.float32)
            entries = concat_ranges(offsets[rows], counts[rows])
            batch[np.repeat(np.arange(len(rows)), counts[rows]), slots[entries]] = (
                values[entries]
            )
            gradient = loss_gradient(params, batch, labels[rows])
            moment1 += (gradient - moment1) * max(0.1, 1 / step)
            moment2 += (gradient**2 - moment2) * max(0.002, 1 / step)
            progress = step / training.steps
            lr = training.learning_rate * (1 - progress)
            warmup = min(max(4 * progress - 1, 0), 1)
            weight_state, factor_state = zip(
                *(np.hsplit(a, [1]) for a in (params, moment1, moment2))
            )
            _apply_gradient_step(
                *weight_state, lr, training.weight_penalty / len(labels)
            )
            _apply_gradient_step(
                *factor_state, lr / 10, warmup * training.factor_penalty / len(labels)
            )
        return cls(
            float(params[-1, 0]),
            params[:-1, 0].astype(float),
            params[:-1, 1:].astype(float),
        )

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Return each row's probability of label 1, in time linear in the number of terms."""
        slots, values, counts = features
        row_idx = np.repeat(np.arange(len(counts)), counts)

        def sum_by_row(coefficients: np.ndarray, power: int = 1) -> np.ndarray:
            return np.bincount(
                row_idx, coefficients[slots] * values**power, len(counts)
            )

        squared_sums = sum(sum_by_row(factor) ** 2 for factor in self.factors.T)
        interactions = (
            squared_sums - sum_by_row((self.factors**2).sum(axis=1), power=2)
        ) / 2
        return _logistic(self.bias + sum_by_row(self.weights) + interactions)

    def contributions(
        self, slots: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row's slot pairs and their log-odds contributions, omitting zeros.

        A slot paired with itself represents its linear contribution.
        """
        active = np.flatnonzero(self.factors[slots].any(axis=1))
        scaled = self.factors[slots[active]] * values[active, None]
        i, j = np.triu_indices(len(active), 1)
        pairs = np.hstack([[slots, slots], [slots[active[i]], slots[active[j]]]]).T
        log_odds = np.concatenate(
            [self.weights[slots] * values, (scaled @ scaled.T)[i, j]]
        )
        return pairs[log_odds != 0], log_odds[log_odds != 0]


def loss_gradient(
    params: np.ndarray, batch: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean logistic loss on a dense batch, shaped like ``params``."""
    factors = params[:-1, 1:]
    sums = batch @ params[:-1]
    squares = batch * batch
    interactions = (
        (sums[:, 1:] ** 2).sum(axis=1) - squares @ (factors**2).sum(axis=1)
    ) / 2
    errors = (_logistic(params[-1, 0] + sums[:, 0] + interactions) - labels) / len(
        labels
    )
    errors, sums[:, 0] = errors.astype(params.dtype), 1
    gradient = np.zeros_like(params)
    gradient[:-1] = ((sums.T * errors) @ batch).T
    gradient[:-1, 1:] -= (errors @ squares)[:, None] * factors
    gradient[-1, 0] = errors.sum()
    return gradient


def _apply_gradient_step(
    params: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    lr: float,
    penalty: float,
) -> None:
    """Apply an Adam update in place, then soft-threshold the norm of every row except the bias."""
    step_sizes = lr / (np.sqrt(moment2.max(axis=1, keepdims=True, initial=0)) + 1e-6)
    params -= step_sizes * moment1
    norms = np.linalg.norm(params[:-1], axis=1, keepdims=True)
    params[:-1] *= np.maximum(norms - step_sizes[:-1] * penalty, 0) / np.maximum(
        norms, 1e-30
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
