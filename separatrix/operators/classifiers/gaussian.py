"""Classifiers that model each class as a normal distribution.

Priors are the class proportions in the training data. With ``min_class_rows``, a group's fit fails
unless every class has at least that many rows; by default a missing class gets probability 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from separatrix.functions.matrices import (
    ClassStatistics,
    Spectrum,
    diagonal,
    log_proportion,
)
from separatrix.functions.sql import dot, total
from separatrix.operators.classifiers.rules import RuleClassifier, rule_schema
from separatrix.operators.classifiers.scoring import Parameters, QuadraticForm, RuleSql


@dataclass(frozen=True)
class GaussianNB(RuleClassifier):
    """Gaussian naive Bayes: features are independent and normally distributed within each class.

    ``smoothing`` times the largest overall feature variance is added to every variance. The fit
    fails if all features are constant.
    """

    smoothing: float = 1e-9
    min_class_rows: int = 0

    schema = rule_schema(["prior", "mean", "variance", "bias"])

    def solve(self, statistics: ClassStatistics) -> tuple[Parameters, np.ndarray]:
        variance = self.variances(statistics)
        has_variance = (variance > 0).all(axis=(1, 2))
        log_normaliser = np.log(2 * np.pi * np.where(variance > 0, variance, 1)).sum(
            axis=2
        )
        rule = {
            "prior": statistics.prior,
            "mean": statistics.mean,
            "variance": variance,
            "bias": log_proportion(statistics.prior) - log_normaliser / 2,
        }
        return rule, has_variance & statistics.every_class_has(self.min_class_rows)

    def variances(self, statistics: ClassStatistics) -> np.ndarray:
        """Return the smoothed population variance per class and feature, with shape (G, K, p)."""
        max_variance = statistics.overall_variance.max(axis=1)
        return statistics.variance + self.smoothing * max_variance[:, None, None]

    def discriminants(self, rule: Parameters, vectors: np.ndarray) -> np.ndarray:
        offsets = _offsets(rule["mean"], vectors)
        precision = 1 / rule["variance"].reshape(*offsets.shape[:2], 1, -1)
        return rule["bias"][..., None] - (precision @ offsets**2)[:, :, 0] / 2

    def quadratic_form(self, rule: Parameters, width: int) -> QuadraticForm:
        mean = rule["mean"].reshape(-1, width)
        axes = np.eye(width) / np.sqrt(rule["variance"].reshape(-1, width, 1))
        return QuadraticForm(rule["bias"][0], mean, np.zeros_like(mean), axes)

    def discriminant_sql(
        self, rule: RuleSql, class_index: int, features: Sequence[str]
    ) -> str:
        offsets = _offsets_sql(rule, "mean", class_index, features)
        variances = _matrix_row_sql(rule, "variance", class_index, len(features))
        squared_distance = total(
            f"{x} * {x} / {variance}" for x, variance in zip(offsets, variances)
        )
        return f"{rule(f'bias[{class_index}]')} - {squared_distance} * 0.5D"


@dataclass(frozen=True)
class LDA(RuleClassifier):
    """Linear discriminant analysis: all classes share the pooled covariance.

    Constant and collinear features are supported: after scaling the covariance to unit diagonal,
    only eigenvalues above ``cutoff`` are inverted. Fitting requires more rows than classes.
    """

    cutoff: float = 1e-8
    min_class_rows: int = 0
    fail_if_singular: bool = False

    schema = rule_schema(["weights", "intercept", "origin", "bias"])

    def solve(self, statistics: ClassStatistics) -> tuple[Parameters, np.ndarray]:
        spectrum = Spectrum.of(statistics.pooled_covariance)
        whitening = spectrum.whitening(self.cutoff)
        origin = statistics.grand_mean
        whitened = statistics.mean_offsets(origin) @ whitening.swapaxes(1, 2)
        weights = whitened @ whitening
        # Score rows relative to the grand mean to avoid precision loss from large offsets.
        bias = log_proportion(statistics.prior) - (whitened**2).sum(axis=2) / 2
        intercept = bias - np.einsum("gkp,gp->gk", weights, origin)
        is_fitted = (statistics.pooled_freedom > 0) & statistics.every_class_has(
            self.min_class_rows
        )
        if self.fail_if_singular:
            is_fitted &= ~spectrum.is_singular
        return {
            "weights": weights,
            "intercept": intercept,
            "origin": origin,
            "bias": bias,
        }, is_fitted

    def discriminants(self, rule: Parameters, vectors: np.ndarray) -> np.ndarray:
        weights = rule["weights"].reshape(len(vectors), -1, vectors.shape[2])
        return (
            rule["bias"][..., None] + weights @ _offsets(rule["origin"], vectors)[:, 0]
        )

    def quadratic_form(self, rule: Parameters, width: int) -> QuadraticForm:
        weights = rule["weights"].reshape(-1, width)
        origin = np.broadcast_to(rule["origin"], weights.shape)
        return QuadraticForm(
            rule["bias"][0], origin, weights, np.zeros((*weights.shape, width))
        )

    def discriminant_sql(
        self, rule: RuleSql, class_index: int, features: Sequence[str]
    ) -> str:
        weights = _matrix_row_sql(rule, "weights", class_index, len(features))
        offsets = _offsets_sql(rule, "origin", 0, features)
        return f"{rule(f'bias[{class_index}]')} + {dot(weights, offsets)}"


@dataclass(frozen=True)
class QDA(RuleClassifier):
    """Quadratic discriminant analysis with class covariances (1 - shrinkage) * S + shrinkage * I.

    Single-row classes are excluded. The fit fails if a covariance is singular without shrinkage
    or, when ``min_eigenvalue`` is set, if any covariance has an eigenvalue at or below it.
    """

    shrinkage: float = 0.0
    min_class_rows: int = 0
    min_eigenvalue: float | None = None

    schema = rule_schema(["mean", "whitening", "bias"])

    def __post_init__(self) -> None:
        if not 0 <= self.shrinkage <= 1:
            raise ValueError("shrinkage must lie between 0 and 1")

    def solve(self, statistics: ClassStatistics) -> tuple[Parameters, np.ndarray]:
        has_enough_rows = statistics.count >= 2
        identity = np.eye(statistics.mean.shape[2])
        covariance = (
            1 - self.shrinkage
        ) * statistics.covariance + self.shrinkage * identity
        spectrum = Spectrum.of(covariance)
        if self.shrinkage:
            eigenvalue_floor = self.shrinkage / diagonal(covariance).max(
                axis=2, keepdims=True
            )
            spectrum = replace(
                spectrum, values=np.maximum(spectrum.values, eigenvalue_floor)
            )
        if self.min_eigenvalue is not None:
            is_degenerate = (
                np.linalg.eigvalsh(covariance)[..., 0] <= self.min_eigenvalue
            )
        else:
            is_degenerate = spectrum.is_singular & (self.shrinkage == 0)
        n_valid_rows = statistics.n_rows - statistics.n_lone_rows
        prior = (
            statistics.count * has_enough_rows / np.maximum(n_valid_rows, 1)[:, None]
        )
        is_fitted = (n_valid_rows > 0) & ~(has_enough_rows & is_degenerate).any(axis=1)
        is_fitted &= statistics.every_class_has(self.min_class_rows)
        return self.rule_for(prior, statistics.mean, spectrum), is_fitted

    @staticmethod
    def rule_for(
        prior: np.ndarray, mean: np.ndarray, covariance: Spectrum
    ) -> Parameters:
        """Build a rule whose discriminants are ln(prior * density) for the given distributions."""
        log_normaliser = covariance.log_determinant + mean.shape[2] * np.log(2 * np.pi)
        bias = log_proportion(prior) - log_normaliser / 2
        return {"mean": mean, "whitening": covariance.whitening(), "bias": bias}

    def discriminants(self, rule: Parameters, vectors: np.ndarray) -> np.ndarray:
        offsets = _offsets(rule["mean"], vectors)
        whitened = rule["whitening"].reshape(*offsets.shape[:3], -1) @ offsets
        return rule["bias"][..., None] - (whitened**2).sum(axis=2) / 2

    def quadratic_form(self, rule: Parameters, width: int) -> QuadraticForm:
        mean = rule["mean"].reshape(-1, width)
        axes = rule["whitening"].reshape(-1, width, width)
        return QuadraticForm(rule["bias"][0], mean, np.zeros_like(mean), axes)

    def discriminant_sql(
        self, rule: RuleSql, class_index: int, features: Sequence[str]
    ) -> str:
        width = len(features)
        offsets = _offsets_sql(rule, "mean", class_index, features)
        rows = (
            _matrix_row_sql(rule, "whitening", class_index * width + i, width)
            for i in range(width)
        )
        squared_distance = total(f"pow({dot(row, offsets)}, 2)" for row in rows)
        return f"{rule(f'bias[{class_index}]')} - {squared_distance} * 0.5D"

    def terms(self, width: int, n_classes: int) -> int:
        return width * width * n_classes


def _offsets(means: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Subtract each of a group's means from its vectors (G, n, p), giving (G, n_means, p, n)."""
    columns = np.ascontiguousarray(vectors.swapaxes(1, 2))
    return columns[:, None] - means.reshape(len(vectors), -1, vectors.shape[2], 1)


def _matrix_row_sql(rule: RuleSql, field: str, row: int, width: int) -> list[str]:
    """Return SQL expressions for one row of a flattened matrix stored in a rule."""
    return [rule(f"{field}[{row * width + j}]") for j in range(width)]


def _offsets_sql(
    rule: RuleSql, field: str, row: int, features: Sequence[str]
) -> list[str]:
    mean = _matrix_row_sql(rule, field, row, len(features))
    return [f"({feature} - {value})" for feature, value in zip(features, mean)]
