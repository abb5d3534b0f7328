"""Linear algebra on Spark-aggregated class statistics, vectorized across groups.

Array shapes use G (groups), K (classes) and p (features).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A matrix is treated as singular when 1 - R^2 for any feature regressed on the others is at most
# this value. For two features, 1 - R^2 is the determinant divided by the product of the diagonal.
SINGULARITY_TOLERANCE = 1e-9

# Differences between means within this relative tolerance are floating-point summation error.
MEAN_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class ClassStatistics:
    """Per-class counts (G, K), means (G, K, p) and centred cross-products (G, K, p, p).

    If a class is absent from a group, its count and all of its statistics are zero.
    """

    count: np.ndarray
    mean: np.ndarray
    m2: np.ndarray

    @classmethod
    def without_overflow(
        cls, count: np.ndarray, mean: np.ndarray, m2: np.ndarray
    ) -> ClassStatistics:
        """Build statistics, zeroing out groups whose sums overflowed so that their fits fail."""
        overflowed = ~(
            np.isfinite(mean).all(axis=(1, 2)) & np.isfinite(m2).all(axis=(1, 2, 3))
        )
        mean[overflowed] = m2[overflowed] = 0
        return cls(count * ~overflowed[:, None], mean, m2)

    @classmethod
    def of_samples(
        cls, vectors: np.ndarray, labels: np.ndarray, n_classes: int
    ) -> ClassStatistics:
        """Compute statistics of G small samples from vectors (G, n, p) and class indices (G, n)."""
        class_mask = labels[:, None] == np.arange(n_classes)[:, None]
        count = class_mask.sum(axis=2)
        # Shift by a row from the same class so that constant features have exactly zero variance.
        origin = np.take_along_axis(
            vectors, class_mask.argmax(axis=2)[..., None], axis=1
        )
        columns = np.ascontiguousarray(vectors.swapaxes(1, 2))
        offsets = (columns[:, None] - origin[..., None]) * class_mask[:, :, None]
        mean_offset = offsets.sum(axis=3) / np.maximum(count, 1)[..., None]
        centred = (offsets - mean_offset[..., None]) * class_mask[:, :, None]
        mean = (origin + mean_offset) * (count > 0)[..., None]
        return cls.without_overflow(count, mean, centred @ centred.swapaxes(2, 3))

    @property
    def n_rows(self) -> np.ndarray:
        """Row count of each group."""
        return self.count.sum(axis=1)

    @property
    def n_lone_rows(self) -> np.ndarray:
        """Number of singleton classes in each group."""
        return (self.count == 1).sum(axis=1)

    @property
    def prior(self) -> np.ndarray:
        """Empirical class priors within each group."""
        return self.count / np.maximum(self.n_rows, 1)[:, None]

    @property
    def variance(self) -> np.ndarray:
        """Population variance (G, K, p) of each feature in each class."""
        return diagonal(self.m2) / np.maximum(self.count, 1)[..., None]

    @property
    def overall_variance(self) -> np.ndarray:
        """Population variance (G, p) of each feature over all rows."""
        squared_offsets = self.mean_offsets(self.grand_mean) ** 2
        return np.einsum("gk,gkp->gp", self.prior, self.variance + squared_offsets)

    @property
    def covariance(self) -> np.ndarray:
        """Sample covariance of each class; zero for classes with fewer than two rows."""
        return self.m2 / np.maximum(self.count - 1, 1)[..., None, None]

    @property
    def pooled_freedom(self) -> np.ndarray:
        """Pooled degrees of freedom: the row count minus the number of non-empty classes."""
        return np.maximum(self.count - 1, 0).sum(axis=1)

    @property
    def pooled_covariance(self) -> np.ndarray:
        """Pooled within-class covariance of each group."""
        return self.m2.sum(axis=1) / np.maximum(self.pooled_freedom, 1)[:, None, None]

    @property
    def grand_mean(self) -> np.ndarray:
        """Mean over all rows in each group."""
        return np.einsum("gk,gkp->gp", self.prior, self.mean)

    def mean_offsets(self, origin: np.ndarray) -> np.ndarray:
        """Return class means minus ``origin`` (G, p), zeroing differences within rounding error."""
        offsets = self.mean - origin[:, None]
        scale = np.abs(origin) + np.sqrt(diagonal(self.pooled_covariance))
        return np.where(
            np.abs(offsets) <= MEAN_ROUNDING_TOLERANCE * scale[:, None], 0.0, offsets
        )

    @property
    def mean_difference(self) -> np.ndarray:
        """Mean of the second class minus the mean of the first."""
        return self.mean_offsets(self.mean[:, 0])[:, 1]

    def every_class_has(self, min_rows: int) -> np.ndarray:
        """Return whether each group has at least ``min_rows`` rows in every class."""
        return (self.count >= min_rows).all(axis=1)


@dataclass(frozen=True)
class Spectrum:
    """Eigendecomposition of covariance matrices rescaled to correlation matrices.

    Rescaling makes all tolerances independent of feature units.
    """

    inverse_scale: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, covariance: np.ndarray) -> Spectrum:
        """Decompose a stack of matrices. A zero-variance feature yields a zero eigenvalue."""
        inverse_scale = _safe_inverse_sqrt(diagonal(covariance), 0.0)
        correlation = (
            covariance * inverse_scale[..., :, None] * inverse_scale[..., None, :]
        )
        return cls(inverse_scale, *np.linalg.eigh(correlation))

    def whitening(self, cutoff: float = 0.0) -> np.ndarray:
        """Return W such that W'W inverts the covariance along eigenvalues above ``cutoff``."""
        axes = self.vectors.swapaxes(-1, -2) * self.inverse_scale[..., None, :]
        return axes * _safe_inverse_sqrt(self.values, cutoff)[..., :, None]

    @property
    def log_determinant(self) -> np.ndarray:
        """Natural log of the determinant; only meaningful for positive definite matrices."""
        log_terms = _safe_log(self.values, otherwise=0.0) - 2 * _safe_log(
            self.inverse_scale, otherwise=0.0
        )
        return log_terms.sum(axis=-1)

    @property
    def is_singular(self) -> np.ndarray:
        """Whether any feature is constant or collinear within ``SINGULARITY_TOLERANCE``."""
        eigenvalues = np.maximum(self.values, np.finfo(float).eps ** 2)
        variance_inflation = (self.vectors**2 / eigenvalues[..., None, :]).sum(axis=-1)
        return variance_inflation.max(axis=-1) * SINGULARITY_TOLERANCE >= 1


def diagonal(matrices: np.ndarray) -> np.ndarray:
    """Return the diagonals of a stack of matrices."""
    return np.diagonal(matrices, axis1=-2, axis2=-1)


def log_proportion(proportions: np.ndarray) -> np.ndarray:
    """Return the natural log of each proportion, or ``-inf`` where it is zero."""
    return _safe_log(proportions, otherwise=-np.inf)


def _safe_log(values: np.ndarray, otherwise: float) -> np.ndarray:
    return np.log(values, out=np.full(values.shape, otherwise), where=values > 0)


def _safe_inverse_sqrt(values: np.ndarray, cutoff: float) -> np.ndarray:
    return np.power(values, -0.5, out=np.zeros(values.shape), where=values > cutoff)
