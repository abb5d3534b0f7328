"""A NumPy baseline classifier and reference example for ``FromArrays`` and ``FromSummaries``."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np


class NearestMean:
    """Nearest-centroid classifier for classes 0 and 1. Ties resolve to class 0.

    Fitting raises ``ValueError`` if a class has fewer than ``min_class_rows`` training rows.
    """

    def __init__(self, min_class_rows: int = 1, means: np.ndarray | None = None):
        self.min_class_rows = min_class_rows
        self.means = means

    def fit(self, vectors: np.ndarray, labels: np.ndarray) -> NearestMean:
        """Compute both class means from in-memory training data."""
        class_vectors = [vectors[labels == label] for label in (0, 1)]
        self._require_enough(min(map(len, class_vectors)))
        self.means = np.array([rows.mean(axis=0) for rows in class_vectors])
        return self

    def partial_fit(self, vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the row count and feature sums for each class.

        The sums are exact, so predictions never depend on row order, even for ties.
        """
        class_vectors = (vectors[labels == label] for label in (0, 1))
        class_stats = [
            [len(rows), *map(_exact_sum, rows.T.tolist())] for rows in class_vectors
        ]
        return np.array(class_stats, object)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the counts and sums of two partial aggregates."""
        return left + right

    def finish(self, state: np.ndarray) -> NearestMean:
        """Build a fitted classifier from the aggregated counts and sums."""
        self._require_enough(state[:, 0].min())
        return NearestMean(
            self.min_class_rows, (state[:, 1:] / state[:, :1]).astype(float)
        )

    def decision_function(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distance to the class 0 mean minus that to the class 1 mean.

        Features are not scaled.
        """
        mean0, mean1 = self.means
        return (((vectors - mean0) + (vectors - mean1)) * (mean1 - mean0)).sum(axis=1)

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Predict the class of each feature vector."""
        return (self.decision_function(vectors) > 0).astype(int)

    def _require_enough(self, n_rows: int) -> None:
        if n_rows < self.min_class_rows:
            raise ValueError(f"each class needs {self.min_class_rows} training rows")


def _exact_sum(values: list[float]) -> Fraction:
    """Sum floats exactly by repeatedly subtracting the rounded sum until the residual is zero."""
    corrections = []
    while residual := math.fsum(values + corrections):
        corrections.append(-residual)
    return -sum(map(Fraction, corrections), Fraction())
