"""Classifiers for data with a few numeric features and many sparse binary indicators."""

from separatrix.operators.sparse.classifiers import SparseRules, WithIndicators
from separatrix.operators.sparse.moments import (
    SparseMoments,
    cooccurrences,
    sparse_moments,
)

__all__ = [
    "SparseMoments",
    "SparseRules",
    "WithIndicators",
    "cooccurrences",
    "sparse_moments",
]
