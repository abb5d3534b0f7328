"""Prefilter a leaf's rows to the candidates that may lie within each query's search radius.

Rows and queries share one centre, so each is prepared once regardless of the number of leaves.
The radius is included in their float32 dot product, so a positive product excludes the row. All
rounding error is accounted for, so there are no false negatives. Distances are squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Squared norms in this range neither overflow nor underflow in single precision.
FLOAT32_RANGE = (1e-20, 1e20)

# Block sizes for the dot products. Multiplying a few queries at a time keeps them in the CPU cache.
_PRODUCTS_PER_BLOCK = 1 << 17
_QUERIES_PER_BLOCK = 64

# Query indices, training row indices, approximate distances and their error bounds.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class LeafTargets(NamedTuple):
    """A leaf's ``rows``, their operand of the matrix product, and their ``error`` bound."""

    rows: np.ndarray
    factors: np.ndarray | None
    error: float

    @classmethod
    def of(cls, rows: np.ndarray, offsets: np.ndarray) -> LeafTargets:
        """Prepare rows at ``offsets`` from the centre. The error is infinite if out of range."""
        norms = np.vecdot(offsets, offsets)
        relative_error = _rounding_error_bound(offsets.shape[1])
        if not FLOAT32_RANGE[0] < norms.max() < FLOAT32_RANGE[1]:
            return cls(rows, None, np.inf)
        # Signs are read eight at a time, so pad the leaf with rows outside every radius.
        factors = np.zeros(
            (offsets.shape[1] + 2, len(rows) + -len(rows) % 8), np.float32
        )
        factors[-2], factors[-1] = 4 * FLOAT32_RANGE[1], 1
        factors[:-2, : len(rows)] = -2 * offsets.T
        factors[-2, : len(rows)] = norms * (1 - relative_error)
        return cls(rows, factors, 2 * relative_error * norms.max())


class CandidateFilter(NamedTuple):
    """The query operand of the matrix product, which approximates distance minus ``limit``."""

    sources: np.ndarray
    limit: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, radius: np.ndarray) -> CandidateFilter | None:
        """Prepare queries at ``offsets`` from the centre. Return None if any is out of range."""
        norms = np.vecdot(offsets, offsets)
        if not (norms + radius < FLOAT32_RANGE[1]).all():
            return None
        error = _rounding_error_bound(offsets.shape[1]) * (
            norms + radius + FLOAT32_RANGE[0]
        )
        query_matrix = np.ones((len(offsets), offsets.shape[1] + 2), np.float32)
        query_matrix[:, :-2], query_matrix[:, -1] = offsets, norms - radius - error
        return cls(query_matrix, radius + error, error)

    def candidates(
        self, query_idx: np.ndarray, leaf: LeafTargets
    ) -> Iterator[Candidates]:
        """Yield bounded batches of (query, row) pairs that may lie within the query's radius."""
        n_terms, n_rows = leaf.factors.shape
        block_size = min(
            _QUERIES_PER_BLOCK, len(query_idx), _PRODUCTS_PER_BLOCK // n_rows + 1
        )
        batch_size = block_size * max(1, _PRODUCTS_PER_BLOCK // (block_size * n_rows))
        for start in range(0, len(query_idx), batch_size):
            batch_idx = padded_idx = query_idx[start : start + batch_size]
            if n_padding := -len(batch_idx) % block_size:
                padded_idx = np.concatenate([batch_idx, query_idx[:n_padding]])
            query_blocks = self.sources.take(padded_idx, axis=0).reshape(
                -1, block_size, n_terms
            )
            products = (query_blocks @ leaf.factors).ravel()[: len(batch_idx) * n_rows]
            hits = _sparse_flatnonzero(products <= 0)
            if len(hits):
                positions = hits // n_rows
                batch_idx = batch_idx.take(positions)
                rows = leaf.rows.take(hits - positions * n_rows)
                approx_distances = products.take(hits) + self.limit.take(batch_idx)
                yield batch_idx, rows, approx_distances, self.error.take(
                    batch_idx
                ) + leaf.error


def _rounding_error_bound(width: int) -> float:
    """Return twice a dot product's worst-case error, relative to its inputs' squared norms."""
    return 2 * (width + 4) * float(np.finfo(np.float32).eps)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Like ``np.flatnonzero``, but skip false values eight at a time."""
    words = mask.view(np.uint64)
    (word_idx,) = (words != 0).nonzero()
    (byte_idx,) = words.take(word_idx).view(bool).nonzero()
    return word_idx.take(byte_idx >> 3) << 3 | byte_idx & 7
