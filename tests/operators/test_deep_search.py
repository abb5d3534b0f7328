"""Tests that a large-k search ranks each neighbour once, regardless of the query count per block."""

import numpy as np

from separatrix.operators.neighbours.within_cell import CellSearcher
from tests import brute


def test_finalized_neighbours_are_not_reranked(monkeypatch):
    reranked_counts = []
    original_keep_best = CellSearcher._keep_best

    def spy_keep_best(searcher, queries, best, pending, radius):
        reranked_counts.append(len(best[0]))
        return original_keep_best(searcher, queries, best, pending, radius)

    monkeypatch.setattr(CellSearcher, "_keep_best", spy_keep_best)
    points = np.random.default_rng(0).integers(0, 500, (30_000, 2)) / 1
    _, neighbour_indices, _ = CellSearcher(points, 64).nearest(
        points, np.full(len(points), np.inf)
    )
    assert sum(reranked_counts) == 0
    expected = [
        list(brute.neighbours(points, query, 64)[0]) for query in points[::1500]
    ]
    assert neighbour_indices.reshape(-1, 64)[::1500].tolist() == expected
