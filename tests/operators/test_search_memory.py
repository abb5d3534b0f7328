"""Tests that search memory usage stays proportional to the size of one query block."""

import tracemalloc

import numpy as np

from separatrix.operators.neighbours.within_cell import CellSearcher
from tests import brute


def test_peak_search_memory_is_below_query_block_size():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 3, (1500, 64)) / 1
    queries = rng.integers(0, 3, (80_000, 64)) / 1
    searcher = CellSearcher(points, 3)
    radius = np.resize([np.inf, 50.0], len(queries))
    tracemalloc.start()
    query_ids, neighbour_ids, _ = searcher.nearest(queries, radius)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < queries.nbytes
    for i in range(0, len(queries), 999):
        expected_ids, sq_distances = brute.neighbours(points, queries[i], 3)
        assert list(neighbour_ids[query_ids == i]) == list(
            expected_ids[sq_distances <= radius[i]]
        )
