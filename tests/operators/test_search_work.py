"""Tests that each query is prepared and materialized once across all leaves and cells it probes."""

import numpy as np
import pytest

from separatrix import NeighbourIndex, nearest_neighbours
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.operators.neighbours import index, search
from separatrix.operators.neighbours.within_cell import CellSearcher
from tests import brute
from tests.frames import column, examples


def test_queries_are_not_reprocessed_per_leaf(monkeypatch):
    query_counts = []
    original_tiles = CellSearcher._tiles

    def spy_tiles(searcher, queries, query_ids, *args):
        query_counts.append(len(query_ids))
        return original_tiles(searcher, queries, query_ids, *args)

    monkeypatch.setattr(CellSearcher, "_tiles", spy_tiles)
    points = np.random.default_rng(0).normal(size=(5000, 24)) + 4096
    _, neighbour_ids, _ = CellSearcher(points, 6).nearest(
        points[:300], np.full(300, np.inf)
    )
    assert sum(query_counts) == 300
    assert list(neighbour_ids) == [
        row_id for q in points[:300] for row_id in brute.neighbours(points, q, 6)[0]
    ]


@pytest.mark.parametrize("scale", [1e-10, 0.1, 1e8])
@pytest.mark.parametrize("apart", [0, 20, 1e6])
def test_search_radius_is_inclusive_at_any_offset_from_centre(scale, apart):
    points = np.random.default_rng(1).integers(0, 3, (3200, 10)) * scale
    points[::4, 0] += apart * scale
    points, queries = points[:3000], points[3000:]
    expected_ids, sq_distances = map(
        np.array, zip(*(brute.neighbours(points, q, 5) for q in queries))
    )
    _, neighbour_ids, distances = CellSearcher(points, 5).nearest(
        queries, sq_distances[:, -1]
    )
    assert list(neighbour_ids) == list(expected_ids.flat) and list(distances) == list(
        sq_distances.flat
    )


@pytest.mark.parametrize("routing", ["listed", "too many visits", "too many extents"])
def test_only_fallback_routing_materializes_duplicate_queries(
    spark, configure, monkeypatch, routing
):
    materialized_dfs = []
    original_materialize = search.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    configure(index.CELL_ROWS_SETTING, 50)
    monkeypatch.setattr(search, "materialize", spy_materialize)
    points = np.random.default_rng(2).integers(0, 4, (400, 6)) / 1
    dataset = examples(spark, points)
    neighbour_index = NeighbourIndex.build(dataset, 4)
    if routing == "too many visits":
        monkeypatch.setattr(index, "MAX_LISTED_VISITS", 3)
    if routing == "too many extents":
        configure(BROADCAST_BYTES_SETTING, 2000)
    result_df = nearest_neighbours(neighbour_index, dataset, 4).selectExpr(
        "row_id", "neighbours.row_id AS ids"
    )
    assert column(result_df, "ids") == [
        list(brute.neighbours(points, q, 4)[0]) for q in points
    ]
    assert all(df.count() <= len(points) for df in materialized_dfs) == (
        routing == "listed"
    )
