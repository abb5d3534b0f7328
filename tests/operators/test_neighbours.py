"""Tests that nearest-neighbour search is exact with ties, duplicates and outliers."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from separatrix import KNN, nearest_neighbours
from separatrix.operators import blocks
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.operators.neighbours import cells, within_cell
from separatrix.operators.neighbours.index import CELL_ROWS_SETTING
from separatrix.operators.neighbours.search import neighbour_lists
from tests import brute
from tests.compare import to_pandas
from tests.frames import column, examples


def make_edge_case_points(rng, n_rows, n_features):
    """Generate coarse grid points with a large offset, about 1/3 duplicates and a few outliers."""
    points = np.round(rng.normal(size=(n_rows, n_features)) * 4) / 4
    points[rng.random(n_rows) < 1 / 3] = 0.25
    points[rng.random(n_rows) < 0.01] *= 1e5
    return points + 1e6


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 3000), st.integers(1, 9), st.integers(1, 25)
)
def test_cell_search_matches_brute_force(seed, n_rows, n_features, k):
    rng = np.random.default_rng(seed)
    points = make_edge_case_points(rng, n_rows, n_features)
    queries = make_edge_case_points(rng, 60, n_features)
    radius = np.where(rng.random(60) < 0.5, np.inf, 0.25)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(within_cell, "_PENDING_CANDIDATES", 100)
        query_ids, neighbour_ids, distances = within_cell.CellSearcher(
            points, k
        ).nearest(queries, radius)
    for i, query in enumerate(queries):
        expected_ids, sq_distances = brute.neighbours(points, query, k)
        assert list(neighbour_ids[query_ids == i]) == list(
            expected_ids[sq_distances <= radius[i]]
        )
        assert list(distances[query_ids == i]) == list(
            sq_distances[sq_distances <= radius[i]]
        )


@pytest.mark.parametrize("scale", [1e-30, 1e-9, 1.0, 1e9, 1e30])
def test_search_resolves_differences_below_float32_precision_at_any_scale(scale):
    rng = np.random.default_rng(2)
    jittered_grid = (
        rng.integers(0, 3, size=(3040, 12)) + rng.normal(size=(3040, 12)) * 1e-11
    )
    points = jittered_grid[:3000] * scale
    queries = jittered_grid[3000:] * scale
    _, neighbour_ids, _ = within_cell.CellSearcher(points, 9).nearest(
        queries, np.full(40, np.inf)
    )
    assert list(neighbour_ids) == [
        row_id for q in queries for row_id in brute.neighbours(points, q, 9)[0]
    ]


@pytest.mark.parametrize("cell_rows", [50, 1000], ids=["many cells", "one cell"])
def test_neighbour_lists_contain_only_requested_fields(spark, configure, cell_rows):
    configure(CELL_ROWS_SETTING, cell_rows)
    rng = np.random.default_rng(3)
    points = make_edge_case_points(rng, 600, 2)
    queries = make_edge_case_points(rng, 100, 2)
    labels = rng.permutation(600)
    result_df = neighbour_lists(
        examples(spark, points, labels), examples(spark, queries), 4, ["label"]
    )
    expected = [
        {"label": list(labels[brute.neighbours(points, q, 4)[0]])} for q in queries
    ]
    assert column(result_df, "neighbours") == expected


@pytest.mark.parametrize("limit", [1 << 20, 10], ids=["broadcast", "shuffled"])
def test_multilevel_search_matches_brute_force(spark, configure, monkeypatch, limit):
    configure(CELL_ROWS_SETTING, 40)
    configure(BROADCAST_BYTES_SETTING, limit)
    monkeypatch.setattr(cells, "FAN_OUT", 8)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 25)
    rng = np.random.default_rng(0)
    points = make_edge_case_points(rng, 2000, 3)
    queries = make_edge_case_points(rng, 400, 3)
    train_groups = rng.choice([None, 1, 1, 1], 2000)
    query_groups = rng.choice([None, 1, 2, 3], 400)
    train_groups[:3] = 2
    train = examples(spark, points, group=train_groups)
    result_df = nearest_neighbours(
        train, examples(spark, queries, group=query_groups), 7
    )
    neighbours_per_query = column(result_df, "neighbours")
    assert len(neighbours_per_query) == 400
    for query, key, neighbours in zip(queries, query_groups, neighbours_per_query):
        group_row_ids = np.flatnonzero(train_groups == key)
        expected_ids = group_row_ids[
            brute.neighbours(points[group_row_ids], query, 7)[0]
        ]
        assert [neighbour["row_id"] for neighbour in neighbours] == list(expected_ids)


def test_cell_size_is_bounded_and_queries_probe_few_cells(spark):
    rng = np.random.default_rng(1)
    points = rng.random((20_000, 2))
    points[::3] = 0.5
    partitioned = cells.partition_into_cells(
        examples(spark, points).frame, [], 2, k=5, cell_rows=500
    )
    sizes = to_pandas(partitioned.rows).groupby("_cell").size()
    assert sizes.max() <= 500 and len(sizes) > 25
    queries_df = partitioned.with_home_cell(
        examples(spark, rng.random((1000, 2))).frame
    )
    assert queries_df.count() == 1000
    assert 0 < partitioned.with_other_cells(queries_df, "1e-4").count() < 500


def test_ties_are_broken_by_lowest_id_and_lowest_label(spark):
    train = examples(spark, [[1], [-1], [1], [-1]], [8, 3, 3, 3], classes=(3, 8))
    origin = examples(spark, [[0]])
    assert KNN(1).fit(train).predict(origin).first().prediction == 8
    assert KNN(2).fit(train).predict(origin).first().prediction == 3


def test_fewer_training_rows_than_neighbours(spark):
    train = examples(spark, [[1], [2], [3]], [1, 1, 0])
    origin = examples(spark, [[0]])
    assert KNN(5).fit(train).predict(origin).first().probability == [1 / 3, 2 / 3]
    assert (
        KNN(5, needs_k_rows=True).fit(train).predict(origin).first().prediction is None
    )
    assert KNN(5).fit(train.where("false")).predict(origin).first().prediction is None


def test_slack_is_disabled_by_default_and_changes_few_scores(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(6000, 6))
    queries = rng.normal(size=(300, 6))
    labels = (points.sum(axis=1) > 0).astype(int)
    train = examples(spark, points, labels)
    test = examples(spark, queries)
    exact_scores = brute.knn(points, labels, queries).score
    assert column(KNN().fit(train).predict(test), "score") == list(exact_scores)
    assert (
        0.7
        < np.mean(
            column(KNN(slack=3).fit(train).predict(test), "score") == exact_scores
        )
        < 1
    )
