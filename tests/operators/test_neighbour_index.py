"""Tests for building, persisting and extending a neighbour index, and for safe cell pruning."""

import numpy as np
import pytest

from separatrix import (
    KNN,
    Neighbourhood,
    NeighbourIndex,
    TableStore,
    nearest_neighbours,
)
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.operators.neighbours import pages
from separatrix.operators.neighbours.index import CELL_ROWS_SETTING
from tests import brute
from tests.compare import assert_rows_equal
from tests.frames import column, examples, get_physical_plan


def make_high_dimensional_points(rng, n_rows):
    """Generate points with 2 integer and 30 binary features; a third of the rows are duplicates."""
    points = np.column_stack(
        [rng.integers(0, 40, (n_rows, 2)), rng.random((n_rows, 30)) < 0.1]
    )
    points[::3] = points[0]
    return points.astype(float)


def test_saved_index_supports_k_up_to_max_k(spark, configure, monkeypatch, tmp_path):
    configure(CELL_ROWS_SETTING, 700)
    monkeypatch.setattr(pages, "PAGE_BYTES", 3000)
    rng = np.random.default_rng(0)
    store = TableStore(spark, str(tmp_path))
    points = make_high_dimensional_points(rng, 6000)
    queries = make_high_dimensional_points(rng, 200)
    NeighbourIndex.build(examples(spark, points), max_k=9).save(store, "index")
    index = NeighbourIndex.load(store, "index")
    max_bytes, last_page = index.cells.rows.selectExpr(
        "max(length(_body))", "max(_page)"
    ).first()
    assert max_bytes == 3000 and last_page > 1
    for k in (1, 9):
        result_df = nearest_neighbours(index, examples(spark, queries), k)
        assert "FlatMapGroupsInArrow" not in get_physical_plan(result_df)
        ids = column(result_df.selectExpr("row_id", "neighbours.row_id AS ids"), "ids")
        assert ids == [list(brute.neighbours(points, query, k)[0]) for query in queries]
    with pytest.raises(ValueError, match="up to 9"):
        nearest_neighbours(index, examples(spark, queries), 10)


def test_extents_bound_cell_rows_and_prune_more_than_split_boundaries(spark, configure):
    configure(CELL_ROWS_SETTING, 400)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 6)) + 10 * rng.integers(0, 8, (2000, 1))
    index = NeighbourIndex.build(examples(spark, points), 3)
    cells = index.extents().collect()
    assert sum(cell.n_rows for cell in cells) == 2000
    for cell in cells:
        cell_points = points[((points >= cell.low) & (points <= cell.high)).all(axis=1)]
        assert len(cell_points) == cell.n_rows and cell_points.mean(
            axis=0
        ) == pytest.approx(cell.centre)
        assert np.linalg.norm(cell_points - cell.centre, axis=1).max() == pytest.approx(
            cell.radius
        )
    queries_df = index.cells.with_home_cell(examples(spark, points[:300]).frame)
    candidates_df = index.cells.with_other_cells(queries_df, "400D")
    assert (
        index.within_reach(candidates_df, "400D").count() < 0.7 * candidates_df.count()
    )


def test_grouped_model_save_load_round_trip(spark, tmp_path):
    rng = np.random.default_rng(2)
    store = TableStore(spark, str(tmp_path))
    dataset = examples(
        spark,
        make_high_dimensional_points(rng, 90),
        rng.integers(0, 2, 90),
        rng.choice([None, 4], 90),
    )
    model = KNN(3).fit(dataset)
    model.save(store, "model")
    assert_rows_equal(
        Neighbourhood.load(store, "model").predict(dataset), model.predict(dataset)
    )


def test_distance_overflow_does_not_drop_neighbours(spark, configure):
    configure(CELL_ROWS_SETTING, 20)
    points = np.random.default_rng(3).normal(size=(100, 2))
    points[::9] *= 1e200
    result_df = nearest_neighbours(examples(spark, points), examples(spark, points), 3)
    with np.errstate(over="ignore"):
        expected = [list(brute.neighbours(points, query, 3)[0]) for query in points]
    assert (
        column(result_df.selectExpr("row_id", "neighbours.row_id AS ids"), "ids")
        == expected
    )


def find_neighbour_ids(index, queries, k):
    result_df = nearest_neighbours(index, queries, k)
    return column(result_df.selectExpr("row_id", "neighbours.row_id AS ids"), "ids")


def test_empty_index_extends_incrementally_across_saves(spark, configure, tmp_path):
    configure(CELL_ROWS_SETTING, 150)
    rng = np.random.default_rng(4)
    store = TableStore(spark, str(tmp_path))
    points = make_high_dimensional_points(rng, 1800)
    dataset = examples(spark, points).materialized()
    index = NeighbourIndex.build(dataset.where("false"), 4)
    # Lower ids arrive in later batches and must replace the retained copies of the duplicate vector.
    for min_id, max_id in [(1700, 1799), (1200, 1699), (0, 1199)]:
        index.extended(dataset.where(f"row_id BETWEEN {min_id} AND {max_id}")).save(
            store, "index"
        )
        index = NeighbourIndex.load(store, "index")
    cells = index.extents().collect()
    assert max(cell.n_rows for cell in cells) <= 150
    assert len(index.cells.levels) == max(cell.cell.count("/") for cell in cells) > 1
    queries = np.vstack([points[:20], make_high_dimensional_points(rng, 80)])
    expected = [list(brute.neighbours(points, query, 4)[0]) for query in queries]
    assert find_neighbour_ids(index, examples(spark, queries), 4) == expected


def test_splits_from_separate_updates_share_level_and_preserve_other_cells(
    spark, configure
):
    configure(CELL_ROWS_SETTING, 100)
    rng = np.random.default_rng(5)
    points = (
        rng.normal(size=(700, 2)) + np.repeat([0, 50, -50], [400, 150, 150])[:, None]
    )
    dataset = examples(spark, points).materialized()
    initial = NeighbourIndex.build(dataset.where("row_id < 400"), 3)
    updated = initial.extended(dataset.where("row_id BETWEEN 400 AND 549"))
    updated = updated.extended(dataset.where("row_id >= 550"))
    before, after = (
        {c.cell: c for c in index.extents().collect()} for index in (initial, updated)
    )
    assert sum(after.get(cell_id) != cell for cell_id, cell in before.items()) == 2
    assert (len(initial.cells.levels), len(updated.cells.levels)) == (1, 2)
    assert find_neighbour_ids(updated, dataset, 3) == [
        list(brute.neighbours(points, p, 3)[0]) for p in points
    ]
    assert updated.extended(dataset.where("false")) is updated
    with pytest.raises(ValueError, match="2 features"):
        updated.extended(examples(spark, [[1.0]]))


@pytest.mark.parametrize("limit", [1 << 20, 10], ids=["broadcast", "shuffled"])
def test_extended_model_adds_new_groups_and_ignores_unknown_labels(
    spark, configure, limit
):
    rng = np.random.default_rng(6)
    labels = rng.choice([0, 1, 9, None], 120)
    groups = [None, 1, 2] * 20 + [None, 1, 3] * 20
    dataset = examples(
        spark, make_high_dimensional_points(rng, 120), labels, groups
    ).materialized()
    expected = KNN(3).fit(dataset).predict(dataset).toArrow().to_pylist()
    configure(BROADCAST_BYTES_SETTING, limit)
    model = (
        KNN(3).fit(dataset.where("row_id < 60")).extended(dataset.where("row_id >= 60"))
    )
    assert_rows_equal(model.predict(dataset), expected)
