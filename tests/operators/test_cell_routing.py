"""Tests that generated code routes queries to cells without copying all splits or extents per query."""

import numpy as np
import pytest

from separatrix import NeighbourIndex
from separatrix.operators.neighbours.index import CELL_ROWS_SETTING
from tests.frames import examples, get_physical_plan


@pytest.fixture
def rows(spark, configure):
    configure(CELL_ROWS_SETTING, 100)
    return examples(spark, np.random.default_rng(0).random((3000, 2))).materialized()


def test_probe_plan_excludes_bounding_box_arrays_and_extents(rows):
    index = NeighbourIndex.build(rows, 3)
    queries = rows.with_frame(
        index.cells.with_home_cell(rows.frame.limit(10))
    ).materialized()
    probes_df = index.within_reach(
        index.cells.with_other_cells(queries.frame, "2D"), "2D"
    )
    assert "lambda" not in get_physical_plan(
        probes_df
    ) and "_extent" not in get_physical_plan(probes_df)
    assert probes_df.count() == 10 * (index.extents().count() - 1)


def test_routing_evaluates_only_splits_on_the_tree_path(rows):
    cells = NeighbourIndex.build(rows, 3).cells
    (level,) = cells.levels
    boxes = level.frame.first()["_boxes"]
    assert level.summary.height < len(boxes) / 4
    routed_df = cells.with_home_cell(rows.frame)
    assert "aggregate(_cuts" not in get_physical_plan(routed_df)
    assert len(get_physical_plan(routed_df.where("_cell <> ''"))) < 1.5 * len(
        get_physical_plan(routed_df)
    )
    for row in routed_df.collect():
        bounds, x = boxes[int(row["_cell"][1:])], row.features
        margin = min(min(x[b.feature] - b.low, b.high - x[b.feature]) for b in bounds)
        assert margin >= 0 and row["_room"] == margin * margin
