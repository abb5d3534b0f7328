"""Tests that query blocks are bounded by element count and release their memory."""

import uuid

import numpy as np

from separatrix import nearest_neighbours
from separatrix.operators import blocks
from separatrix.operators.neighbours import search
from tests import brute
from tests.frames import column, examples


def test_wide_queries_use_small_blocks_and_release_memory(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(search, "BLOCK_NUMBERS", 50 * (30 + 2 * 2))
    monkeypatch.setattr(blocks, "_LARGE_BLOCK_BYTES", 0)
    monkeypatch.setattr(
        blocks, "release_memory", lambda: (tmp_path / uuid.uuid4().hex).touch()
    )
    points = np.random.default_rng(0).normal(size=(400, 30))
    result_df = nearest_neighbours(examples(spark, points), examples(spark, points), 2)
    ids = column(result_df.selectExpr("row_id", "neighbours.row_id AS ids"), "ids")
    assert ids == [list(brute.neighbours(points, query, 2)[0]) for query in points]
    assert len(list(tmp_path.iterdir())) == 8
