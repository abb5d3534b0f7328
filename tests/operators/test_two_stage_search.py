"""Tests that large cross-trial searches use full depth only for rows unresolved by stage one."""

import numpy as np
import pytest

import separatrix as sx
from separatrix.operators.neighbours import across_trials
from separatrix.operators.neighbours.index import CELL_ROWS_SETTING
from separatrix.operators.validation import knn_models
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import examples, make_gaussian_classes


@pytest.mark.parametrize(
    "divide", [sx.Trials.kfold, sx.Trials.holdout], ids=["folds", "splits"]
)
def test_few_rows_are_searched_at_full_depth(spark, configure, monkeypatch, divide):
    x, y = make_gaussian_classes(900)
    trials = divide(
        examples(spark, x.round(1), y, np.where(np.arange(900) < 890, None, 1)), 5
    )
    models = knn_models([1, 5])
    calls = []
    original_neighbour_lists = across_trials.neighbour_lists
    expected = to_pandas(sx.predict_held_out(sx.Trials(trials.examples, 5), models))

    def spy_neighbour_lists(index, queries, k, *args):
        calls.append((k, queries.frame.count()))
        return original_neighbour_lists(index, queries, k, *args)

    configure(CELL_ROWS_SETTING, 300)
    monkeypatch.setattr(across_trials, "TWO_STAGE_NUMBERS", 0)
    monkeypatch.setattr(across_trials, "neighbour_lists", spy_neighbour_lists)
    assert_rows_equal(sx.predict_held_out(trials, models), expected)
    (initial_k, n_queries), (full_k, n_unresolved) = calls
    assert initial_k < full_k and n_queries == 900 and n_unresolved < 90
