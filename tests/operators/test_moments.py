"""Tests for class moments, moment merging and derived statistics."""

import numpy as np
import pytest

from separatrix import class_covariance, class_priors, pooled_covariance, within_scatter
from separatrix.operators import moments
from separatrix.operators.moments import class_moments, leave_one_segment_out_moments
from tests.frames import examples, frame, make_gaussian_classes


def assert_moments(row, x):
    assert row.n_rows == len(x)
    assert np.allclose(row.mean, x.mean(axis=0), rtol=1e-12, atol=1e-12)
    centred = x - x.mean(axis=0)
    assert np.allclose(row.m2, (centred.T @ centred).ravel(), rtol=1e-6, atol=1e-5)


@pytest.mark.parametrize(
    "width", [3, 12], ids=["built-in aggregates", "matrix products"]
)
def test_moments_are_accurate_with_large_offsets_and_constant_features(
    spark, configure, monkeypatch, width
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(moments, "_PARTIAL_BYTES", 5 * 8 * width**2)
    x, y = make_gaussian_classes(900, width)
    x[:, 0] += 1e8
    x[:, 1] = 0.1
    group = np.array([None, 1, 2])[np.arange(900) % 3]
    rows = class_moments(examples(spark, x, y, group)).frame.collect()
    assert len(rows) == 6
    for row in rows:
        assert_moments(row, x[(group == row.g) & (y == row.label)])
        assert row.m2[width + 1] == 0


def test_merged_moments_match_direct_computation(spark):
    x, y = make_gaussian_classes(400)
    group = np.arange(400) % 4
    y[group == 1] = 0
    stats = class_moments(examples(spark, x, y, group))
    other_folds_df = stats.of_other_folds("g", 4).frame
    earlier_periods_df = stats.of_earlier_periods("g").frame
    assert (other_folds_df.count(), earlier_periods_df.count()) == (8, 6)
    for row in other_folds_df.collect():
        assert_moments(row, x[(group != row.g) & (y == row.label)])
    for row in earlier_periods_df.collect():
        assert_moments(row, x[(group < row.g) & (y == row.label)])


def test_leave_one_segment_out_preserves_precision_with_extreme_outliers(spark):
    x, y = make_gaussian_classes(300)
    segment = np.arange(300) % 6
    x[segment == 2] *= 1e9
    y[segment == 3] = 1
    ungrouped = examples(spark, x, y, segment).grouped_by()
    rows = leave_one_segment_out_moments(ungrouped, "g").frame.collect()
    assert len(rows) == 12
    for row in rows:
        assert_moments(row, x[(segment != row.g) & (y == row.label)])


def test_single_row_class_has_null_covariance(spark):
    stats = class_moments(examples(spark, [[1], [3], [9]], [0, 0, 1]))
    assert {r.label: r.covariance for r in class_covariance(stats).collect()} == {
        0: 2,
        1: None,
    }
    assert within_scatter(stats).first().scatter is None
    assert pooled_covariance(stats).first().covariance == 2


def test_covariance_and_scatter_are_null_without_valid_rows(spark):
    empty_stats = class_moments(examples(spark, [[1, 2]], [5]))
    assert [row.covariance for row in pooled_covariance(empty_stats).collect()] == [
        None
    ] * 4
    assert [row.scatter for row in within_scatter(empty_stats).collect()] == [None] * 4


def test_priors_include_absent_classes(spark):
    df = frame(spark, "y int", [(0,), (0,), (2,), (2,), (9,), (None,)])
    priors = sorted(map(tuple, class_priors(df, "y", classes=[0, 1, 2]).collect()))
    assert priors == [(0, 2, 0.5, 1 / 3), (1, 0, 0, 1 / 3), (2, 2, 0.5, 1 / 3)]
