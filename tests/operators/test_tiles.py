"""Tests that tiled covariances and masked training moments match the naive computations."""

import numpy as np
import pytest

import separatrix as sx
from separatrix.operators import tiles as tiling
from separatrix.operators.moments import masked_moments
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import examples, make_gaussian_classes, get_physical_plan


def test_tiled_covariance_scales_to_five_thousand_features(spark):
    x, y = make_gaussian_classes(60, width=5000, shift=0.3)
    x[:, 4999] = -2 * x[:, 17]
    dataset = examples(spark, x, y)
    tiles = sx.tiled_moments(dataset.with_frame(dataset.frame.repartition(2)))
    assert tiles.frame.selectExpr("max(length(state))").first()[0] < 600_000
    entries = sx.pooled_covariance(tiles).toArrow()
    matrix = np.full((5000, 5000), np.nan)
    matrix[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
        "covariance"
    ].to_numpy()
    assert len(entries) == matrix.size and np.allclose(
        matrix, brute.pooled(x, y), 1e-9, 1e-12
    )


def test_task_batch_size_is_bounded_for_small_matrices(spark, monkeypatch, tmp_path):
    original_to_tensor = tiling.to_tensor

    def spy_to_tensor(vectors, width):
        (tmp_path / str(len(vectors))).touch()
        return original_to_tensor(vectors, width)

    monkeypatch.setattr(tiling, "to_tensor", spy_to_tensor)
    columns = (
        "id AS row_id",
        "array_repeat(double(id % 2), 100) AS features",
        "0 AS label",
    )
    dataset = sx.Examples(
        spark.range(50_000, numPartitions=1).selectExpr(*columns), 100
    )
    entries = to_pandas(sx.tiled_moments(dataset).cells())
    assert (entries.n_rows == 50_000).all() and np.allclose(entries.m2, 12_500)
    assert max(int(path.name) for path in tmp_path.iterdir()) <= 10_000


def test_correlated_features_across_tiles(spark):
    x, y = make_gaussian_classes(100, width=7)
    x[:, 6], x[:, 3] = 5 * y - 2 * x[:, 1], 4
    pairs = sx.correlated_features(
        sx.tiled_moments(examples(spark, x, y), tile_width=2)
    )
    covariance = brute.pooled(x, y)[1, 6]
    assert_rows_equal(
        pairs, [{"i": 1, "j": 6, "covariance": covariance, "correlation": -1.0}]
    )


@pytest.mark.parametrize("width", [2, 7])
def test_masked_moments_match_per_split_moments_without_explode(spark, width):
    x, y = make_gaussian_classes(400, width)
    x[:, 0], x[7] = np.where(np.arange(400) % 50, 0.1, 0.7), 1e9
    dataset = examples(spark, x, y, np.minimum(np.arange(400) // 5, 9))
    trials = sx.Trials.holdout(dataset, replicates=6)
    masked_df = trials.training_moments().frame
    assert "explode" not in get_physical_plan(masked_moments(trials.examples, 6).frame)
    exploded_df = sx.class_moments(trials.train()).frame
    assert_rows_equal(masked_df, exploded_df, absolute=1e-6)
    zero_variance = [
        sorted(m2[0] == 0 for m2 in to_pandas(df).m2) for df in (masked_df, exploded_df)
    ]
    assert zero_variance[0] == zero_variance[1] and any(zero_variance[0])
