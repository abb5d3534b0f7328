"""Tests that splits, folds and samples are exact, uniform and independent of partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException

from separatrix.operators import sampling
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import frame


@pytest.fixture(scope="module")
def uneven(spark):
    """Skewed three-class data: one large group, a null group, and groups of 1, 3, 5 ... rows."""
    return spark.range(40_000).selectExpr(
        "id",
        "CASE WHEN id < 3600 THEN int(sqrt(id)) WHEN id < 4000 THEN NULL ELSE -1 END AS g",
        "array(0, 0, 0, 0, 0, 1, 1, 7)[pmod(hash(id), 8)] AS label",
    )


def test_split_sizes_are_exact_for_any_group_size(uneven):
    split_pdf = to_pandas(sampling.stratified_split(uneven, "label", "id", by=["g"]))
    assert len(split_pdf) == 40_000
    for _, group in split_pdf.groupby("g", dropna=False):
        brute.assert_exact_split(group)
    assert list(split_pdf.side[split_pdf.g == 0]) == ["test"]


def test_fold_sizes_differ_by_at_most_one(uneven):
    folds_pdf = to_pandas(
        sampling.stratified_kfold(uneven, "label", "id", k=7, by=["g"])
    )
    assert len(folds_pdf) == 40_000
    for _, group in folds_pdf.groupby("g", dropna=False):
        brute.assert_balanced_folds(group, 7)
    counts = pd.crosstab(folds_pdf.id % 7, folds_pdf.fold)
    assert (abs(counts - 40_000 / 49) < 2 * np.sqrt(40_000 / 7)).all(axis=None)


def test_single_row_groups_are_distributed_across_folds(spark):
    df = spark.range(1000).selectExpr("id", "id AS g", "0 AS label")
    folds_pdf = to_pandas(sampling.stratified_kfold(df, "label", "id", by=["g"]))
    assert np.bincount(folds_pdf.fold, minlength=5).min() > 150


@pytest.mark.parametrize(
    "assign", [sampling.stratified_split, sampling.stratified_kfold]
)
def test_assignments_depend_only_on_seed_and_ids(
    uneven, assign, monkeypatch, configure
):
    baseline = to_pandas(assign(uneven, "label", "id", by=["g"]))
    assert (
        len(baseline.merge(to_pandas(assign(uneven, "label", "id", seed=1, by=["g"]))))
        < 30_000
    )
    monkeypatch.setattr(sampling, "SMALL_STRATUM_ROWS", 0)
    configure(BROADCAST_BYTES_SETTING, 10)
    assert_rows_equal(assign(uneven.repartition(5), "label", "id", by=["g"]), baseline)


@pytest.mark.parametrize(
    ("rows", "test_size", "n_test"), [(10, 0.3, 3), (100, 0.07, 7), (9, 1 / 3, 3)]
)
def test_rounding_does_not_inflate_test_size(spark, rows, test_size, n_test):
    df = spark.range(rows).selectExpr("string(id) AS id", "'only' AS label")
    split_df = sampling.stratified_split(df, "label", "id", test_size)
    assert split_df.where("side = 'test'").count() == n_test


def test_holdout_sets_are_sampled_uniformly(spark):
    df = spark.range(5).selectExpr("id", "0 AS label")
    splits_pdf = to_pandas(sampling.repeated_stratified_split(df, "label", "id", 2000))
    subset_counts = np.unique(
        np.stack(splits_pdf.held_out).T, axis=0, return_counts=True
    )[1]
    assert len(subset_counts) == 10 and (abs(subset_counts - 200) < 55).all()


@pytest.mark.parametrize("rows", [10, 10_000])
def test_split_rejects_duplicate_ids(spark, rows):
    duplicates_df = spark.range(rows).selectExpr("id DIV 100000 AS id", "0 AS label")
    with pytest.raises(SparkRuntimeException, match="ids must be unique"):
        sampling.stratified_split(duplicates_df, "label", "id").count()


def test_samples_are_nested_and_skip_sizes_larger_than_group(uneven):
    samples = to_pandas(
        sampling.replicate_samples(uneven, "id", [500, 101], 3, by=["g"])
    ).fillna(-9)
    sizes = samples.groupby(["g", "n", "replicate"]).id.nunique().reset_index()
    assert (sizes.id == sizes.n).all()
    assert set(sizes.g[sizes.n == 101]) == {-9, -1, *range(50, 60)}
    large_group = samples[samples.g == -1]
    assert set(sizes.g[sizes.n == 500]) == {-1}
    assert set(large_group.id[large_group.n == 101]) <= set(
        large_group.id[large_group.n == 500]
    )


def test_shuffled_candidate_count_is_close_to_sample_size(spark):
    candidates_df, _ = sampling.sample_candidates(
        spark.range(1_000_000), "id", [500], 1, seed=3
    )
    assert 500 <= candidates_df.count() <= 900


def test_empty_input_returns_empty_split(spark):
    empty_df = frame(spark, "id long, label int", [])
    assert sampling.stratified_split(empty_df, "label", "id").count() == 0
    assert sampling.repeated_training_sample(empty_df, "id", "5", 2).count() == 0


def test_invalid_arguments_are_rejected(uneven):
    with pytest.raises(ValueError, match="test_size"):
        sampling.stratified_split(uneven, "label", "id", test_size=1.0)
    with pytest.raises(ValueError, match="two folds"):
        sampling.stratified_kfold(uneven, "label", "id", k=1)
    with pytest.raises(ValueError, match="replicates"):
        sampling.replicate_samples(uneven, "id", [5], replicates=0)
