"""Tests that small groups are cross-validated within tasks, without joining per-fold models."""

import numpy as np
import pytest

import separatrix as sx
from separatrix.operators import pools, sampling, small_samples, validation
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import examples, make_gaussian_classes


@pytest.fixture
def groups(spark):
    keys = np.repeat([1, 2, 3, None, 5, 6, 7], [1, 2, 6, 41, 41, 109, 400])
    return examples(spark, *make_gaussian_classes(600), keys).materialized()


@pytest.fixture
def joined_rows(monkeypatch):
    """Record how many rows each cross-validation passes to the distributed fits."""
    counts = []
    original_trial_risks = validation.trial_risks

    def spy_trial_risks(trials, models):
        counts.append(trials.examples.frame.count())
        return original_trial_risks(trials, models)

    monkeypatch.setattr(validation, "trial_risks", spy_trial_risks)
    return counts


def test_model_selection_skips_fold_join_for_small_groups(
    groups, joined_rows, monkeypatch
):
    pooled = to_pandas(sx.BestModels.fit(groups).choices())
    assert not joined_rows
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 0)
    assert_rows_equal(sx.BestModels.fit(groups).choices(), pooled)


def test_only_large_groups_are_joined_and_fold_risks_are_unchanged(
    groups, joined_rows, monkeypatch
):
    models = {**validation.RISK_MODELS, "knn": sx.KNN(3)}
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 200)
    partially_pooled = to_pandas(sx.cv_risk(groups, models, n_repeats=2))
    assert joined_rows == [2 * 400]
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 0)
    assert_rows_equal(sx.cv_risk(groups, models, n_repeats=2), partially_pooled)


@pytest.mark.parametrize("folds", [2, 7])
def test_only_large_groups_are_joined_to_fold_cutoffs(groups, monkeypatch, folds):
    counts = []
    original_with_cutoffs = sampling._with_cutoffs

    def spy_with_cutoffs(df, *args):
        counts.append(df.count())
        return original_with_cutoffs(df, *args)

    models = {"qda": sx.QDA(min_class_rows=2)}
    monkeypatch.setattr(sampling, "_with_cutoffs", spy_with_cutoffs)
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 200)
    partially_pooled = to_pandas(sx.cv_risk(groups, models, folds))
    assert counts == [400]
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 0)
    assert_rows_equal(sx.cv_risk(groups, models, folds), partially_pooled)


def test_sort_partition_count_scales_with_pooled_rows(groups, monkeypatch):
    monkeypatch.setattr(pools, "SORTED_BYTES", 4096)
    partitions_1x, partitions_4x = (
        validation.fold_risks(
            groups, validation.RISK_MODELS, 5, n, 1
        ).rdd.getNumPartitions()
        for n in (1, 4)
    )
    assert 3 * partitions_1x < partitions_4x <= 4 * partitions_1x


def test_fold_assignment_rejects_duplicate_ids():
    zeros = np.zeros(2, int)
    with pytest.raises(ValueError, match="row ids must be unique"):
        sampling.assign_folds_in_memory(np.array([0, 2]), zeros, zeros, zeros, 2)
