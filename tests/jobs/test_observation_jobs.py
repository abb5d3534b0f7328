"""Test the per-scenario and per-cohort jobs whose results involve no resampling."""

import numpy as np
import pytest

from separatrix.plans.observations import models, sampling
from tests import brute
from tests.compare import assert_rows_equal, to_pandas


def is_valid(scenario):
    arrays = [scenario.mean0, scenario.mean1, scenario.cov0, scenario.cov1]
    if not 0 < scenario.prior0 < 1 or any(values is None for values in arrays):
        return False
    return all(np.linalg.det(cov.reshape(2, 2)) > 0 for cov in arrays[2:])


def scenario_risks(tables):
    labelled = brute.filter_binary_labels(tables.observations())
    for scenario in filter(is_valid, tables.pandas("scenarios").itertuples()):
        rows, prior = (
            labelled[labelled.scenario_id == scenario.scenario_id],
            scenario.prior0,
        )
        cov0 = scenario.cov0.reshape(2, 2)
        cov1 = scenario.cov1.reshape(2, 2)
        log_joint0 = np.log(prior) + brute.log_density(
            brute.vectors(rows), scenario.mean0, cov0
        )
        log_joint1 = np.log(1 - prior) + brute.log_density(
            brute.vectors(rows), scenario.mean1, cov1
        )
        misclassified = rows.label != (log_joint1 > log_joint0)
        errors = [misclassified[rows.label == label].mean() for label in (0, 1)]
        bayes_risk = empirical_risk = prior * errors[0] + (1 - prior) * errors[1]
        if (cov0 == cov1).all():
            distance = brute.mahalanobis(scenario.mean1 - scenario.mean0, cov0)
            bayes_risk = brute.closed_form_risk(distance, prior)
        yield {
            "scenario_id": scenario.scenario_id,
            "n0": (rows.label == 0).sum(),
            "n1": (rows.label == 1).sum(),
            "error0": errors[0],
            "error1": errors[1],
            "empirical_risk": empirical_risk,
            "bayes_risk": bayes_risk,
        }


@pytest.mark.parametrize(
    ("job", "key", "classifier"),
    [
        (models.gaussian_nb_by_cohort, "cohort_id", brute.naive_bayes),
        (models.lda_by_cohort, "cohort_id", brute.lda),
        (models.qda_by_scenario, "scenario_id", brute.qda),
    ],
)
def test_fits_one_model_per_group(spark, tables, job, key, classifier):
    expected = []
    for _, rows in tables.observations().groupby(key):
        train = brute.filter_binary_labels(rows)
        test = rows[rows.label.isna()]
        predictions = None
        if len(test) and brute.has_two_rows_per_class(train.label):
            predictions = brute.apply(classifier, train, test)
        classified = test[["obs_id", key]].assign(
            log_odds=predictions and predictions.score,
            prediction=predictions and predictions.prediction,
        )
        expected += classified.to_dict("records")
    assert_rows_equal(job(spark, tables.dir), expected, absolute=1e-6)


def test_knn_predictions_per_cohort(spark, tables):
    expected = []
    for cohort_id, rows in tables.observations().groupby("cohort_id"):
        train = brute.filter_binary_labels(rows)
        x = brute.vectors(train)
        y = train.label.to_numpy()
        for row in rows[rows.label.isna()].itertuples():
            labels = y[brute.neighbours(x, row.x, 21)[0]]
            for k in (1, 3, 5, 11, 21):
                prob = labels[:k].mean() if len(labels) >= k else None
                vote = {
                    "probability": prob,
                    "prediction": None if prob is None else prob > 0.5,
                }
                expected.append(
                    {"obs_id": row.obs_id, "k": k, "cohort_id": cohort_id} | vote
                )
    assert_rows_equal(models.knn_classify_by_cohort(spark, tables.dir), expected)


def test_min_error_threshold_per_cohort(spark, tables):
    expected = []
    for cohort_id, rows in brute.filter_binary_labels(tables.observations()).groupby(
        "cohort_id"
    ):
        fit = dict.fromkeys(["w1", "w2", "threshold", "n_errors"])
        if predictions := brute.apply(brute.min_error_fisher, rows, rows):
            weights = brute.fisher_direction(brute.vectors(rows), rows.label, 1e-8)[0]
            n_errors = (predictions.prediction != rows.label).sum()
            fit = dict(zip(fit, [*weights, predictions.threshold, n_errors]))
        expected.append({"cohort_id": cohort_id, "n_rows": len(rows)} | fit)
    assert_rows_equal(models.fisher_min_error(spark, tables.dir), expected, rel=1e-6)


def test_stratified_split_is_exact_per_cohort(spark, tables):
    rows = to_pandas(sampling.stratified_split_by_cohort(spark, tables.dir))
    assert sorted(rows.obs_id) == sorted(
        brute.filter_binary_labels(tables.pandas("observations")).obs_id
    )
    for _, cohort_rows in rows.groupby("cohort_id"):
        brute.assert_exact_split(cohort_rows)


def test_repeated_kfold_assignments_are_balanced_and_independent(spark, tables):
    rows = to_pandas(sampling.repeated_stratified_kfold(spark, tables.dir))
    for _, assignments in rows.groupby(["cohort_id", "repeat_no"]):
        brute.assert_balanced_folds(assignments)
    folds = rows.pivot(index="obs_id", columns="repeat_no", values="fold")
    assert folds.shape == (
        len(brute.filter_binary_labels(tables.pandas("observations"))),
        3,
    )
    for first, second in [(0, 1), (0, 2), (1, 2)]:
        assert abs(
            (folds[first] == folds[second]).sum() - len(folds) / 5
        ) < 2 * np.sqrt(len(folds))


def test_samples_have_exact_sizes_and_independent_replicates(spark, tables):
    samples = to_pandas(sampling.replicate_samples(spark, tables.dir))
    for scenario_id, rows in brute.filter_binary_labels(tables.observations()).groupby(
        "scenario_id"
    ):
        scenario_samples = samples[samples.scenario_id == scenario_id]
        assert set(scenario_samples.n) == {
            n for n in (50, 100, 200, 500) if n <= len(rows)
        }
        assert set(zip(scenario_samples.obs_id, scenario_samples.label)) <= set(
            zip(rows.obs_id, rows.label)
        )
        for n, draws in scenario_samples.groupby("n"):
            ids = draws.pivot(index="replicate", columns="draw_no", values="obs_id")
            assert list(ids.index) == list(range(20)) and list(ids.columns) == list(
                range(1, n + 1)
            )
            assert (ids.nunique(axis=1) == n).all()
            overlap = len(set(ids.loc[0]) & set(ids.loc[1]))
            assert abs(overlap - n * n / len(rows)) <= 2 * np.sqrt(n)
