"""Tests that external classifiers train on all rows and only estimator errors are suppressed."""

import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes

import separatrix as sx
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.plans.observations.centroid import NearestMean
from tests.compare import assert_rows_equal
from tests.frames import column, examples, make_gaussian_classes

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NewtonLogisticRegression:
    """Logistic regression that takes one Newton step per pass over the data."""

    def __init__(self, weights):
        self.weights = weights

    def partial_fit(self, x, y):
        p = self.predict_proba(x)[:, 1]
        return np.column_stack([(x.T * p * (1 - p)) @ x, x.T @ (y - p)])

    def merge(self, left, right):
        return left + right

    def finish(self, state):
        return NewtonLogisticRegression(
            self.weights + np.linalg.solve(state[:, :-1], state[:, -1])
        )

    def predict_proba(self, x):
        return 1 / (1 + np.exp(np.outer(x @ self.weights, [1, -1])))

    def predict(self, x):
        return x @ self.weights > 0


class FailingEstimator(NearestMean):
    """Estimator that raises ``error`` at ``step`` if a group's state has a value above 1e8."""

    def __init__(self, step, error):
        super().__init__()
        self.step, self.error = step, error

    def checked(self, step, state):
        if step == self.step and state.max() > 1e8:
            raise self.error
        return state

    def partial_fit(self, x, y):
        return self.checked("partial_fit", super().partial_fit(x, y))

    def merge(self, left, right):
        return self.checked("merge", left + right)

    def finish(self, state):
        return super().finish(self.checked("finish", state))


class CallbackEstimator(Estimator):
    def __init__(self, action):
        super().__init__()
        self.action = action

    def _fit(self, dataset):
        self.action(dataset)


def test_cross_validation_and_holdout_match_single_task_fit(spark):
    dataset = examples(spark, *make_gaussian_classes(500), group=np.arange(500) % 3)
    distributed, single_task = (
        {"m": adapter(NearestMean())} for adapter in (sx.FromSummaries, sx.FromArrays)
    )
    assert_rows_equal(
        sx.cross_validate(dataset, distributed), sx.cross_validate(dataset, single_task)
    )
    assert_rows_equal(
        sx.holdout_risk(dataset, distributed, 3),
        sx.holdout_risk(dataset, single_task, 3),
    )


def test_centroid_is_independent_of_partitioning():
    x, y = make_gaussian_classes(999)
    x[::50] *= 1e17
    estimator, means = NearestMean(), []
    for n_partitions in (1, 7):
        states = (
            estimator.partial_fit(x[i::n_partitions], y[i::n_partitions])
            for i in range(n_partitions)
        )
        means.append(estimator.finish(sum(states)).means)
    assert np.array_equal(*means)


@pytest.mark.parametrize("limit", [1 << 20, 10], ids=["broadcast", "shuffled"])
def test_multipass_fit_converges_to_maximum_likelihood(spark, configure, limit):
    configure(BROADCAST_BYTES_SETTING, limit)
    (x, y), group = make_gaussian_classes(2000, shift=0.5), np.arange(2000) % 2
    dataset = examples(spark, x, y, group)
    model = sx.FromSummaries(NewtonLogisticRegression(np.zeros(2)), passes=4).fit(
        dataset
    )
    residuals = y - np.array(column(model.predict(dataset), "score"))
    assert all(
        np.abs(residuals[group == g] @ x[group == g]).max() < 1e-8 for g in (0, 1)
    )


@pytest.mark.parametrize("step", ["partial_fit", "merge", "finish"])
def test_estimator_error_fails_one_group_but_storage_error_propagates(spark, step):
    dataset = examples(spark, [[0], [1e9], [0], [1]] * 4, [0, 1] * 8, [1, 1, 2, 2] * 4)
    dataset = dataset.with_frame(dataset.frame.repartition(4))
    model = sx.FromSummaries(FailingEstimator(step, ValueError("too large"))).fit(
        dataset
    )
    assert column(model.predict(dataset), "prediction") == [None, None, 0, 1] * 4
    with pytest.raises(Exception, match="disk is gone"):
        sx.FromSummaries(FailingEstimator(step, OSError("disk is gone"))).fit(dataset)


def test_cv_skips_failed_folds_but_propagates_infrastructure_errors(spark, tmp_path):
    dataset = examples(spark, *make_gaussian_classes(40))
    assert (
        sx.cv_risk(dataset, {"needs counts": NaiveBayes()}, folds=2).first().n_failed
        == 2
    )
    (tmp_path / "broken.parquet").write_text("made up for the test, and not Parquet")
    actions = {
        "PATH_NOT_FOUND": lambda _: spark.read.parquet(f"{tmp_path}/missing"),
        "FAILED_READ_FILE": lambda _: spark.read.schema("x int")
        .parquet(str(tmp_path))
        .collect(),
        "exited unexpectedly": lambda df: df.foreach(
            lambda _: sys.modules["os"]._exit(1)
        ),
    }
    for message, action in actions.items():
        with pytest.raises(Exception, match=message):
            sx.cv_risk(dataset, {"unlucky": CallbackEstimator(action)}, folds=2)


def test_fit_from_stored_batch_summaries_matches_full_fit(spark, tmp_path):
    x, y = make_gaussian_classes(300)
    groups = np.array([None, 1] * 100 + [1, 2] * 50)
    store = sx.TableStore(spark, str(tmp_path))
    dataset = examples(spark, x, y, groups)
    classifier = sx.FromSummaries(NearestMean())
    for batch_id, predicate in enumerate(["row_id < 120", "false", "row_id >= 120"]):
        store.write(
            f"states/{batch_id}", classifier.summarise(dataset.where(predicate))
        )
    classifier.fit_summaries(store.read_parts("states")).save(store, "model")
    scores = np.array(
        column(sx.FittedCopies.load(store, "model").predict(dataset), "score")
    )
    for mask in (groups == key for key in (None, 1, 2)):
        sq_dist_0, sq_dist_1 = (
            ((x[mask] - x[mask & (y == c)].mean(axis=0)) ** 2).sum(1) for c in (0, 1)
        )
        assert np.allclose(scores[mask], sq_dist_0 - sq_dist_1)
    with pytest.raises(ValueError, match="rows themselves"):
        sx.FromSummaries(NearestMean(), passes=2).fit_summaries(
            store.read_parts("states")
        )
