"""Tests for validation and risk estimation on samples with a known true risk."""

import uuid

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer

import separatrix as sx
from separatrix.operators import ordered, small_samples
from separatrix.operators.classifiers import estimator
from separatrix.operators.neighbours import across_trials
from separatrix.operators.sampling import ReplicateBuckets
from separatrix.operators.validation import (
    RISK_MODELS,
    knn_models,
    split_risks,
    trial_risks,
)
from separatrix.plans.contacts.centroid import NearestCentroid
from separatrix.plans.observations.centroid import NearestMean
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import examples, frame, make_gaussian_classes

# Bayes risk of ``make_gaussian_classes``, keyed by the prior of class 0.
TRUE_RISK = {0.5: 0.144422, 0.8: 0.102989}

CLASS_PARAMS_SCHEMA = "g long, prior0 double, " + ", ".join(
    f"{name} array<double>" for name in ("mean0", "mean1", "cov0", "cov1")
)
IDENTITY = [1, 0, 0, 1]


@pytest.fixture(scope="module")
def population(spark):
    return examples(spark, *make_gaussian_classes(20_000)).materialized()


def test_pooled_and_distributed_curves_match(population, monkeypatch):
    design = sx.CurveDesign(sizes=(12, 300), replicates=60, n_repeats=2)
    models = {**RISK_MODELS, "knn": sx.KNN(3), "own": sx.FromArrays(NearestMean(4))}
    pooled = to_pandas(sx.risk_by_segment(population, models, design=design))
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 0)
    assert_rows_equal(sx.risk_by_segment(population, models, design=design), pooled)
    assert len(pooled) == 24 and pooled.n_failed[pooled.model == "own"].any()
    large_sample_risks = pooled[(pooled.n == 300) & (pooled.model != "knn")]
    assert np.allclose(large_sample_risks.mean_risk, TRUE_RISK[0.5], atol=0.02)


def test_samples_above_sort_limit_match_pooled_results(
    population, monkeypatch, many_partitions
):
    design = sx.CurveDesign(sizes=(40, 90), replicates=2, n_repeats=2)
    models = {"lda": sx.LDA()}
    pooled = to_pandas(sx.risk_by_segment(population, models, design=design))
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 0)
    monkeypatch.setattr(ordered, "MAX_SORTED_ROWS", 0)
    assert_rows_equal(sx.risk_by_segment(population, models, design=design), pooled)


def test_single_group_samples_are_fitted_across_tasks(
    spark, population, monkeypatch, tmp_path
):
    class PartitionRecorder(NearestMean):
        def fit(self, vectors, labels):
            (tmp_path / str(TaskContext.get().partitionId())).touch()
            return super().fit(vectors, labels)

    models = {"own": sx.FromArrays(PartitionRecorder()), "lda": sx.LDA()}
    expected = to_pandas(sx.learning_curve(population, models))
    assert len(list(tmp_path.iterdir())) >= 6
    monkeypatch.setattr(
        ReplicateBuckets,
        "for_groups",
        lambda groups, replicates: ReplicateBuckets(replicates, 7),
    )
    assert_rows_equal(sx.learning_curve(population, models), expected)


class FailingClassifier(NearestCentroid):
    """Classifier that raises when fitted without row 0 or when predicting row 1."""

    def _fit(self, dataset):
        if dataset.where("row_id = 0").isEmpty():
            raise ValueError("failed on purpose")
        model = super()._fit(dataset)
        check = SQLTransformer(
            statement="FROM __THIS__ SELECT * WHERE 1 / (row_id - 1) <> 0"
        )
        return PipelineModel([check, model])


def test_estimator_error_fails_only_the_affected_fold(spark, monkeypatch):
    monkeypatch.setattr(estimator, "_WAVE", 2)
    dataset = examples(spark, *make_gaussian_classes(200))
    folds = dataset.with_frame(
        dataset.frame.selectExpr("*", "row_id % 4 AS fold")
    ).materialized()
    risks = trial_risks(
        sx.Trials.from_folds(folds, 4), {"fussy": FailingClassifier(), "lda": sx.LDA()}
    )
    risks = to_pandas(risks).set_index(["model", "trial"]).sort_index()
    assert list(risks.index[risks.risk.isna()]) == [("fussy", 0), ("fussy", 1)]
    assert list(risks.n_test) == [50] * 8 and risks.risk.max() < 0.3


def test_from_arrays_caps_training_rows_and_supports_predict_proba(spark):
    class RowCountClassifier:
        def fit(self, vectors, labels):
            self.n_rows = len(labels)

        def predict(self, vectors):
            return np.full(len(vectors), self.n_rows)

        def predict_proba(self, vectors):
            return np.tile([0.25, 0.75], (len(vectors), 1))

    x, y = make_gaussian_classes(100)
    dataset = examples(
        spark, x, 2 * y, np.digitize(np.arange(100), [70, 90]), classes=(0, 1, 2)
    )
    predictions = (
        sx.FromArrays(RowCountClassifier(), max_rows=30)
        .fit(dataset.where("g < 2"))
        .predict(dataset)
    )
    assert sorted(
        predictions.groupBy("g", "prediction", "probability").count().collect()
    ) == [
        (0, 30, [0.25, 0, 0.75], 70),
        (1, 20, [0.25, 0, 0.75], 20),
        (2, None, None, 10),
    ]


def test_pooling_small_groups_does_not_change_risks(spark, monkeypatch):
    x, y = make_gaussian_classes(900)
    group_ids = np.minimum(np.sqrt(2 * np.arange(900)).round(), 30).astype(int)
    dataset = examples(spark, x, y, group_ids)
    models = {
        **RISK_MODELS,
        **knn_models([1, 5]),
        "any": sx.KNN(5),
        "priors": sx.Fisher(),
    }
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 100)
    partly_pooled = split_risks(dataset, models, replicates=23, test_size=0.25, seed=5)
    monkeypatch.setattr(small_samples, "MAX_POOLED_ROWS", 0)
    assert_rows_equal(
        partly_pooled,
        split_risks(dataset, models, replicates=23, test_size=0.25, seed=5),
    )


def test_shared_neighbour_search_matches_per_trial_search(spark, monkeypatch):
    x, y = make_gaussian_classes(600)
    splits = sx.Trials.holdout(
        examples(spark, x.round(1), y, np.arange(600) // 590), replicates=4
    )
    models = knn_models([1, 9])
    expected = to_pandas(sx.predict_held_out(splits, models))
    monkeypatch.setattr(across_trials, "_search_width", lambda k, *_: k + 3)
    assert_rows_equal(sx.predict_held_out(splits, models), expected)
    assert_rows_equal(
        sx.predict_held_out(sx.Trials(splits.examples, 4), models), expected
    )


def test_cross_validate_supports_mllib_estimators(population):
    models = {"logistic": LogisticRegression(maxIter=5), "lda": sx.LDA()}
    result = to_pandas(sx.cross_validate(population, models, ["risk", "auc"], folds=2))
    assert np.ptp(result.risk) < 0.003 and np.ptp(result.auc) < 0.001
    with pytest.raises(ValueError, match="unknown metrics"):
        sx.cross_validate(population, models, ["speed"])


def test_adaptive_studies_work_without_groups(spark):
    dataset = examples(spark, *make_gaussian_classes(400))
    estimate = sx.holdout_risk_until_stable(
        dataset, sx.LDA(), precision=1e-6, max_rounds=2
    ).first()
    assert (estimate.n_rows, estimate.n_rounds, len(estimate.risks)) == (400, 2, 40)
    assert not estimate.converged
    unreachable_target_df = frame(spark, "target double", [(0.0,)])
    search = sx.sample_size_search(
        dataset, sx.QDA(), unreachable_target_df, first_size=20
    ).first()
    assert (search.final_n, search.reached, len(search.risks)) == (160, False, 4)


def count_jobs(spark, build_df):
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setJobGroup(job_group, "counted")
    try:
        build_df().collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def test_job_count_does_not_scale_with_folds_or_segments(spark):
    x, y = make_gaussian_classes(3000)

    def count_cv_jobs(folds, segments):
        dataset = examples(spark, x, y, np.arange(3000) % segments)
        return count_jobs(spark, lambda: sx.cross_validate(dataset, folds=folds))

    assert (
        count_cv_jobs(folds=12, segments=30) <= count_cv_jobs(folds=2, segments=2) + 2
    )


def test_approximate_knn_is_independent_of_other_sizes_and_models(spark):
    dataset = examples(spark, *make_gaussian_classes(2100, width=6, shift=0.3))

    def compute_risks(max_size, **extra_models):
        design = sx.CurveDesign(sizes=(1900, max_size), replicates=1)
        curve = sx.learning_curve(
            dataset, {"rough": sx.KNN(5, slack=3)} | extra_models, design
        )
        return dict(curve.where("n = 1900").select("model", "mean_risk").collect())

    multi_model_risks = compute_risks(2001, exact=sx.KNN(5), deep=sx.KNN(21, slack=3))
    assert (
        compute_risks(2000)["rough"]
        == multi_model_risks["rough"]
        != multi_model_risks["exact"]
    )
