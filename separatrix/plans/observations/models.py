"""A separate model for every cohort or scenario. A group that cannot be fitted gets nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators.classifiers import (
    LDA,
    QDA,
    Classifier,
    FromSummaries,
    GaussianNB,
    MinErrorFisher,
)
from separatrix.operators.classifiers.knn import neighbour_labels, vote
from separatrix.operators.examples import Examples
from separatrix.operators.selection import BestModels
from separatrix.operators.trials import cross_predict
from separatrix.operators.validation import NEIGHBOUR_COUNTS, knn_models
from separatrix.plans.observations.centroid import NearestMean
from separatrix.plans.observations.inputs import (
    read_examples_by_cohort,
    read_examples_by_scenario,
)
from separatrix.sources.store import TableStore


def gaussian_nb_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled observations with a per-cohort Gaussian naive Bayes model."""
    return _classify(
        read_examples_by_cohort(spark, data_dir), GaussianNB(min_class_rows=2)
    )


def lda_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled observations with a per-cohort LDA model."""
    return _classify(read_examples_by_cohort(spark, data_dir), LDA(min_class_rows=2))


def qda_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled observations with a per-cohort QDA model without shrinkage."""
    return _classify(read_examples_by_cohort(spark, data_dir), QDA(min_class_rows=2))


def qda_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabelled observations with per-scenario QDA, which also covers tiny cohorts."""
    return _classify(read_examples_by_scenario(spark, data_dir), QDA(min_class_rows=2))


def custom_classifier_full_training(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 123
) -> DataFrame:
    """Train a custom classifier on all labelled rows of each scenario, with no row limit.

    Labelled observations are scored out of fold, and unlabelled ones by a model fit on all folds.
    """
    classifier = FromSummaries(NearestMean(min_class_rows=5))
    return cross_predict(
        read_examples_by_scenario(spark, data_dir), classifier, folds, seed
    ).selectExpr(
        "row_id AS obs_id",
        "scenario_id",
        "label",
        "fold",
        "n_train",
        "score",
        "prediction",
    )


def knn_classify_by_cohort(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = NEIGHBOUR_COUNTS
) -> DataFrame:
    """Classify unlabelled observations with k-NN within their cohort, for each k in ``ks``."""
    observations = read_examples_by_cohort(spark, data_dir)
    labels = neighbour_labels(
        observations.labelled(), observations.unlabelled(), max(ks)
    )
    return vote(labels, knn_models(ks), observations.classes).selectExpr(
        "row_id AS obs_id",
        "int(model) AS k",
        "cohort_id",
        "score AS probability",
        "prediction",
    )


def fisher_min_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's Fisher direction and the threshold that minimizes training errors."""
    model = MinErrorFisher().fit(read_examples_by_cohort(spark, data_dir))
    return model.parameters().selectExpr(
        "cohort_id",
        "counts[0] + counts[1] AS n_rows",
        "weights[0] AS w1",
        "weights[1] AS w2",
        "threshold",
        "n_errors",
    )


def classify_with_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Run ``choose_cohort_models``, then ``classify_observations``, passing models via storage."""
    model_dir = TableStore.open(spark, output_dir, "cohort_models").folder
    choose_cohort_models(spark, data_dir, model_dir, seed=seed)
    return classify_observations(spark, data_dir, model_dir, model_dir)


def choose_cohort_models(
    spark: SparkSession, data_dir: str, model_dir: str, folds: int = 5, seed: int = 42
) -> None:
    """Select the best model for each cohort.

    Writes the risks and selections to ``choices`` and saves the refitted models as ``winners``.
    """
    best_models = BestModels.fit(
        read_examples_by_cohort(spark, data_dir), folds=folds, seed=seed
    )
    store = TableStore(spark, model_dir)
    store.write("choices", best_models.choices())
    best_models.save(store, "winners")


def classify_observations(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``classified``: predictions for unlabelled rows from each cohort's saved best model."""
    best_models = BestModels.load(TableStore(spark, model_dir), "winners")
    predictions = best_models.predict(
        read_examples_by_cohort(spark, data_dir).unlabelled()
    )
    predictions = predictions.selectExpr(
        "row_id AS obs_id", "cohort_id", "cv_risks", "model", "prediction"
    )
    return TableStore.open(spark, output_dir, "classified_observations").write(
        "classified", predictions
    )


def _classify(observations: Examples, classifier: Classifier) -> DataFrame:
    predictions = classifier.fit(observations).predict(observations.unlabelled())
    return predictions.selectExpr(
        "row_id AS obs_id", *observations.by, "score AS log_odds", "prediction"
    )
