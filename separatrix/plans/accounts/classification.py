"""Predict the plan of unlabelled accounts using models trained on labelled accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators.classifiers import KNN, base, fit_rules
from separatrix.operators.classifiers.knn import neighbour_labels, vote
from separatrix.operators.neighbours import nearest_neighbours
from separatrix.plans.accounts.inputs import (
    GAUSSIAN_MODELS,
    read_accounts,
    read_profiles,
)

_ACCOUNT_ID = "row_id AS account_id"


def gaussian_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely plan and its probability with Gaussian naive Bayes."""
    return _classify(spark, data_dir, "naive_bayes")


def lda_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely plan and its probability with linear discriminant analysis."""
    return _classify(spark, data_dir, "lda")


def qda_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely plan and its probability with shrinkage-regularised QDA."""
    return _classify(spark, data_dir, "qda")


def class_probabilities(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the probability of each plan under the three Gaussian models and KNN."""
    accounts = read_accounts(spark, data_dir)
    labelled = accounts.labelled()
    unlabelled = accounts.unlabelled()
    gaussian_df = fit_rules(GAUSSIAN_MODELS, labelled).predict_each(
        unlabelled, ["probability"]
    )
    labels_df = neighbour_labels(labelled, unlabelled, k)
    knn_df = vote(labels_df, {"knn": KNN(k)}, accounts.classes, ["probability"])
    probabilities_df = base.class_probabilities(
        gaussian_df.unionByName(knn_df), accounts.classes
    )
    return probabilities_df.selectExpr(
        _ACCOUNT_ID, "model", "class_label", "probability"
    )


def knn_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """List each unlabelled account's nearest labelled neighbours to explain its prediction."""
    accounts = read_profiles(spark, data_dir)
    neighbours_df = nearest_neighbours(accounts.labelled(), accounts.unlabelled(), k)
    return neighbours_df.selectExpr(
        _ACCOUNT_ID, "posexplode(neighbours) AS (place, neighbour)"
    ).selectExpr(
        "account_id",
        "place + 1 AS neighbour_rank",
        "neighbour.row_id AS neighbour_id",
        "neighbour.label AS neighbour_label",
        "sqrt(neighbour.distance2) AS distance",
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict the most common plan among each account's exact nearest neighbours."""
    accounts = read_profiles(spark, data_dir)
    labels_df = neighbour_labels(accounts.labelled(), accounts.unlabelled(), k)
    predictions_df = vote(
        labels_df, {"knn": KNN(k)}, accounts.classes, ["prediction", "votes", "share"]
    )
    return predictions_df.selectExpr(
        _ACCOUNT_ID, "prediction", "votes", "share AS probability"
    )


def approx_knn_classify(
    spark: SparkSession, data_dir: str, k: int = 5, slack: float = 1.0
) -> DataFrame:
    """Approximate ``knn_classify`` by pruning regions with at best slightly closer neighbours."""
    accounts = read_profiles(spark, data_dir)
    neighbours_df = nearest_neighbours(
        accounts.labelled(), accounts.unlabelled(), k, slack=slack
    )
    labels_df = neighbours_df.selectExpr(
        _ACCOUNT_ID, "neighbours.row_id AS neighbour_ids", "neighbours.label AS labels"
    )
    return vote(labels_df, {"knn": KNN(k)}, accounts.classes, ["prediction"]).drop(
        "model"
    )


def _classify(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    accounts = read_accounts(spark, data_dir)
    predictions_df = GAUSSIAN_MODELS[model].fit(accounts).predict(accounts.unlabelled())
    return predictions_df.selectExpr(
        _ACCOUNT_ID, "prediction", "array_max(probability) AS probability"
    )
