"""Ranking metrics for each model's scores, independent of its decision threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators import roc
from separatrix.plans.scores.inputs import WEEK, get_scored_events, read_score_log
from separatrix.session import materialize


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per model."""
    return roc.roc_auc(get_scored_events(read_score_log(spark, data_dir)), ["model"])


def threshold_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve and errors per threshold, for choosing an operating point."""
    return roc.roc_curve(get_scored_events(read_score_log(spark, data_dir)), ["model"])


def min_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that minimizes misclassifications for each model."""
    return roc.min_error_threshold(
        get_scored_events(read_score_log(spark, data_dir)), ["model"]
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Approximate weekly ROC AUC per model to within ``tolerance``, without sorting the log."""
    events = get_scored_events(read_score_log(spark, data_dir), WEEK)
    return roc.approx_roc_auc(events, ["model", "week_start"], tolerance=tolerance)


def approx_min_error_threshold(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Find a threshold per model with an error rate within ``tolerance`` of the minimum."""
    events = materialize(get_scored_events(read_score_log(spark, data_dir)))
    return roc.approx_min_error_threshold(events, ["model"], tolerance=tolerance)
