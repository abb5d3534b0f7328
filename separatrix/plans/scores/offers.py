"""Jobs that evaluate multiclass product choice models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators import metrics, roc
from separatrix.plans.scores.inputs import PRODUCTS, read_offers


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model, including zero-count cells."""
    return metrics.confusion_matrix(read_offers(spark, data_dir), PRODUCTS, ["model"])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and product."""
    return metrics.per_class_metrics(read_offers(spark, data_dir), PRODUCTS, ["model"])


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced accuracy and support-weighted precision, recall and F1 per model."""
    metric_names = [
        "precision_weighted",
        "recall_weighted",
        "f1_weighted",
        "balanced_accuracy",
    ]
    return metrics.evaluate(
        read_offers(spark, data_dir), metric_names, PRODUCTS, ["model"]
    )


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted one-vs-rest ROC AUC per model."""
    return roc.roc_auc_ovr(read_offers(spark, data_dir), PRODUCTS, ["model"])
