"""Predict campaign conversion with Fisher's linear discriminant on the seven numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import literal_array, project
from separatrix.operators import statistics
from separatrix.operators.classifiers import Fisher, fisher
from separatrix.operators.metrics import CONFUSION_COUNTS
from separatrix.operators.moments import class_moments
from separatrix.operators.trials import Trials
from separatrix.operators.validation import backtest
from separatrix.plans.contacts.inputs import (
    NUMERIC_COLUMNS,
    numeric_examples,
    read_contacts,
)
from separatrix.sources.tables import read_table

_FEATURE_NAMES = literal_array(NUMERIC_COLUMNS, "string")
_PREDICTION_COLUMNS = ("score", "threshold", "prediction")


def within_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularised within-class scatter matrix used to find the Fisher direction."""
    moments = class_moments(numeric_examples(read_contacts(spark, data_dir)))
    return statistics.within_scatter(moments).selectExpr(
        f"{_FEATURE_NAMES}[i] AS feature_a",
        f"{_FEATURE_NAMES}[j] AS feature_b",
        "scatter",
    )


def fisher_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's class means and weight, and the midpoint of the projected means."""
    model = Fisher(priors=None).fit(numeric_examples(read_contacts(spark, data_dir)))
    feature_rows_expr = f"inline(arrays_zip({_FEATURE_NAMES}, mean0, mean1, weights)) AS (feature, mean0, mean1, weight)"
    return model.parameters().selectExpr(feature_rows_expr, "midpoint")


def fisher_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each contact onto its channel's Fisher direction, for ranking within the channel."""
    contacts = numeric_examples(read_contacts(spark, data_dir), by=["contact"])
    scored_df = Fisher(priors=None).fit(contacts).predict(contacts)
    return scored_df.selectExpr("row_id AS contact_id", "contact", "score")


def fisher_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per branch and report how class imbalance shifts its decision threshold."""
    contacts = numeric_examples(read_contacts(spark, data_dir), by=["branch_id"])
    return (
        Fisher()
        .fit(contacts)
        .parameters()
        .selectExpr(
            "branch_id", "counts[0] AS n0", "counts[1] AS n1", "midpoint", "threshold"
        )
    )


def fisher_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each contact using a threshold adjusted for class imbalance."""
    contacts = numeric_examples(read_contacts(spark, data_dir))
    scored_df = Fisher().fit(contacts).predict_each(contacts, _PREDICTION_COLUMNS)
    return scored_df.where("threshold IS NOT NULL").selectExpr(
        "row_id AS contact_id", *_PREDICTION_COLUMNS
    )


def fisher_policy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a threshold from each policy's priors and costs, and report the resulting errors."""
    contacts = numeric_examples(read_contacts(spark, data_dir)).labelled()
    model = Fisher().fit(contacts)
    policies_df = fisher.fisher_threshold(
        model, read_table(spark, data_dir, "decision_policies")
    )
    thresholds_df = project(policies_df, "policy_name", "threshold")
    return fisher.errors_at_thresholds(model.predict(contacts), thresholds_df)


def fisher_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier by month, retraining on all earlier contacts."""
    month_expr = "trunc(date(contacted_at), 'month') AS month_start"
    contacts_df = read_contacts(spark, data_dir).selectExpr("*", month_expr)
    contacts = numeric_examples(contacts_df, keep=["month_start"])
    metrics_df = backtest(contacts, Fisher(), "month_start", ["auc"])
    return project(
        metrics_df, "month_start", "n_train", "n_test", *CONFUSION_COUNTS, "auc"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Return out-of-fold predictions for labelled contacts, for error analysis without leakage."""
    trials = Trials.kfold(numeric_examples(read_contacts(spark, data_dir)), folds, seed)
    model = Fisher().fit_moments(trials.training_moments())
    scored_df = model.predict_each(trials.test(), _PREDICTION_COLUMNS)
    return scored_df.selectExpr(
        "row_id AS contact_id", "label", "trial AS fold", *_PREDICTION_COLUMNS
    )
