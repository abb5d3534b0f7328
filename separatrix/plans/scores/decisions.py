"""Classification metrics for each model at its supplier's decision threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import aggregate, project
from separatrix.operators import metrics, results
from separatrix.operators.lookup import Lookup
from separatrix.operators.validation import FOLD_METRICS, average_metrics
from separatrix.plans.contacts.inputs import read_contacts
from separatrix.plans.scores.inputs import (
    DAY,
    PREDICTION_EXPR,
    HAS_PREDICTION,
    WEEK,
    get_predicted_events,
    deduplicate_events,
    read_score_log,
    read_offers,
)
from separatrix.plans.studies import publish_report
from separatrix.sources.store import TableStore


def accuracy_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, error rate and balanced accuracy per model."""
    events = get_predicted_events(read_score_log(spark, data_dir))
    metric_names = ["accuracy", "risk", "balanced_accuracy"]
    return metrics.evaluate(events, metric_names, by=["model"]).drop("n_rows")


def weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly accuracy per model."""
    return metrics.accuracy(
        _read_weekly_events(spark, data_dir), ["model", "week_start"]
    )


def weekly_balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly mean per-class recall, which is unaffected by label shift."""
    return metrics.balanced_accuracy(
        _read_weekly_events(spark, data_dir), ["model", "week_start"]
    )


def weekly_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly support-weighted precision per model."""
    return metrics.precision_weighted(
        _read_weekly_events(spark, data_dir), ["model", "week_start"]
    )


def weekly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly support-weighted recall per model."""
    return metrics.recall_weighted(
        _read_weekly_events(spark, data_dir), ["model", "week_start"]
    )


def weekly_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly support-weighted F1 per model."""
    return metrics.f1_weighted(
        _read_weekly_events(spark, data_dir), ["model", "week_start"]
    )


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error rate per model."""
    events = get_predicted_events(read_score_log(spark, data_dir), DAY)
    return metrics.zero_one_risk(events, ["model", "event_date"])


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each model's daily error rate.

    A day with no labelled predictions counts as failed.
    """
    error_expr = f"IF({HAS_PREDICTION}, int({PREDICTION_EXPR} <> label), NULL) AS wrong"
    events = deduplicate_events(read_score_log(spark, data_dir), DAY, error_expr)
    daily_risks = aggregate(events, ["model", "event_date"], "avg(wrong) AS risk")
    return results.risk_summary(daily_risks, ["model"])


def metrics_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and branch. Scores with no known branch are grouped under null."""
    branches = project(read_contacts(spark, data_dir), "contact_id", "branch_id")
    events = get_predicted_events(
        read_score_log(spark, data_dir), "score", "contact_id"
    )
    enriched_events = Lookup(branches, ["contact_id"]).attach(events, "left")
    group_columns = ["model", "branch_id"]
    metric_names = ["accuracy", "balanced_accuracy", "auc"]
    return project(
        metrics.evaluate(enriched_events, metric_names, by=group_columns),
        *group_columns,
        "n_rows",
        *metric_names,
    )


def weekly_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's weekly metrics and add a formatted report line."""
    events = get_predicted_events(read_score_log(spark, data_dir), "score", WEEK)
    weekly_metrics = metrics.evaluate(events, FOLD_METRICS, by=["model", "week_start"])
    means = average_metrics(weekly_metrics, FOLD_METRICS, ["model"], "week_start")
    return results.format_report(means.withColumnRenamed("n_runs", "n_weeks"))


def metric_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``weekly_means_report`` to the ``weekly_means`` table and as text to ``report``."""
    store = TableStore.open(spark, output_dir, "metric_report_lines")
    means = store.write("weekly_means", weekly_means_report(spark, data_dir))
    publish_report(means, store)
    return project(means, "model", "n_weeks", "report")


def supplier_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the error rates of all external models into one table, tagged by task."""
    predictions_by_task = {
        "take_up": get_predicted_events(read_score_log(spark, data_dir)),
        "product_choice": read_offers(spark, data_dir),
    }
    risks = {
        task: metrics.zero_one_risk(df, ["model"])
        for task, df in predictions_by_task.items()
    }
    return results.union_tagged(risks, "task")


def supplier_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort models by ascending error rate within each week."""
    risks = metrics.zero_one_risk(
        _read_weekly_events(spark, data_dir), ["week_start", "model"]
    )
    return results.sort_results(risks, ["week_start", "risk", "model"])


def _read_weekly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_predicted_events(read_score_log(spark, data_dir), WEEK)
