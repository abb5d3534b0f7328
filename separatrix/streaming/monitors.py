"""Incrementally updated statistics and metrics that accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import aggregate, array, struct
from separatrix.operators.metrics import confusion_counts, with_binary_metrics
from separatrix.plans.observations.inputs import as_examples
from separatrix.plans.scores.inputs import DAY, PREDICTION_EXPR, HAS_PREDICTION
from separatrix.sources.store import TableStore
from separatrix.sources.tables import stream_table
from separatrix.streaming.runner import upsert_stream, deduplicate_stream

_CLASS_AGGREGATES = {
    "mean_x1": "avg(features[0])",
    "mean_x2": "avg(features[1])",
    "var_x1": "var_samp(features[0])",
    "var_x2": "var_samp(features[1])",
    "cov_x1_x2": "covar_samp(features[0], features[1])",
}


def stream_class_moments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each class's row count, prior, means and covariances into ``class_statistics``.

    The classes in a cohort share one state row, so a new observation updates both priors.
    """
    store = TableStore.open(spark, output_dir, "stream_class_moments")
    examples = as_examples(
        stream_table(spark, data_dir, "observations"), "cohort_id"
    ).labelled()

    def build_class_stats(label: int) -> str:
        aggs = {"n_rows": "count(*)"} | _CLASS_AGGREGATES
        class_aggs = {
            name: f"{expr} FILTER (WHERE label = {label})"
            for name, expr in aggs.items()
        }
        return struct(label=str(label), **class_aggs)

    classes_expr = f"{array(map(build_class_stats, examples.classes))} AS classes"
    cohorts = aggregate(
        examples.frame, examples.by, "count(*) AS n_cohort", classes_expr
    )
    observed_df = cohorts.selectExpr("*", "inline(classes)").where("n_rows > 0")
    keys = ["cohort_id", "label"]
    prior_expr = "n_rows / n_cohort AS prior"
    stats_df = observed_df.selectExpr(
        *keys, "n_rows", "n_cohort", prior_expr, *_CLASS_AGGREGATES
    )
    return upsert_stream(
        stats_df, store, "class_statistics", keys, every, "n_cohort"
    ).drop("n_cohort")


def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each model's daily confusion counts, accuracy and F1 into ``daily_metrics``."""
    store = TableStore.open(spark, output_dir, "stream_daily_metrics")
    scores = stream_table(spark, data_dir, "score_log").where(HAS_PREDICTION)
    predictions = scores.selectExpr(
        "score_id", "model", DAY, "label", f"{PREDICTION_EXPR} AS prediction"
    )
    deduped_df = deduplicate_stream(predictions, ["score_id"])
    keys = ["model", "event_date"]
    metrics_df = with_binary_metrics(
        confusion_counts(deduped_df, keys), ["accuracy", "f1_weighted"]
    )
    return upsert_stream(metrics_df, store, "daily_metrics", keys, every).drop("n_rows")
