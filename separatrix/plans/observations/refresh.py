"""Incremental refresh of per-scenario models after each monthly load.

Earlier loads are not reread. Fisher's discriminant persists class moments between months, and k-NN
persists an index.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators.classifiers import KNN, Fisher
from separatrix.operators.classifiers.knn import Neighbourhood
from separatrix.operators.examples import Examples
from separatrix.operators.moments import class_moments
from separatrix.plans.observations.inputs import as_examples
from separatrix.session import materialize
from separatrix.sources.store import TableStore
from separatrix.sources.tables import read_table

_MODEL_SCHEMA = (
    "scenario_id bigint, month_start date, n0 bigint, n1 bigint, w1 double, w2 double,"
    " midpoint double"
)
_PREDICTION_SCHEMA = "obs_id bigint, scenario_id bigint, month_start date, label int, prediction int, score double"


def incremental_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending monthly loads and return every model version.

    The latest applied month is reprocessed because the previous run may have happened mid-month.
    """
    store = TableStore.open(spark, output_dir, "incremental_model_refresh")
    observations = read_table(spark, data_dir, "observations")
    for month in _months_to_apply(observations, _applied_months(store, "models")):
        apply_month(observations, month, store)
    return store.read_parts("models", _MODEL_SCHEMA)


def apply_month(observations: DataFrame, month: date, store: TableStore) -> None:
    """Write ``moments/<month>`` and ``models/<month>`` from the month's rows and previous state.

    The latest month can be reprocessed, for example to pick up late-arriving rows. Each run starts
    from the same previous state, so no row is double-counted.
    """
    applied_months = _applied_months(store, "models")
    if applied_months and month < applied_months[-1]:
        if month in applied_months:
            return
        raise ValueError(f"cannot add {month} after {applied_months[-1]}")
    moments = class_moments(_get_month_examples(observations, month))
    batch_moments = moments = replace(moments, frame=materialize(moments.frame))
    if previous_months := [m for m in applied_months if m < month]:
        previous_state = store.read_all(
            [f"moments/{previous_months[-1]}"], batch_moments.frame.schema
        )
        moments = batch_moments.merged_with(
            replace(batch_moments, frame=previous_state)
        )
    moments = replace(moments, frame=store.write(f"moments/{month}", moments.frame))
    models = Fisher(priors=None).parameters_from(moments)
    refreshed_models = models.join(batch_moments.frame, "scenario_id", "left_semi")
    model_version = refreshed_models.selectExpr(
        "scenario_id",
        f"DATE '{month}' AS month_start",
        "counts[0] AS n0",
        "counts[1] AS n1",
        "weights[0] AS w1",
        "weights[1] AS w2",
        "midpoint",
    )
    store.write(f"models/{month}", model_version)


def incremental_knn_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Classify each monthly load with k-NN over earlier loads, then add it to the index.

    No row is its own neighbour, so comparing ``prediction`` with ``label`` gives an out-of-sample
    monthly error. Predictions are null until a scenario has labelled rows. Writes ``index/<month>``
    and ``predictions/<month>``. A rerun with the same ``output_dir`` resumes from the latest month.
    """
    store = TableStore.open(spark, output_dir, "incremental_knn_refresh")
    observations = read_table(spark, data_dir, "observations")
    for month in _months_to_apply(observations, _applied_months(store, "predictions")):
        _classify_and_index(
            _get_month_examples(observations, month).materialized(),
            month,
            store,
            KNN(k),
        )
    return store.read_parts("predictions", _PREDICTION_SCHEMA)


def _classify_and_index(
    batch: Examples, month: date, store: TableStore, classifier: KNN
) -> None:
    """Classify a monthly batch and add it to the index.

    Predictions are written last because they mark the month as applied.
    """
    if previous_months := [
        m for m in _applied_months(store, "predictions") if m < month
    ]:
        model = Neighbourhood.load(store, f"index/{previous_months[-1]}")
    else:
        model = classifier.fit(batch.where("false"))
    if model.classifier != classifier:
        raise ValueError(f"{store.folder} holds the index of {model.classifier}")
    model.extended(batch).save(store, f"index/{month}")
    predictions = model.predict(batch).selectExpr(
        *("row_id AS obs_id", "scenario_id", f"DATE '{month}' AS month_start"),
        *("label", "prediction", "score"),
    )
    store.write(f"predictions/{month}", predictions)


def _get_month_examples(observations: DataFrame, month: date) -> Examples:
    start = f"DATE '{month}'"
    batch = observations.where(
        f"loaded_on >= {start} AND loaded_on < add_months({start}, 1)"
    )
    return as_examples(batch, "scenario_id")


def _months_to_apply(observations: DataFrame, applied_months: list[date]) -> list[date]:
    if applied_months:
        observations = observations.where(f"loaded_on >= DATE '{applied_months[-1]}'")
    months = observations.selectExpr("trunc(loaded_on, 'month')").distinct()
    return sorted(month for (month,) in months.collect())


def _applied_months(store: TableStore, table: str) -> list[date]:
    completed_parts = filter(store.has, store.parts(table))
    return [
        date.fromisoformat(part.removeprefix(f"{table}/")) for part in completed_parts
    ]
