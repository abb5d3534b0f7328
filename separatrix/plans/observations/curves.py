"""Jobs that compute and write learning curves per scenario or cohort."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import project
from separatrix.operators import curves
from separatrix.operators.bayes import excess_risk
from separatrix.operators.classifiers import FromArrays
from separatrix.operators.curves import DEFAULT_DESIGN, METHODS
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import join_on
from separatrix.operators.results import sort_results
from separatrix.operators.small_samples import CurveDesign
from separatrix.operators.trials import Models
from separatrix.operators.validation import RISK_MODELS
from separatrix.plans.observations.benchmarks import bayes_risk_by_scenario
from separatrix.plans.observations.centroid import NearestMean
from separatrix.plans.observations.inputs import (
    read_examples_by_cohort,
    read_examples_by_scenario,
    read_scenarios,
)
from separatrix.session import materialize, run_concurrently
from separatrix.sources.store import TableStore

_SCENARIO_KEYS = ["scenario_id"]


def risk_curve_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write ``risk_curves``: error rate and excess risk of four classifiers by sample size."""
    store = TableStore.open(spark, output_dir, "risk_curve_study")
    curve, bayes_risks = _measure(
        spark, data_dir, partial(curves.learning_curve, design=design)
    )
    excess_risks = excess_risk(curve, bayes_risks, _SCENARIO_KEYS)
    return store.write(
        "risk_curves", sort_results(excess_risks, ["scenario_id", "model", "n"])
    )


def knn_risk_curve_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write ``knn_risk_curves``: k-NN error rate and excess risk by k and sample size."""
    store = TableStore.open(spark, output_dir, "knn_risk_curve_study")
    curve, bayes_risks = _measure(
        spark, data_dir, partial(curves.knn_learning_curve, design=design)
    )
    excess_risks = excess_risk(curve, bayes_risks, _SCENARIO_KEYS)
    return store.write(
        "knn_risk_curves", sort_results(excess_risks, ["scenario_id", "k", "n"])
    )


def holdout_vs_cv_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compare holdout, cross-validated and Bayes risk, alongside each scenario's settings.

    Writes ``holdout_risks``, ``cv_risks`` and ``bayes_risks``. ``design`` sets the sample sizes,
    folds, repeats and replicates.
    """
    store = TableStore.open(spark, output_dir, "holdout_vs_cv_study")
    settings = read_scenarios(spark, data_dir).selectExpr(
        "scenario_id", "difficulty", "prior0", "cov0 = cov1 AS equal_cov"
    )
    risks, bayes_risks = _measure(
        spark, data_dir, partial(curves.risk_by_segment, design=design)
    )
    risks = join_on(risks, settings, _SCENARIO_KEYS)
    sort_columns = ["equal_cov", "difficulty", "model", "n", "scenario_id"]
    for method in METHODS:
        store.write(
            f"{method}_risks",
            sort_results(risks.where(f"method = '{method}'"), sort_columns),
        )
    bayes_risks = store.write("bayes_risks", bayes_risks)
    comparison = join_on(
        curves.holdout_vs_cv(risks, settings.columns),
        bayes_risks,
        _SCENARIO_KEYS,
        "left",
    )
    keys = ["scenario_id", "model", "n", "difficulty", "prior0", "equal_cov"]
    return project(
        comparison,
        *keys,
        "holdout_mean",
        "holdout_std",
        "cv_mean",
        "cv_std",
        "bayes_risk",
    )


def risk_curves_by_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write ``cohort_curves``: holdout and cross-validated learning curves for each cohort."""
    store = TableStore.open(spark, output_dir, "risk_curves_by_cohort")
    # Materialize first because a sort evaluates its input twice, once to sample it.
    cohort_curves = materialize(
        curves.risk_by_segment(read_examples_by_cohort(spark, data_dir), design=design)
    )
    return store.write(
        "cohort_curves",
        sort_results(cohort_curves, ["cohort_id", "method", "model", "n"]),
    )


def custom_classifier_risk_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write ``cv_risk_curves`` for a custom classifier and three built-in classifiers."""
    models = {name: RISK_MODELS[name] for name in ("naive_bayes", "lda", "qda")}
    models["nearest_centroid"] = FromArrays(NearestMean(min_class_rows=5))
    store = TableStore.open(spark, output_dir, "custom_classifier_risk_curve")
    return publish_cv_curves(
        read_examples_by_scenario(spark, data_dir), models, store, design
    )


def publish_cv_curves(
    examples: Examples,
    models: Models,
    store: TableStore,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write ``cv_risk_curves``: cross-validated error rate of the given models by sample size.

    If a model fails or raises on a fold, that fold is skipped for the model and the skip is counted.
    """
    curve = materialize(
        curves.cv_learning_curve(examples, models, design).drop("n_failed")
    )
    return store.write(
        "cv_risk_curves", sort_results(curve, [*examples.by, "model", "n"])
    )


def _measure(
    spark: SparkSession, data_dir: str, study: Callable[[Examples], DataFrame]
) -> list[DataFrame]:
    """Run ``study`` on the defined scenarios and return its result and their Bayes risks.

    Both DataFrames are materialized.
    """
    observations = read_examples_by_scenario(spark, data_dir)
    matched = observations.frame.join(
        read_scenarios(spark, data_dir), _SCENARIO_KEYS, "left_semi"
    )
    return run_concurrently(
        spark,
        lambda: materialize(study(observations.with_frame(matched))),
        lambda: materialize(bayes_risk_by_scenario(spark, data_dir)),
    )
