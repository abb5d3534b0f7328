"""Jobs that estimate classifier risk on the full data of each scenario or cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import project
from separatrix.operators import adaptive, validation
from separatrix.operators.classifiers import LDA, QDA
from separatrix.operators.lookup import Lookup
from separatrix.operators.results import mark_best
from separatrix.plans.observations.benchmarks import bayes_risk_by_scenario
from separatrix.plans.observations.inputs import (
    read_examples_by_cohort,
    read_examples_by_scenario,
)


def model_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Compute confusion counts and all metrics for five classifiers on one split per scenario."""
    return validation.model_comparison(
        read_examples_by_scenario(spark, data_dir), seed=seed
    )


def cross_validate(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Compute cross-validation metrics for five classifiers in each scenario."""
    return validation.cross_validate(
        read_examples_by_scenario(spark, data_dir), folds=folds, seed=seed
    )


def holdout_risk(
    spark: SparkSession, data_dir: str, replicates: int = 20, seed: int = 42
) -> DataFrame:
    """Summarize the test error of four classifiers over repeated holdout splits per scenario."""
    risks = validation.holdout_risk(
        read_examples_by_scenario(spark, data_dir), replicates=replicates, seed=seed
    )
    summary_exprs = ["int(n_failed) AS n_failed", "mean_risk", "std_risk"]
    return risks.selectExpr("scenario_id", "model", "n_test", "risks", *summary_exprs)


def cv_risk(
    spark: SparkSession, data_dir: str, n_repeats: int = 2, seed: int = 123
) -> DataFrame:
    """Estimate the risk of four classifiers per scenario by repeated five-fold cross-validation."""
    return validation.cv_risk(
        read_examples_by_scenario(spark, data_dir), n_repeats=n_repeats, seed=seed
    )


def knn_k_sweep(
    spark: SparkSession, data_dir: str, replicates: int = 20, seed: int = 42
) -> DataFrame:
    """Find the best k for k-NN in each scenario by test error over repeated splits."""
    return validation.knn_k_sweep(
        read_examples_by_scenario(spark, data_dir), replicates=replicates, seed=seed
    )


def cv_risk_by_cohort(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Cross-validate four classifiers per cohort with at least ``folds`` rows and flag the best."""
    cohorts = read_examples_by_cohort(spark, data_dir).in_groups_with(min_rows=folds)
    risks = mark_best(validation.cv_risk(cohorts, folds=folds, seed=seed), cohorts.by)
    return risks.selectExpr(
        "cohort_id",
        "model",
        "n_rows",
        "risks AS fold_risks",
        "mean_risk AS cv_risk",
        "is_best",
    )


def holdout_risk_until_stable(
    spark: SparkSession, data_dir: str, precision: float = 0.005, seed: int = 42
) -> DataFrame:
    """Estimate LDA holdout risk per cohort, adding replicates as needed to reach ``precision``."""
    cohorts = read_examples_by_cohort(spark, data_dir).in_groups_with(min_class_rows=5)
    return adaptive.holdout_risk_until_stable(cohorts, LDA(), precision, seed=seed)


def sample_size_search(
    spark: SparkSession, data_dir: str, margin: float = 0.01, seed: int = 42
) -> DataFrame:
    """Find how many labelled rows QDA needs per scenario to get within ``margin`` of Bayes risk."""
    observations = read_examples_by_scenario(spark, data_dir)
    bayes_risks = project(
        bayes_risk_by_scenario(spark, data_dir), "scenario_id", "bayes_risk"
    )
    bayes_risks = Lookup(bayes_risks, observations.by)
    targets = bayes_risks.frame.selectExpr(
        "scenario_id", f"bayes_risk + {margin}D AS target"
    )
    sample_sizes = adaptive.sample_size_search(
        observations, QDA(min_class_rows=2), targets, seed=seed
    )
    result = bayes_risks.attach(sample_sizes)
    return project(result, "scenario_id", "bayes_risk", "final_n", "reached", "risks")
