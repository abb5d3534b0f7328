"""Jobs that generate train/test splits, folds and random samples of the observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import project
from separatrix.operators import sampling
from separatrix.operators.curves import DEFAULT_DESIGN
from separatrix.plans.observations.inputs import read_examples_by_scenario
from separatrix.sources.tables import read_table


def stratified_split_by_cohort(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Create an exactly stratified 70/30 train/test split within each cohort."""
    observations = _read_labelled_observations(spark, data_dir)
    return sampling.stratified_split(
        observations, "label", "obs_id", seed=seed, by=["cohort_id"]
    )


def repeated_stratified_kfold(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    n_repeats: int = 3,
    seed: int = 123,
) -> DataFrame:
    """Assign each cohort's rows to stratified folds, independently for each repeat."""
    fold_assignments = sampling.repeated_stratified_kfold(
        _read_labelled_observations(spark, data_dir),
        "label",
        "obs_id",
        folds,
        n_repeats,
        seed,
        ["cohort_id"],
    )
    return project(
        fold_assignments, "obs_id", "repeat_no", "cohort_id", "label", "fold"
    )


def replicate_samples(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = DEFAULT_DESIGN.sizes,
    replicates: int = DEFAULT_DESIGN.replicates,
    seed: int = DEFAULT_DESIGN.seed,
) -> DataFrame:
    """Draw the random samples used to compute each scenario's learning curves."""
    labelled = read_examples_by_scenario(spark, data_dir).labelled()
    samples = sampling.replicate_samples(
        labelled.frame, "row_id", sizes, replicates, seed, labelled.by
    )
    keys = ["scenario_id", "n", "replicate", "draw_no"]
    return samples.selectExpr(*keys, "row_id AS obs_id", "label")


def _read_labelled_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    observations = read_table(spark, data_dir, "observations").where("label IN (0, 1)")
    return project(observations, "obs_id", "cohort_id", "label")
