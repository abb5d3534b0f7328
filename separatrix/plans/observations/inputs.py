"""Readers for observations and their scenario definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators.examples import Examples
from separatrix.sources.tables import read_table


def as_examples(
    observations: DataFrame, group_column: str, *extra_columns: str
) -> Examples:
    """Build grouped examples from rows with finite ``x1`` and ``x2`` and a non-null group key."""
    filtered = observations.where(f"{group_column} IS NOT NULL")
    return Examples.from_columns(
        filtered, ["x1", "x2"], "label", "obs_id", [group_column], extra_columns
    )


def read_examples_by_scenario(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Examples:
    """Read observations grouped by scenario (a few large groups)."""
    return as_examples(
        read_table(spark, data_dir, "observations"), "scenario_id", *extra_columns
    )


def read_examples_by_cohort(spark: SparkSession, data_dir: str) -> Examples:
    """Read observations grouped by cohort (a high-cardinality, heavily skewed key)."""
    return as_examples(read_table(spark, data_dir, "observations"), "cohort_id")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prior and class distributions defined for each scenario."""
    return read_table(spark, data_dir, "scenarios")
