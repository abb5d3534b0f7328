"""Estimate how well the numeric features separate the classes, and the sample size required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators import bayes, curves
from separatrix.operators.lookup import join_on
from separatrix.operators.small_samples import CurveDesign
from separatrix.plans.contacts.inputs import numeric_examples, read_contacts

# Conversions are rare, so samples must be larger than usual to fit both classes.
DESIGN = CurveDesign(sizes=(100, 200, 500, 1000, 2000))


def bayes_risk_equal_cov(
    spark: SparkSession, data_dir: str, prior0: float = 0.8
) -> DataFrame:
    """Compute the Bayes risk of two equal-covariance Gaussian classes under three priors."""
    priors = {"empirical": None, "equal": 0.5, "supplied": prior0}
    return bayes.bayes_risk_equal_cov(
        numeric_examples(read_contacts(spark, data_dir)), priors
    )


def bayes_risk_empirical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical per-class error of the Bayes-optimal rule for Gaussian classes."""
    return bayes.bayes_risk_empirical(numeric_examples(read_contacts(spark, data_dir)))


def bayes_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both Bayes risk estimates for each channel."""
    contacts = numeric_examples(read_contacts(spark, data_dir), by=["contact"])
    return bayes.bayes_risk_by_segment(contacts)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hold-out error of four classifiers by sample size."""
    return curves.learning_curve(
        numeric_examples(read_contacts(spark, data_dir)), design=DESIGN
    )


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out and cross-validated learning curves for each branch with enough contacts."""
    contacts = numeric_examples(read_contacts(spark, data_dir), by=["branch_id"])
    return curves.risk_by_segment(contacts)


def holdout_vs_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hold-out and CV risk per channel, model and sample size to the channel's Bayes risk."""
    contacts = numeric_examples(read_contacts(spark, data_dir), by=["contact"])
    comparison_df = curves.holdout_vs_cv(
        curves.risk_by_segment(contacts, design=DESIGN), contacts.by
    )
    benchmarks_df = bayes.bayes_risk_by_segment(contacts).drop("n0", "n1")
    return join_on(comparison_df, benchmarks_df, contacts.by, "left")
