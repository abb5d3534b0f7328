"""Readers for account behaviour profiles."""

from __future__ import annotations

from pyspark.sql import SparkSession

from separatrix.operators.classifiers import LDA, QDA, GaussianNB
from separatrix.operators.examples import Examples, observed_classes
from separatrix.sources.tables import read_table

PROFILE_WIDTH = 24

# QDA requires shrinkage because the profiles have constant and collinear features.
GAUSSIAN_MODELS = {"naive_bayes": GaussianNB(), "lda": LDA(), "qda": QDA(shrinkage=0.1)}


def read_profiles(spark: SparkSession, data_dir: str) -> Examples:
    """Read accounts with a complete profile, labelled by plan without restricting the classes."""
    vectors_df = read_table(spark, data_dir, "account_vectors")
    accounts = Examples.from_vectors(
        vectors_df, "features", PROFILE_WIDTH, "label", "account_id"
    )
    return accounts.with_classes(None)


def read_accounts(
    spark: SparkSession, data_dir: str, min_class_rows: int = 1
) -> Examples:
    """Read profiles for classification. Classes are plans with at least ``min_class_rows`` rows."""
    accounts = read_profiles(spark, data_dir)
    return accounts.with_classes(
        observed_classes(accounts.frame, min_rows=min_class_rows)
    )
