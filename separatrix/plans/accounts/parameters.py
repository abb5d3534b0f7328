"""Compute class statistics and fitted model parameters as DataFrames."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import literal_array, with_columns
from separatrix.operators import statistics
from separatrix.operators.classifiers import LDA
from separatrix.operators.examples import Examples
from separatrix.operators.moments import class_moments
from separatrix.operators.tiles import tiled_moments
from separatrix.plans.accounts.inputs import read_accounts, read_profiles
from separatrix.sources.tables import read_table

EMBEDDING_WIDTH = 64


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean profile for each plan."""
    return statistics.class_means(class_moments(read_profiles(spark, data_dir)))


def class_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full sample covariance matrix of each plan's profiles."""
    return statistics.class_covariance(class_moments(read_profiles(spark, data_dir)))


def pooled_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled within-class covariance matrix of the embeddings."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    examples = Examples.from_vectors(
        embeddings_df, "embedding", EMBEDDING_WIDTH, "label", "vec_id"
    )
    return statistics.pooled_covariance(class_moments(examples.with_classes(None)))


def collinear_profile_terms(
    spark: SparkSession,
    data_dir: str,
    min_correlation: float = 0.99,
    tile_width: int = 128,
) -> DataFrame:
    """Find nearly collinear pairs among the profile features and their pairwise products.

    A quadratic model should keep only one term from each pair. With d features there are O(d^2)
    terms and O(d^4) covariance entries, so the matrix is computed in tiles.
    """
    profiles = read_profiles(spark, data_dir)
    linear_terms = [f"x{j}" for j in range(profiles.width)]
    terms = [
        *linear_terms,
        *map("*".join, combinations_with_replacement(linear_terms, 2)),
    ]
    products_lambda = (
        f"(a, j) -> transform(slice(features, j + 1, {profiles.width}), b -> a * b)"
    )
    expansion_exprs = {
        "features": f"concat(features, flatten(transform(features, {products_lambda})))"
    }
    expanded = Examples(
        with_columns(profiles.frame, expansion_exprs), len(terms), classes=None
    )
    pairs_df = statistics.correlated_features(
        tiled_moments(expanded, tile_width), min_correlation
    )
    term_names = literal_array(terms, "string")
    return pairs_df.selectExpr(
        f"{term_names}[i] AS term_a",
        f"{term_names}[j] AS term_b",
        "covariance",
        "correlation",
    )


def gaussian_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes and return its priors, means and smoothed variances."""
    return statistics.naive_bayes_parameters(
        class_moments(read_profiles(spark, data_dir))
    )


def lda_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear discriminant analysis and return its weights and intercepts."""
    accounts = read_accounts(spark, data_dir)
    weights_slice_expr = (
        f"slice(weights, slot * {accounts.width} + 1, {accounts.width})"
    )
    return (
        LDA()
        .parameters_from(class_moments(accounts))
        .selectExpr(
            "*",
            f"posexplode({literal_array(accounts.classes, 'int')}) AS (slot, label)",
        )
        .selectExpr("*", f"posexplode({weights_slice_expr}) AS (feature_index, weight)")
        .selectExpr("label", "feature_index", "weight", "intercept[slot] AS intercept")
    )
