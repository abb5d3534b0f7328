"""Class statistics as DataFrames: priors, means, covariances and scatter matrices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    aggregate,
    literal,
    literal_array,
    over,
    project,
    quote,
    quote_all,
)
from separatrix.operators.examples import BINARY, require_two_classes
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.moments import Moments
from separatrix.operators.tiles import TiledMoments
from separatrix.session import materialize

AnyMoments = Moments | TiledMoments

_POOLED_COVARIANCE = "try_divide(m2, n_rows - n_classes) AS covariance"


def class_priors(
    df: DataFrame,
    label: str,
    classes: Sequence[int] = BINARY,
    by: Sequence[str] = (),
    supplied: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_rows``, ``empirical_prior`` and ``equal_prior`` per class, including absent classes.

    ``supplied`` provides each group's ``prior0``, the prior of the first of two classes. It adds a
    ``supplied_prior`` column, which is null unless ``prior0`` is strictly between 0 and 1.
    """
    labels = literal_array(classes, "int")
    labelled_df = df.where(f"array_contains({labels}, {quote(label)})")
    counts_df = aggregate(labelled_df, [*by, label], "count(*) AS n_rows")
    groups_df = aggregate(
        counts_df,
        by,
        f"map_from_entries(collect_list(struct({quote(label)}, n_rows))) AS counts",
        "sum(n_rows) AS total",
    ).where("total > 0")
    columns = [
        "coalesce(counts[label], 0) AS n_rows",
        "coalesce(counts[label], 0) / total AS empirical_prior",
        f"1D / {len(classes)} AS equal_prior",
    ]
    if supplied is not None:
        require_two_classes(classes, "a supplied prior")
        valid_priors_df = supplied.where("prior0 > 0 AND prior0 < 1").selectExpr(
            *quote_all(by), "prior0"
        )
        groups_df = join_on(groups_df, valid_priors_df, by, "left")
        columns.append(
            f"IF(label = {classes[0]}, prior0, 1 - prior0) AS supplied_prior"
        )
    all_classes_df = groups_df.selectExpr("*", f"explode({labels}) AS label")
    return all_classes_df.selectExpr(*quote_all(by), "label", *columns)


def class_means(moments: Moments) -> DataFrame:
    """Return ``n_rows`` and the ``mean`` for each class and ``feature_index``."""
    return project(
        _explode_feature_means(moments),
        *moments.by,
        "label",
        "feature_index",
        "n_rows",
        "mean",
    )


def class_covariance(moments: AnyMoments) -> DataFrame:
    """Return the per-class sample ``covariance`` of features ``i`` and ``j`` (null for a single row)."""
    covariance = "try_divide(m2, n_rows - 1) AS covariance"
    return moments.cells().selectExpr(
        *quote_all(moments.by), "label", "i", "j", "n_rows", covariance
    )


def within_scatter(moments: AnyMoments, ridge: float = 1e-3) -> DataFrame:
    """Return the unweighted sum of the class covariances, with ``ridge`` added to the diagonal.

    ``scatter`` is null unless every class has at least two rows.
    """
    has_enough_rows = f"count_if(n_rows >= 2) = {len(moments.classes)}"
    scatter = (
        f"sum(try_divide(m2, n_rows - 1)) + IF(i = j, {literal(float(ridge))}, 0D)"
    )
    return _aggregate_matrix_entries(
        moments, f"IF({has_enough_rows}, {scatter}, NULL) AS scatter"
    )


def pooled_covariance(moments: AnyMoments) -> DataFrame:
    """Return the within-class ``covariance`` with divisor ``n_rows - n_classes`` (null if that is 0)."""
    if isinstance(moments, TiledMoments):
        return (
            moments.pooled()
            .cells()
            .selectExpr(*quote_all(moments.by), "i", "j", _POOLED_COVARIANCE)
        )
    return _aggregate_matrix_entries(
        moments, "try_divide(sum(m2), sum(n_rows - 1)) AS covariance"
    )


def correlated_features(
    moments: TiledMoments, min_correlation: float = 0.99
) -> DataFrame:
    """Find feature pairs ``i`` < ``j`` whose absolute within-class ``correlation`` meets the threshold.

    Such pairs make a covariance matrix nearly singular. Constant features are never reported.
    """
    pooled, by = moments.pooled(), moments.by
    pooled = replace(pooled, frame=materialize(pooled.frame))
    pairs_df = pooled.cells().where("i < j")
    for axis in "ij":
        scales_df = pooled.diagonal().selectExpr(
            *quote_all(by), axis, f"sqrt(m2) AS _scale_{axis}"
        )
        pairs_df = Lookup(scales_df, [*by, axis]).attach(pairs_df)
    correlation = "try_divide(m2, _scale_i * _scale_j) AS correlation"
    pairs_df = pairs_df.selectExpr(
        *quote_all(by), "i", "j", _POOLED_COVARIANCE, correlation
    )
    return pairs_df.where(f"abs(correlation) >= {literal(float(min_correlation))}")


def naive_bayes_parameters(moments: Moments, smoothing: float = 1e-9) -> DataFrame:
    """Return the ``GaussianNB`` ``prior``, ``mean`` and ``variance`` for each class and feature."""
    feature_keys = [*moments.by, "feature_index"]
    stats_df = _explode_feature_means(moments).selectExpr(
        "* EXCEPT (m2)",
        f"m2[feature_index * {moments.width + 1}] / n_rows AS within",
        f"n_rows / sum(n_rows) {over(feature_keys)} AS prior",
        f"mean - min(mean) {over(feature_keys)} AS shift",
    )
    between_variance = (
        f"pow(shift - sum(prior * shift) {over(feature_keys)}, 2) AS between_classes"
    )
    total_variance = (
        f"sum(prior * (within + between_classes)) {over(feature_keys)} AS overall"
    )
    variance = (
        f"within + {literal(smoothing)} * max(overall) {over(moments.by)} AS variance"
    )
    return (
        stats_df.selectExpr("*", between_variance)
        .selectExpr("*", total_variance)
        .selectExpr(
            *quote_all(moments.by), "label", "feature_index", "prior", "mean", variance
        )
    )


def _explode_feature_means(moments: Moments) -> DataFrame:
    return moments.frame.selectExpr(
        "* EXCEPT (mean)", "posexplode(mean) AS (feature_index, mean)"
    )


def _aggregate_matrix_entries(moments: AnyMoments, agg_expr: str) -> DataFrame:
    """Aggregate each entry across classes. Ungrouped input yields every entry even when empty."""
    cells_df = moments.cells()
    if not moments.by:
        grid_df = cells_df.sparkSession.range(moments.width**2, numPartitions=1)
        grid_df = grid_df.selectExpr(*_coordinates("id", moments.width))
        cells_df = cells_df.unionByName(grid_df, allowMissingColumns=True)
    return aggregate(cells_df, [*moments.by, "i", "j"], agg_expr)


def _coordinates(flat_index: str, width: int) -> list[str]:
    return [f"int({flat_index} DIV {width}) AS i", f"int({flat_index} % {width}) AS j"]
