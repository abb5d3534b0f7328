"""ROC AUC, ROC curves and error-minimising thresholds.

The input has the columns ``label`` and ``score``; every label other than ``positive`` is negative.
Rows are first counted per distinct score, which removes ties as a source of skew. A *run* is a
partial aggregate over consecutive scores, and adjacent runs can be merged. Merging within each
range partition and then across partitions gives exact results without sorting a group in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    literal_array,
    over,
    quote,
    quote_all,
)
from separatrix.functions.vectors import count_below
from separatrix.operators.lookup import Lookup
from separatrix.operators.ordered import RANGE, partition_by_range, with_running_totals
from separatrix.session import materialize

_CLASS_TOTALS = ("sum(n_positive) AS n_positive", "sum(n_negative) AS n_negative")
_HAS_BOTH_CLASSES = "n_negative > 0 AND n_positive > 0"
_TIED_WINS = "n_positive * (n_negative / 2) AS wins"
_AUC_EXPR = "try_divide(wins, double(n_positive) * n_negative) AS auc"


def roc_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    positive: int = 1,
    also_count: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` for each group.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting as half. It is null for single-class groups. ``also_count`` maps output column names to
    SQL conditions whose matching rows are counted in the same pass.
    """
    extra_counts = dict(also_count or {})
    runs = partition_by_range(
        _score_counts(scored, by, positive, extra_counts), by, ["score"]
    )
    runs = _merge_auc_runs(
        runs.selectExpr("*", _TIED_WINS), [RANGE, *by], "score", [*extra_counts]
    )
    merged = _merge_auc_runs(runs, by, RANGE, [*extra_counts])
    return merged.selectExpr(
        *quote_all(by), "n_positive", "n_negative", _AUC_EXPR, *quote_all(extra_counts)
    )


def roc_auc_ovr(
    predictions: DataFrame, classes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the support-weighted one-vs-rest ROC AUC over the classes present in each group.

    ``probability`` lists the scores of ``classes``. Returns ``n_rows``, ``n_classes`` and ``auc``.
    """
    binary_label = f"int(label = {literal_array(classes, 'int')}[_class]) AS label"
    explode_scores = "posexplode(probability) AS (_class, score)"
    scores = predictions.selectExpr(*quote_all(by), "label", explode_scores)
    one_vs_rest = scores.selectExpr("* EXCEPT (label)", binary_label)
    return aggregate(
        roc_auc(one_vs_rest, [*by, "_class"]).where("n_positive > 0"),
        by,
        "sum(n_positive) AS n_rows",
        "int(count(*)) AS n_classes",
        "sum(n_positive * auc) / sum(n_positive) AS auc",
    )


def roc_curve(
    scored: DataFrame, by: Sequence[str] = (), positive: int = 1
) -> DataFrame:
    """Return one ROC point per distinct score, highest first, for ``score >= threshold``."""
    counts = materialize(
        _score_counts(scored, by, positive).selectExpr("*", "-score AS falling")
    )
    sums = {"point_no": "1L", "tp": "n_positive", "fp": "n_negative"}
    points = with_running_totals(counts, by, ["falling"], sums)
    totals = aggregate(
        counts, by, "sum(n_positive) AS positives", "sum(n_negative) AS negatives"
    )
    return (
        Lookup(totals, by)
        .attach(points)
        .selectExpr(
            *quote_all(by),
            "point_no",
            "score AS threshold",
            "tp",
            "fp",
            "try_divide(tp, positives) AS tpr",
            "try_divide(fp, negatives) AS fpr",
            "fp + positives - tp AS n_errors",
        )
    )


def min_error_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    positive: int = 1,
    bins: str | None = None,
) -> DataFrame:
    """Find the threshold that minimises the errors of ``score >= threshold``, the lowest on ties.

    With the rows ordered by score and then label, the candidates are the midpoints of adjacent rows
    whose labels differ. Returns ``n_rows``, ``threshold`` and ``n_errors``; the last two are null
    for single-class groups.

    If the scale of the scores is known, pass ``bins``, a SQL expression that is non-decreasing in
    the score and has at most a few thousand distinct values. The result is the same, but only the
    rows of the few bins that could contain the optimal threshold are sorted.
    """
    if bins is None:
        runs = _single_score_runs(scored, by, positive)
    else:
        runs = _pruned_runs(scored.selectExpr("*", f"{bins} AS _bin"), by, positive)
    merged = _merge_threshold_runs(
        _merge_threshold_runs(partition_by_range(runs, by, ["lowest"]), [RANGE, *by]),
        by,
    )
    return merged.selectExpr(
        *quote_all(by),
        "n_negative + n_positive AS n_rows",
        "best.cut AS threshold",
        "n_negative + best.cost AS n_errors",
    )


def approx_roc_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    positive: int = 1,
    tolerance: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` within ``tolerance`` in one aggregation that shuffles no raw rows."""
    sketches, n_quantiles = _class_quantiles(scored, by, positive, tolerance)
    n_below, n_at_or_below = (
        count_below("_negatives", "p", n_quantiles, op) for op in ("<", "<=")
    )
    doubled_wins = f"aggregate(_positives, 0D, (so_far, p) -> so_far + {n_below} + {n_at_or_below})"
    auc_expr = (
        f"IF({_HAS_BOTH_CLASSES}, {doubled_wins} / {2 * n_quantiles**2}D, NULL) AS auc"
    )
    return sketches.selectExpr(*quote_all(by), "n_positive", "n_negative", auc_expr)


def approx_min_error_threshold(
    scored: DataFrame,
    by: Sequence[str] = (),
    positive: int = 1,
    tolerance: float = 0.002,
) -> DataFrame:
    """Find a threshold whose exact ``n_errors`` is within ``tolerance * n_rows`` of the minimum.

    One aggregation selects the threshold, and a second counts its errors.
    """
    sketches, n_quantiles = _class_quantiles(scored, by, positive, tolerance)
    fn_expr, tn_expr = (
        count_below(column, "cut", n_quantiles)
        for column in ("_positives", "_negatives")
    )
    cost = f"double(n_positive) * {fn_expr} - double(n_negative) * {tn_expr}"
    candidates = "concat(_positives, _negatives, array(_highest))"
    best = f"array_min(transform({candidates}, cut -> struct({cost} AS cost, cut AS score))).score"
    thresholds = Lookup(sketches.selectExpr(*quote_all(by), f"{best} AS _cut"), by)
    return aggregate(
        thresholds.attach(scored),
        by,
        "count(*) AS n_rows",
        "max(_cut) AS threshold",
        f"sum(bigint((score >= _cut) <> (label = {positive}))) AS n_errors",
    )


def _class_counts(positive: int) -> list[str]:
    return [
        f"count_if(label = {positive}) AS n_positive",
        f"count_if(label <> {positive}) AS n_negative",
    ]


def _score_counts(
    scored: DataFrame,
    by: Sequence[str],
    positive: int,
    extra_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    extra_aggs = [
        f"count_if({condition}) AS {quote(name)}"
        for name, condition in (extra_counts or {}).items()
    ]
    return aggregate(scored, [*by, "score"], *_class_counts(positive), *extra_aggs)


def _class_quantiles(
    scored: DataFrame, by: Sequence[str], positive: int, tolerance: float
) -> tuple[DataFrame, int]:
    """Return each group's class counts and evenly spaced class quantiles, and the quantile count.

    Half the quantile spacing and the sketch error are each at most ``tolerance / 4``, so the CDF
    estimated from the quantiles is within ``tolerance / 2`` of the class's empirical CDF.
    """
    if not 0 < tolerance < 1:
        raise ValueError("tolerance must lie strictly between 0 and 1")
    n_quantiles = math.ceil(2 / tolerance)
    probabilities = literal_array(
        ((i + 0.5) / n_quantiles for i in range(n_quantiles)), "double"
    )
    sketches = (
        f"percentile_approx(score, {probabilities}, {3 * n_quantiles}) FILTER (WHERE label {condition}) AS {name}"
        for name, condition in [
            ("_positives", f"= {positive}"),
            ("_negatives", f"<> {positive}"),
        ]
    )
    aggs = *_class_counts(positive), "max(score) AS _highest", *sketches
    return aggregate(scored, by, *aggs), n_quantiles


def _merge_auc_runs(
    runs: DataFrame, keys: Sequence[str], order_by: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge runs per key, counting a run's positives as ranked above all earlier negatives."""
    lower_negatives = f"coalesce(sum(n_negative) {over(keys, order_by, PRECEDING_ROWS_FRAME)}, 0) AS lower_negatives"
    wins = "sum(wins + double(n_positive) * lower_negatives) AS wins"
    extra_aggs = [f"sum({name}) AS {name}" for name in quote_all(extra_cols)]
    return aggregate(
        runs.selectExpr("*", lower_negatives), keys, *_CLASS_TOTALS, wins, *extra_aggs
    )


def _single_score_runs(
    scored: DataFrame, by: Sequence[str], positive: int
) -> DataFrame:
    return _score_counts(scored, by, positive).selectExpr(
        "* EXCEPT (score)",
        "score AS lowest",
        "score AS highest",
        "n_negative = 0 AS starts_positive",
        "n_positive > 0 AS ends_positive",
        f"IF({_HAS_BOTH_CLASSES}, struct(0L AS cost, score AS cut), NULL) AS best",
    )


def _pruned_runs(binned: DataFrame, by: Sequence[str], positive: int) -> DataFrame:
    """Build one run per score where the optimal threshold may lie, and one run per bin elsewhere.

    A bin with both labels has a candidate whose cost is at most the cost at its left edge plus its
    positive count. No threshold in a bin costs less than the left edge minus its negative count.
    """
    is_positive = f"label = {positive}"
    bins = aggregate(
        binned,
        [*by, "_bin"],
        *_class_counts(positive),
        "min(score) AS lowest",
        "max(score) AS highest",
        f"NOT min(score) FILTER (WHERE NOT {is_positive}) <=> min(score) AS starts_positive",
        f"max(score) FILTER (WHERE {is_positive}) <=> max(score) AS ends_positive",
    ).selectExpr("*", _cumulative_cost_expr(by, "_bin"))
    upper_bound = f"min(IF({_HAS_BOTH_CLASSES}, cost + n_positive, NULL)) {over(by)}"
    candidate_bin = (
        f"IF({_HAS_BOTH_CLASSES} AND cost - n_negative <= {upper_bound}, _bin, NULL)"
    )
    in_search_range = f"(_bin BETWEEN min(_promising) {over(by)} AND max(_promising) {over(by)}) <=> true"
    bins = bins.selectExpr("* EXCEPT (cost)", f"{candidate_bin} AS _promising")
    bins = materialize(
        bins.selectExpr("* EXCEPT (_promising)", f"{in_search_range} AS _open")
    )
    search_ranges = aggregate(
        bins.where("_open"), by, "min(_bin) AS _first", "max(_bin) AS _last"
    )
    candidate_rows = (
        Lookup(search_ranges, by).attach(binned).where("_bin BETWEEN _first AND _last")
    )
    pruned_bins = bins.where("NOT _open").drop("_bin", "_open")
    runs = _single_score_runs(candidate_rows, by, positive)
    return runs.unionByName(pruned_bins, allowMissingColumns=True)


def _cumulative_cost_expr(keys: Sequence[str], order_by: str) -> str:
    """Build the running error delta: +1 per positive and -1 per negative below the threshold."""
    return f"coalesce(sum(n_positive - n_negative) {over(keys, order_by, PRECEDING_ROWS_FRAME)}, 0) AS cost"


def _merge_threshold_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs per key, keeping the best threshold within a run or on a boundary between runs.

    Its cost is relative to a threshold below all scores.
    """
    window = over(keys, "lowest")
    runs_with_cost = runs.selectExpr(
        "*",
        _cumulative_cost_expr(keys, "lowest"),
        f"lag(highest) {window} AS before",
        f"lag(ends_positive) {window} <> starts_positive AS label_changes",
    )
    # The midpoint of two adjacent doubles may round down, and would then fail to separate them.
    midpoint = "IF(before / 2 + lowest / 2 > before, before / 2 + lowest / 2, lowest)"
    boundary_candidate = f"IF(label_changes, struct(cost, {midpoint} AS cut), NULL)"
    interior_candidate = (
        "IF(best IS NULL, NULL, struct(cost + best.cost AS cost, best.cut AS cut))"
    )
    return aggregate(
        runs_with_cost,
        keys,
        *_CLASS_TOTALS,
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        "min_by(starts_positive, lowest) AS starts_positive",
        "max_by(ends_positive, lowest) AS ends_positive",
        f"min(least({boundary_candidate}, {interior_candidate})) AS best",
    )
