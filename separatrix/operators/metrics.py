"""Confusion matrices and the classification metrics derived from them.

The input has the columns ``label`` and ``prediction``. A null prediction marks a failed fit, and
any group containing one has null metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from separatrix.functions.sql import aggregate, literal_array, project, quote_all
from separatrix.operators.examples import BINARY
from separatrix.operators.lookup import join_on
from separatrix.operators.roc import roc_auc, roc_auc_ovr
from separatrix.session import materialize

# Per-class metrics over ``t``, the struct of one class's counts. Division by zero yields 0.
_PRECISION = "coalesce(try_divide(t.n_correct, t.n_predicted), 0D)"
_RECALL = "coalesce(try_divide(t.n_correct, t.n_support), 0D)"
_F1 = "coalesce(try_divide(2 * t.n_correct, t.n_support + t.n_predicted), 0D)"


def _ratio_of_sums(numerator: str, denominator: str = "t.n_support") -> str:
    sums = (
        f"aggregate(tallies, 0D, (s, t) -> s + {term})"
        for term in (numerator, denominator)
    )
    return f"try_divide({', '.join(sums)})"


_FORMULAS = {
    "accuracy": _ratio_of_sums("t.n_correct"),
    "risk": _ratio_of_sums("t.n_support - t.n_correct"),
    "balanced_accuracy": _ratio_of_sums(_RECALL, "int(t.n_support > 0)"),
    "precision_weighted": _ratio_of_sums(f"t.n_support * {_PRECISION}"),
    "recall_weighted": _ratio_of_sums("t.n_correct"),
    "f1_weighted": _ratio_of_sums(f"t.n_support * {_F1}"),
}

_ALL_PREDICTED = "tn + fp + fn + tp = n_rows"

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")
METRICS = (*_FORMULAS, "auc")


def confusion_matrix(
    predictions: DataFrame, classes: Sequence[int] = BINARY, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows for every ``label`` and ``prediction`` pair in ``classes``, including zeros."""
    pair_counts = aggregate(
        predictions, [*by, "label", "prediction"], "count(*) AS n_rows"
    )
    entries = "collect_list(struct(struct(label, prediction), n_rows))"
    labels = literal_array(classes, "int")
    return (
        aggregate(pair_counts, by, f"map_from_entries({entries}) AS cells")
        .selectExpr("*", f"explode({labels}) AS label")
        .selectExpr("*", f"explode({labels}) AS prediction")
        .selectExpr(
            "* EXCEPT (cells)",
            "coalesce(cells[struct(label, prediction)], 0) AS n_rows",
        )
    )


def per_class_metrics(
    predictions: DataFrame, classes: Sequence[int] = BINARY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each of ``classes``, including absent ones."""
    count_columns = ("n_support", "n_predicted", "n_correct")
    zero_counts = (
        f"struct(class_label, {', '.join(f'0L AS {name}' for name in count_columns)})"
    )
    observed_counts = "get(filter(tallies, t -> t.class_label = class_label), 0)"
    return (
        _count_by_class(predictions, by)
        .selectExpr("*", f"explode({literal_array(classes, 'int')}) AS class_label")
        .selectExpr("*", f"coalesce({observed_counts}, {zero_counts}) AS t")
        .selectExpr(
            *quote_all(by),
            "t.*",
            f"{_PRECISION} AS class_precision",
            f"{_RECALL} AS class_recall",
            f"{_F1} AS class_f1",
        )
    )


def class_metrics(
    predictions: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and the requested metrics, except ``auc``, for any number of classes."""
    return _count_by_class(predictions, by).selectExpr(
        *quote_all(by), "n_rows", *_metric_expressions(metrics)
    )


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), pos_label: int = 1
) -> DataFrame:
    """Count ``n_rows``, ``tn``, ``fp``, ``fn`` and ``tp`` in one batch or streaming aggregation."""
    count_exprs = [
        f"count_if({cond}) AS {name}"
        for name, cond in _confusion_conditions(pos_label).items()
    ]
    return aggregate(predictions, by, *count_exprs)


def with_binary_metrics(counts: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Add the requested metrics to the result of ``confusion_counts``."""
    negative = "struct(tn + fp AS n_support, tn + fn AS n_predicted, tn AS n_correct)"
    positive = "struct(tp + fn AS n_support, tp + fp AS n_predicted, tp AS n_correct)"
    class_counts = (
        f"IF({_ALL_PREDICTED}, array({negative}, {positive}), NULL) AS tallies"
    )
    return counts.selectExpr("*", class_counts).selectExpr(
        "* EXCEPT (tallies)", *_metric_expressions(metrics)
    )


def evaluate(
    predictions: DataFrame,
    metrics: Sequence[str] = METRICS,
    classes: Sequence[int] = BINARY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows`` and any of ``METRICS`` for each group.

    With two classes, the result includes the confusion counts, ``auc`` is computed from ``score``,
    and the predictions are scanned once. With more classes, ``auc`` is the one-vs-rest AUC computed
    from ``probability``.
    """
    count_metrics = [name for name in metrics if name != "auc"]
    if len(classes) == 2:
        if "auc" in metrics:
            confusion_exprs = _confusion_conditions(classes[1]) | {
                "n_unscored": "score IS NULL"
            }
            counts = roc_auc(predictions, by, classes[1], also_count=confusion_exprs)
            counts = counts.selectExpr(
                "* EXCEPT (auc)", "IF(n_unscored = 0, auc, NULL) AS auc"
            )
        else:
            counts = confusion_counts(predictions, by, classes[1])
        confusion_exprs = (
            f"IF({_ALL_PREDICTED}, {name}, NULL) AS {name}" for name in CONFUSION_COUNTS
        )
        result = with_binary_metrics(counts, count_metrics)
        return result.selectExpr(*quote_all(by), "n_rows", *confusion_exprs, *metrics)
    if "auc" not in metrics:
        return class_metrics(predictions, metrics, by)
    materialized = materialize(
        project(predictions, *by, "label", "prediction", "probability")
    )
    auc_df = project(roc_auc_ovr(materialized, classes, by), *by, "auc")
    result = join_on(class_metrics(materialized, count_metrics, by), auc_df, by, "left")
    return project(result, *by, "n_rows", *metrics)


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return class_metrics(predictions, ["accuracy"], by)


def zero_one_risk(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the misclassification rate as ``risk``."""
    return class_metrics(predictions, ["risk"], by)


def precision_weighted(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the support-weighted mean precision. A class that is never predicted scores 0."""
    return class_metrics(predictions, ["precision_weighted"], by)


def recall_weighted(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the support-weighted mean recall, which always equals the accuracy."""
    return class_metrics(predictions, ["recall_weighted"], by)


def f1_weighted(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the support-weighted mean of the per-class F1 scores."""
    return class_metrics(predictions, ["f1_weighted"], by)


def balanced_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the macro-averaged recall over the classes present in ``label``."""
    return class_metrics(predictions, ["balanced_accuracy"], by)


def require_known_metrics(
    metrics: Sequence[str], supported: Sequence[str] = METRICS
) -> None:
    """Raise ``ValueError`` if any metric name is not in ``supported``."""
    unknown = [name for name in metrics if name not in supported]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {list(supported)}")


def _metric_expressions(metrics: Sequence[str]) -> list[str]:
    require_known_metrics(metrics, list(_FORMULAS))
    return [f"{_FORMULAS[name]} AS {name}" for name in metrics]


def _confusion_conditions(pos_label: int) -> dict[str, str]:
    return {
        "n_rows": "true",
        "tn": f"label <> {pos_label} AND prediction <> {pos_label}",
        "fp": f"label <> {pos_label} AND prediction = {pos_label}",
        "fn": f"label = {pos_label} AND prediction <> {pos_label}",
        "tp": f"label = {pos_label} AND prediction = {pos_label}",
    }


def _count_by_class(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each group's per-class support, predicted and correct counts into ``tallies``."""
    pair_counts = aggregate(predictions, [*by, "label", "prediction"], "count(*) AS n")
    pair_classes = "array_distinct(array(label, prediction))"
    exploded = pair_counts.selectExpr("*", f"explode({pair_classes}) AS class_label")
    per_class = aggregate(
        exploded,
        [*by, "class_label"],
        "sum(IF(label = class_label, n, 0)) AS n_support",
        "sum(IF(prediction = class_label, n, 0)) AS n_predicted",
        "sum(IF(label = prediction, n, 0)) AS n_correct",
    )
    class_counts = "sort_array(collect_list(struct(class_label, n_support, n_predicted, n_correct)))"
    return aggregate(
        per_class,
        by,
        "coalesce(sum(n_support), 0) AS n_rows",
        f"IF(every(class_label IS NOT NULL), {class_counts}, NULL) AS tallies",
    )
