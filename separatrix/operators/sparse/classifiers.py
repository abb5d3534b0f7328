"""Naive Bayes and Fisher's discriminant for mixed numeric and sparse indicator features.

In both models, a row's discriminant is its baseline score with all indicators set to 0, plus one
*gain* per active indicator. A model therefore consists of a dense rule for the numeric features and
a lookup table of gains, which is broadcast if small enough and joined otherwise. It is equivalent
to fitting the same classifier on dense vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from separatrix.functions.arrow import (
    to_contiguous_array,
    build_output_schema,
    to_lists,
    to_structs,
    to_tensor,
    to_vector,
)
from separatrix.functions.matrices import MEAN_ROUNDING_TOLERANCE, ClassStatistics
from separatrix.functions.sql import (
    INFINITY,
    aggregate,
    array,
    literal,
    quote_all,
    struct,
    total,
    with_columns,
)
from separatrix.functions.vectors import collect_in_order
from separatrix.operators.blocks import apply_by_key
from separatrix.operators.classifiers import (
    Classifier,
    Fisher,
    GaussianNB,
    Model,
    Rules,
)
from separatrix.operators.classifiers.base import OUTPUTS, Folds
from separatrix.operators.classifiers.rules import rule_schema
from separatrix.operators.encoding import SparseLayout
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.moments import Moments
from separatrix.operators.sparse.equations import solve_linear_systems
from separatrix.operators.sparse.moments import SparseMoments, sparse_moments
from separatrix.sources.store import TableStore


@dataclass(frozen=True)
class WithIndicators(Classifier):
    """Classifier wrapper that uses the sparse ``indicators`` column in addition to ``features``."""

    classifier: GaussianNB | Fisher
    layout: SparseLayout

    def __post_init__(self) -> None:
        if not isinstance(self.classifier, (GaussianNB, Fisher)):
            raise TypeError(
                "only GaussianNB and Fisher can be fitted on sparse indicators"
            )

    def fit(self, train: Examples) -> SparseRules:
        return self.fit_moments(sparse_moments(train, self.layout))

    def fit_folds(self, examples: Examples, folds: Folds) -> SparseRules:
        """Fit one model per fold by aggregating each fold once and merging the other folds."""
        return self.fit_moments(
            sparse_moments(examples, self.layout).regrouped(folds.for_the_others)
        )

    def fit_moments(self, moments: SparseMoments) -> SparseRules:
        """Fit from precomputed moments, which can be shared across classifiers."""
        self.classifier.check_classes(moments.numbers.classes)
        fit = _fit_fisher if isinstance(self.classifier, Fisher) else _fit_naive_bayes
        return fit(self.classifier, moments)


@dataclass(frozen=True)
class SparseRules(Model):
    """Fitted decision rules for sparse rows.

    Attributes:
        numbers: The baseline rule for a row with no active indicators.
        levels: The parameters and per-discriminant ``gain`` of each ``position`` seen in training.
            Unseen positions contribute equally to all classes, so they do not affect predictions.
    """

    numbers: Rules
    levels: Lookup

    def predict(
        self, examples: Examples, outputs: Sequence[str] = OUTPUTS
    ) -> DataFrame:
        columns = self.numbers.discriminant_columns()
        scored_df = self.numbers.discriminants(
            examples.with_frame(self._with_gain(examples.frame))
        )
        score_exprs = {
            name: f"{name} + _gain[{idx}]" for idx, name in enumerate(columns)
        }
        if len(columns) == 1:
            score_exprs = {columns[0]: _add_arrays_expr(columns[0], "_gain")}
        output_exprs = self.numbers.classifiers["model"].outputs_sql(
            columns, self.numbers.classes
        )
        output_cols = (f"{output_exprs[name]} AS {name}" for name in outputs)
        return with_columns(scored_df, score_exprs).selectExpr(
            *quote_all(examples.carried), *output_cols
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the numeric-feature rule and the levels table to the store."""
        store.write(f"{name}_levels", self.levels.frame)
        self.numbers.save(store, name)

    @classmethod
    def load(cls, store: TableStore, name: str) -> SparseRules:
        """Load a model written by ``save``."""
        numeric_rules = Rules.load(store, name)
        levels_df = store.read(f"{name}_levels")
        return cls(
            numeric_rules, Lookup(levels_df, [*numeric_rules.table.keys, "position"])
        )

    def _with_gain(self, df: DataFrame) -> DataFrame:
        """Add ``_gain``: each row's indicator gains, summed in order so that identical rows tie."""
        by = self.numbers.table.keys
        n_classes = len(self.numbers.classes)

        def add_gain(block: pa.Table, levels: pa.Table) -> pa.Table:
            indicators = to_contiguous_array(block["indicators"])
            sums = np.zeros((len(block), n_classes))
            level_idx = pc.index_in(
                indicators.flatten(), to_contiguous_array(levels["position"])
            )
            row_idx = to_vector(
                pc.list_parent_indices(indicators).filter(level_idx.is_valid())
            )
            np.add.at(
                sums,
                row_idx,
                to_tensor(levels["gain"].take(level_idx.drop_null()), n_classes),
            )
            return block.append_column("_gain", to_lists(sums))

        if self.levels.is_small:
            schema = build_output_schema(
                df, df.columns, {"_gain": ArrayType(DoubleType())}
            )
            return apply_by_key(df, self.levels, add_gain, schema, keys=by)
        keys = [*by, "row_id"]
        zeros = f"array_repeat(0D, {n_classes})"
        active_df = df.selectExpr(*quote_all(keys), "explode(indicators) AS position")
        merge_expr = f"(so_far, gain) -> {_add_arrays_expr('so_far', 'gain')}"
        gain_expr = f"aggregate({collect_in_order('gain', 'position')}, {zeros}, {merge_expr}) AS _gain"
        gains_df = aggregate(
            self.levels.attach(active_df, columns=["gain"]), keys, gain_expr
        )
        return with_columns(
            join_on(df, gains_df, keys, "left"), {"_gain": f"nvl(_gain, {zeros})"}
        )


def _add_arrays_expr(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a + b)"


def _fit_naive_bayes(classifier: GaussianNB, moments: SparseMoments) -> SparseRules:
    numeric, layout = moments.numbers, moments.layout
    by = numeric.by
    width = numeric.width
    class_indices = range(len(numeric.classes))

    def compute_unsmoothed_params(statistics: ClassStatistics) -> dict[str, pa.Array]:
        fields = {
            "prior": statistics.prior,
            "mean": statistics.mean,
            "within": statistics.variance,
        }
        fields["largest"] = statistics.overall_variance.max(axis=1)
        return {
            "plain": to_structs(
                fields, statistics.every_class_has(classifier.min_class_rows)
            )
        }

    params_schema = rule_schema(["prior", "mean", "within"], ["largest"])
    groups = Lookup(
        numeric.solve(compute_unsmoothed_params, {"plain": params_schema}), by
    )
    means = array(
        f"sum(IF(label = {label}, n_ones / n_rows, 0))" for label in numeric.classes
    )
    observed_df = aggregate(
        moments.ones, [*by, "position"], f"{means} AS mean", "sum(n_ones) AS n_ones"
    )
    frequency = f"n_ones / {total(f'counts[{idx}]' for idx in class_indices)}"
    stats_exprs = (
        f"max({frequency} * (1 - {frequency})) AS largest",
        "count(*) AS n_used",
    )
    stats_df = aggregate(
        groups.attach(observed_df, columns=["counts"]), by, *stats_exprs
    )
    smoothing = literal(classifier.smoothing)
    variance_floor = (
        f"nullif({smoothing} * greatest(largest, plain.largest), 0) AS floor"
    )
    groups = Lookup(
        join_on(groups.frame, stats_df, by, "left").selectExpr("*", variance_floor), by
    )

    variance = "transform(mean, m -> m * (1 - m) + floor) AS variance"
    levels = groups.attach(observed_df, columns=["floor"]).selectExpr(
        "* EXCEPT (n_ones, floor)", variance
    )
    gain = "zip_with(mean, variance, (m, v) -> (m - 0.5D) / v) AS gain"
    levels = Lookup(levels.selectExpr("*", gain), [*by, "position"])

    def baseline_expr(idx: int) -> str:
        return f"sum(ln(2 * pi() * variance[{idx}]) + pow(mean[{idx}], 2) / variance[{idx}])"

    def bias_expr(idx: int) -> str:
        variances = f"slice(plain.within, {idx * width + 1}, {width})"
        numeric_term = f"aggregate({variances}, 0D, (so_far, v) -> so_far + ln(2 * pi() * (v + floor)))"
        unseen_term = (
            f"({layout.width - width} - nvl(n_used, 0)) * ln(2 * pi() * floor)"
        )
        log_prior = f"nvl(ln(plain.prior[{idx}]), -{INFINITY})"
        return f"{log_prior} - ({numeric_term} + nvl(at_zero[{idx}], 0) + {unseen_term}) / 2"

    baseline_df = aggregate(
        levels.frame, by, f"{array(map(baseline_expr, class_indices))} AS at_zero"
    )
    rule = struct(
        prior="plain.prior",
        mean="plain.mean",
        variance="transform(plain.within, v -> v + floor)",
        bias=array(map(bias_expr, class_indices)),
        least_variance="floor",
    )
    rule_expr = f"IF(plain IS NOT NULL AND floor IS NOT NULL, {rule}, NULL)"
    rules = _build_rules(
        classifier, numeric, join_on(groups.frame, baseline_df, by, "left"), rule_expr
    )
    return SparseRules(rules, levels)


def _fit_fisher(classifier: Fisher, moments: SparseMoments) -> SparseRules:
    numeric = moments.numbers
    by, width = numeric.by, numeric.width
    solution_df = _fisher_direction(moments, classifier.ridge)
    weights = Lookup(solution_df.withColumnRenamed("value", "weight"), [*by, "i"])
    levels = weights.frame.where(f"i >= {width}").selectExpr(
        *quote_all(by), "i AS position", "weight", "array(0D, weight) AS gain"
    )
    levels = Lookup(levels, [*by, "position"])
    weights_expr = f"{collect_in_order('weight', 'i')} AS weights"
    directions_df = aggregate(weights.frame.where(f"i < {width}"), by, weights_expr)

    def fit_threshold(statistics: ClassStatistics) -> dict[str, pa.Array]:
        unit_direction = np.ones((len(statistics.count), 1))
        return {"cut": to_structs(*classifier.solve_along(unit_direction, statistics))}

    thresholds_df = moments.along(weights).solve(
        fit_threshold, {"cut": classifier.schema}
    )
    thresholds_df = join_on(thresholds_df, directions_df, by, "left")
    fields = {name: f"cut.{name}" for name in ("midpoint", "slope", "threshold")}
    rule_expr = f"IF(cut IS NOT NULL, {struct(weights='weights', **fields)}, NULL)"
    return SparseRules(
        _build_rules(classifier, numeric, thresholds_df, rule_expr), levels
    )


def _fisher_direction(moments: SparseMoments, ridge: float) -> DataFrame:
    """Solve for the Fisher weights of each group with at least two rows per class.

    Centring the indicators would make the scatter matrix dense. Instead, each class's intercept is
    added as an unknown: eliminating the two subtracts exactly the outer products of the class means.
    """
    numeric, layout = moments.numbers, moments.layout
    by = numeric.by
    positive_label = numeric.classes[1]
    counts = array(f"sum(IF(label = {label}, n_rows, 0))" for label in numeric.classes)
    valid_groups = Lookup(
        aggregate(numeric.frame, by, f"{counts} AS n").where("array_min(n) > 1"), by
    )
    scatter = f"sum(value / (n[int(label = {positive_label})] - 1))"
    # Scale up the ridge for very large variances, or rounding would leave the matrix singular.
    ridge_term = f"IF(i = j AND i < {layout.width}, greatest({literal(ridge)}, 1e-15D * {scatter}), 0)"
    products_df = valid_groups.attach(moments.products)
    scatter_df = aggregate(
        products_df, [*by, "i", "j"], f"{scatter} + {ridge_term} AS value"
    )
    mean_diff = f"sum(IF(label = {positive_label}, mean, -mean))"
    exceeds_tolerance = f"abs({mean_diff}) > {MEAN_ROUNDING_TOLERANCE}D * max(abs(mean) + sqrt(variance))"
    means_df = valid_groups.attach(moments.features()).withColumnRenamed(
        "position", "i"
    )
    rhs_df = aggregate(
        means_df, [*by, "i"], f"IF({exceeds_tolerance}, {mean_diff}, 0) AS value"
    )
    solution_df = solve_linear_systems(
        scatter_df, rhs_df, by, layout.width + 2, layout.widest_column
    )
    return solution_df.where(f"i < {layout.width}")


def _build_rules(
    classifier: GaussianNB | Fisher,
    moments: Moments,
    groups_df: DataFrame,
    rule_expr: str,
) -> Rules:
    columns = [name for name in groups_df.columns if name in (*moments.by, "counts")]
    table = Lookup(
        groups_df.selectExpr(*quote_all(columns), f"{rule_expr} AS rule0"), moments.by
    )
    return Rules(table, {"model": classifier}, moments.width, moments.classes)
