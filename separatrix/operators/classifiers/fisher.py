"""Fisher's linear discriminant for binary classification, with threshold selection strategies.

The direction is ``inverse(S0 + S1 + ridge * I) (m1 - m0)``, computed from the class means and
sample covariances. It is not normalised, and the second class always projects higher. A row's
``score`` is its projection onto the direction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from separatrix.functions.matrices import ClassStatistics, diagonal, log_proportion
from separatrix.functions.sql import (
    INFINITY,
    aggregate,
    dot,
    literal_array,
    project,
    quote_all,
)
from separatrix.functions.vectors import count_below
from separatrix.operators.classifiers.rules import RuleClassifier, Rules, rule_schema
from separatrix.operators.classifiers.scoring import Parameters, RuleSql
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.moments import Moments
from separatrix.operators.roc import min_error_threshold

# Maximum number of initial bins on each side of the midpoint in the threshold search.
_MAX_BIN = 4096


class _Projection(RuleClassifier):
    """Base class for classifiers whose two discriminants are a threshold and a row's projection."""

    ridge: float
    passes: ClassVar[str]
    two_classes_only = True

    def direction(self, statistics: ClassStatistics) -> np.ndarray:
        """Compute the projection weights, with shape (G, p)."""
        scatter = statistics.covariance.sum(axis=1)
        # Scale up the ridge for huge variances, or rounding could leave the matrix singular.
        ridge = np.maximum(self.ridge, 1e-15 * diagonal(scatter))
        scatter += ridge[..., None] * np.eye(scatter.shape[1])
        return np.linalg.solve(scatter, statistics.mean_difference[..., None])[..., 0]

    def discriminants(self, rule: Parameters, vectors: np.ndarray) -> np.ndarray:
        scores = _project(rule["weights"], vectors)
        return np.stack(np.broadcast_arrays(rule["threshold"][:, None], scores), axis=1)

    def discriminant_sql(
        self, rule: RuleSql, class_index: int, features: Sequence[str]
    ) -> str:
        if class_index == 0:
            return rule("threshold")
        return dot([rule(f"weights[{j}]") for j in range(len(features))], features)

    def terms(self, width: int, n_classes: int) -> int:
        return width

    def outputs_sql(
        self, discriminants: Sequence[str], classes: Sequence[int]
    ) -> dict[str, str]:
        """Build the output expressions, with a null ``probability`` and an extra ``threshold``."""
        threshold, score = discriminants
        class_index = f"int({score} {self.passes} {threshold})"
        return {
            "prediction": f"{literal_array(classes, 'int')}[{class_index}]",
            "score": score,
            "probability": "CAST(NULL AS array<double>)",
            "threshold": threshold,
        }


@dataclass(frozen=True)
class Fisher(_Projection):
    """Predicts the second class when the score is above a threshold set by priors and costs.

    The threshold is ``midpoint + slope * ln(prior0 * cost_fp / (prior1 * cost_fn))``, where
    ``midpoint`` lies halfway between the projected means and ``slope`` is the projection's pooled
    variance divided by the distance between them. ``priors`` is ``"empirical"``, ``"equal"``, the
    prior of the first class, or None to use the unadjusted midpoint. Fitting requires at least two
    rows per class and, unless ``priors`` is None, distinct class means.
    """

    ridge: float = 1e-3
    priors: str | float | None = "empirical"
    cost_fp: float = 1.0
    cost_fn: float = 1.0

    passes = ">"
    schema = rule_schema(
        ["weights", "mean0", "mean1"], ["midpoint", "slope", "threshold"]
    )

    def __post_init__(self) -> None:
        is_probability = isinstance(self.priors, float) and 0 < self.priors < 1
        if not is_probability and self.priors not in ("empirical", "equal", None):
            raise ValueError(
                "priors must be 'empirical', 'equal', None or strictly within (0, 1)"
            )
        if not all(
            0 < value < np.inf for value in (self.ridge, self.cost_fp, self.cost_fn)
        ):
            raise ValueError("the ridge and both costs must be finite and positive")

    def solve(self, statistics: ClassStatistics) -> tuple[Parameters, np.ndarray]:
        return self.solve_along(self.direction(statistics), statistics)

    def solve_along(
        self, weights: np.ndarray, statistics: ClassStatistics
    ) -> tuple[Parameters, np.ndarray]:
        """Like ``solve``, but with precomputed projection weights."""
        midpoint = np.vecdot(weights, statistics.mean.mean(axis=1))
        distance = np.vecdot(weights, statistics.mean_difference)
        variance = np.einsum(
            "gi,gij,gj->g", weights, statistics.pooled_covariance, weights
        )
        slope = variance / np.where(distance > 0, distance, np.nan)
        is_fitted = statistics.every_class_has(2)
        threshold = midpoint
        if self.priors is not None:
            threshold = midpoint + slope * self._log_stakes(statistics)
            is_fitted &= distance > 0
        means = {"mean0": statistics.mean[:, 0], "mean1": statistics.mean[:, 1]}
        threshold_params = {
            "midpoint": midpoint,
            "slope": slope,
            "threshold": threshold,
        }
        return {"weights": weights} | means | threshold_params, is_fitted

    def _log_stakes(self, statistics: ClassStatistics) -> np.ndarray:
        if self.priors == "empirical":
            priors = np.maximum(statistics.count, 1)
        else:
            prior0 = 0.5 if self.priors == "equal" else self.priors
            priors = np.array([[prior0, 1 - prior0]])
        return log_proportion(
            priors[:, 0] * self.cost_fp / (priors[:, 1] * self.cost_fn)
        )


@dataclass(frozen=True)
class MinErrorFisher(_Projection):
    """Predicts the second class at or above the threshold with the fewest training errors.

    Fitting requires at least two rows per class, and class means that differ by more than
    ``min_difference`` in at least one feature.
    """

    ridge: float = 1e-8
    min_difference: float = 1e-9

    passes = ">="
    schema = rule_schema(["weights"], ["threshold", "bins_per_unit"])

    def solve(self, statistics: ClassStatistics) -> tuple[Parameters, np.ndarray]:
        weights = self.direction(statistics)
        midpoint = np.vecdot(weights, statistics.mean.mean(axis=1))
        means_differ = (np.abs(statistics.mean_difference) > self.min_difference).any(
            axis=1
        )
        # The distance between projected means equals the sum of the projected class variances.
        std = np.sqrt(
            np.where(
                means_differ, np.abs(np.vecdot(weights, statistics.mean_difference)), 1
            )
        )
        n_bins = np.minimum(np.sqrt(statistics.count.sum(axis=1)) / 2, _MAX_BIN / 8)
        rule = {
            "weights": weights,
            "threshold": midpoint,
            "bins_per_unit": n_bins / std,
        }
        return rule, means_differ & statistics.every_class_has(2)

    def fit_moments(self, moments: Moments) -> Rules:
        raise ValueError(
            "the cut with the fewest errors needs the training rows themselves"
        )

    def tune(self, rules: Rules, name: str, train: Examples) -> Rules:
        """Replace the midpoint with the optimal threshold and add its ``n_errors`` to the rule."""
        scored_df = rules.predict_each(train.labelled(), ["score", "threshold"], [name])
        scored_df = rules.with_parameters(scored_df, ["bins_per_unit"], name)
        bin_expr = f"least(greatest((score - threshold) * bins_per_unit, -{_MAX_BIN}), {_MAX_BIN})"
        thresholds = min_error_threshold(
            scored_df, train.by, train.classes[1], bins=f"floor({bin_expr})"
        )
        thresholds = thresholds.selectExpr(
            *quote_all(train.by), "struct(threshold, n_errors) AS _cut"
        )
        rule = F.col(rules.column(name))
        for field in ("threshold", "n_errors"):
            rule = rule.withField(field, F.col(f"_cut.{field}"))
        rules_df = join_on(rules.table.frame, thresholds, train.by, "left")
        rules_df = rules_df.withColumn(rules.column(name), rule).drop("_cut")
        return replace(rules, table=Lookup(rules_df, train.by))

    def tune_samples(
        self, rule: Parameters, vectors: np.ndarray, targets: np.ndarray
    ) -> Parameters:
        scores = _project(rule["weights"], vectors)
        order = np.argsort(scores, axis=1, kind="stable")
        scores, targets = (
            np.take_along_axis(a, order, axis=1) for a in (scores, targets)
        )
        lower, upper = scores[:, :-1], scores[:, 1:]
        midpoints = lower / 2 + upper / 2
        # A split between tied scores is equivalent to a split before the first tied row.
        n_below = np.maximum.accumulate(
            (upper > lower) * np.arange(1, scores.shape[1]), axis=1
        )
        signs = 2 * targets - 1
        cost = np.take_along_axis(signs.cumsum(axis=1) - signs, n_below, axis=1)
        best_index = np.where(targets[:, :-1] != targets[:, 1:], cost, np.inf).argmin(
            axis=1
        )
        thresholds = np.where(midpoints > lower, midpoints, upper)
        return rule | {"threshold": thresholds[np.arange(len(thresholds)), best_index]}

    def winner(self, discriminants: np.ndarray) -> np.ndarray:
        return (discriminants[:, 1] >= discriminants[:, 0]).astype(int)


def fisher_threshold(model: Rules, policies: DataFrame) -> DataFrame:
    """Add each policy's decision ``threshold`` for a fitted ``Fisher`` model.

    A policy has ``prior_kind`` (``empirical``, ``equal`` or ``supplied``), ``prior0``, ``cost_fp``
    and ``cost_fn``, plus the model's group keys, if any. Invalid policies get a null threshold.
    """
    rule = model.column()
    prior = (
        "CASE prior_kind WHEN 'empirical' THEN try_divide(counts[0], counts[0] + counts[1])"
        " WHEN 'equal' THEN 0.5D WHEN 'supplied' THEN prior0 END"
    )
    # ln() returns null for non-positive input.
    log_cost_ratio = "ln(_prior) - ln(1 - _prior) + ln(cost_fp) - ln(cost_fn)"
    threshold = f"{rule}.midpoint + {rule}.slope * ({log_cost_ratio})"
    return (
        model.table.attach(policies, "left")
        .selectExpr("*", f"{prior} AS _prior")
        .selectExpr(
            *quote_all(policies.columns),
            f"IF(abs({threshold}) < {INFINITY}, {threshold}, NULL) AS threshold",
        )
    )


def errors_at_thresholds(
    scored_df: DataFrame, candidates: DataFrame, positive: int = 1
) -> DataFrame:
    """Add ``fp`` and ``fn`` counts for the rule ``score > threshold`` to each candidate row.

    Scored rows are binned between consecutive thresholds in a single pass. To evaluate every
    possible threshold rather than a short list, use ``roc_curve``.
    """
    thresholds_df = project(candidates, "threshold").dropna().distinct()
    thresholds = sorted(row.threshold for row in thresholds_df.collect())

    def build_bin_sql(value: str) -> str:
        return count_below(literal_array(thresholds, "double"), value, len(thresholds))

    bins = scored_df.selectExpr(
        f"{build_bin_sql('score')} AS passed", f"label = {positive} AS positive"
    )
    counts = aggregate(bins, ["passed", "positive"], "count(*) AS n")
    histogram = aggregate(
        counts, [], "collect_list(struct(passed, positive, n)) AS _bins"
    )

    def build_count_sql(condition: str) -> str:
        count_expr = (
            f"aggregate(filter(_bins, b -> {condition}), 0L, (s, b) -> s + b.n)"
        )
        return f"IF(threshold IS NULL, NULL, {count_expr})"

    binned_candidates = candidates.selectExpr(
        "*", f"{build_bin_sql('threshold')} AS _place"
    )
    return (
        Lookup(histogram, [])
        .attach(binned_candidates)
        .selectExpr(
            *quote_all(candidates.columns),
            f"{build_count_sql('NOT b.positive AND b.passed > _place')} AS fp",
            f"{build_count_sql('b.positive AND b.passed <= _place')} AS fn",
        )
    )


def _project(weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute projections (G, n), summing feature by feature so equal vectors tie exactly."""
    return sum(weights[:, None, j] * vectors[..., j] for j in range(vectors.shape[2]))
