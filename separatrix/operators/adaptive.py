"""Adaptive evaluations that run until each group meets its stopping criterion.

Each pass processes all unfinished groups together and speculatively evaluates a few steps ahead.
Steps beyond a group's stopping point are discarded, and a step's random sampling depends only on
its number, so the result matches sequential execution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aggregate,
    over,
    project,
    quote_all,
)
from separatrix.functions.vectors import collect_in_order
from separatrix.operators.classifiers import Classifier
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.results import RISK_DECIMALS, risk_summary, union_all
from separatrix.operators.sampling import repeated_training_sample, require_positive
from separatrix.operators.trials import Trials
from separatrix.operators.validation import split_risks, trial_risks
from separatrix.session import materialize

# Number of sample sizes in the first pass. Each later pass adds twice as many as have been tried.
N_INITIAL_SIZES = 2


def holdout_risk_until_stable(
    examples: Examples,
    classifier: Classifier,
    precision: float = 0.005,
    replicates_per_round: int = 20,
    max_rounds: int = 10,
    test_size: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Add rounds of hold-out replicates until a group's ``std_error`` is at most ``precision``.

    Returns ``n_rows``, ``n_rounds``, all ``risks`` in order, ``mean_risk``, ``std_error`` and
    ``converged``.
    """
    require_positive(max_rounds=max_rounds)
    if precision <= 0:
        raise ValueError("precision must be positive")
    by, rows = examples.by, examples.labelled().frame

    def evaluate_steps(step_rows: DataFrame) -> DataFrame:
        step_examples = examples.with_frame(step_rows, "step")
        return split_risks(
            step_examples, {"model": classifier}, replicates_per_round, test_size, seed
        )

    def summarise_risks(risks: DataFrame) -> DataFrame:
        window = over(by, "step, trial", CUMULATIVE_FRAME)
        raw_std_error = (
            f"try_divide(stddev_pop(risk) {window}, sqrt(count(risk) {window}))"
        )
        std_error = f"round({raw_std_error}, {RISK_DECIMALS}) AS std_error"
        is_converged = (
            f"trial = {replicates_per_round - 1} AND std_error <= {precision}D"
        )
        return aggregate(
            _truncate_at_first_match(
                risks.selectExpr("*", std_error), by, "step, trial", is_converged
            ),
            by,
            "max(step) AS n_rounds",
            f"{collect_in_order('risk', 'struct(step, trial)')} AS risks",
            "avg(risk) AS mean_risk",
            "max_by(std_error, struct(step, trial)) AS std_error",
            "any(stops) AS converged",
        )

    def plan_next_steps(summary: DataFrame) -> DataFrame:
        # Standard error scales as 1 / sqrt(replicates); add a margin to the rounds this predicts.
        target_rounds = f"ceil(1.3D * n_rounds * pow(std_error / {precision}D, 2)) + 1"
        step_expr = f"explode(sequence(n_rounds + 1, int(least({target_rounds}, {max_rounds})))) AS step"
        unfinished = summary.where(f"NOT converged AND n_rounds < {max_rounds}")
        return unfinished.selectExpr(*quote_all(by), step_expr)

    summary = _run_adaptive_steps(
        rows,
        by,
        rows.selectExpr("*", "1 AS step"),
        evaluate_steps,
        summarise_risks,
        plan_next_steps,
    )
    return join_on(aggregate(rows, by, "count(*) AS n_rows"), summary, by)


def sample_size_search(
    examples: Examples,
    classifier: Classifier,
    targets: DataFrame,
    first_size: int = 50,
    replicates: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Double the training size until a group's risk is at most its ``target`` in ``targets``.

    At each size, up to half of the group, the classifier trains on several uniform samples and is
    tested on all other rows. Returns the last size ``final_n``, whether the target was ``reached``,
    and the mean ``risks`` of all sizes tried.
    """
    require_positive(first_size=first_size)
    by = examples.by
    rows = examples.labelled().spread().frame
    counts = aggregate(rows, by, "count(*) AS n_rows")
    target_lookup = Lookup(
        join_on(counts, project(targets, *by, "target").dropna(subset="target"), by), by
    )

    def evaluate_steps(step_rows: DataFrame) -> DataFrame:
        keys = [*by, "step"]
        splits = repeated_training_sample(
            step_rows, "row_id", "step", replicates, seed, keys
        )
        # Only the sampling thresholds are stored; each scan recomputes the train/test assignments.
        trials = Trials(examples.with_frame(splits, "step"), replicates)
        return risk_summary(trial_risks(trials, {"model": classifier}), keys)

    def summarise_risks(risks: DataFrame) -> DataFrame:
        return aggregate(
            _truncate_at_first_match(
                target_lookup.attach(risks), by, "step", "mean_risk <= target"
            ),
            by,
            "max(step) AS final_n",
            "any(stops) AS reached",
            f"{collect_in_order('mean_risk', 'step')} AS risks",
        )

    def generate_sizes(groups: DataFrame, start_size: str, n_sizes: str) -> DataFrame:
        # Use doubles so that sizes far above the group's row count cannot overflow before filtering.
        sizes_expr = (
            f"transform(sequence(0, {n_sizes} - 1), i -> {start_size} * pow(2, i))"
        )
        sizes = groups.selectExpr("*", f"explode({sizes_expr}) AS step").where(
            "2 * step <= n_rows"
        )
        return sizes.selectExpr(*quote_all(by), "bigint(step) AS step")

    def plan_next_steps(summary: DataFrame) -> DataFrame:
        unfinished = target_lookup.attach(summary.where("NOT reached"))
        return generate_sizes(unfinished, "2 * final_n", "2 * size(risks)")

    initial_steps = _steps_by_group(
        generate_sizes(target_lookup.frame, str(first_size), str(N_INITIAL_SIZES)), by
    )
    return _run_adaptive_steps(
        rows,
        by,
        _explode_steps(rows, initial_steps),
        evaluate_steps,
        summarise_risks,
        plan_next_steps,
    )


def _run_adaptive_steps(
    rows: DataFrame,
    by: Sequence[str],
    step_rows: DataFrame,
    evaluate_steps: Callable[[DataFrame], DataFrame],
    summarise_risks: Callable[[DataFrame], DataFrame],
    plan_next_steps: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Evaluate the planned steps, summarise all results so far, and repeat until no steps remain."""
    results = []
    while True:
        results.append(materialize(evaluate_steps(step_rows)))
        summary = materialize(summarise_risks(union_all(results)))
        next_steps = _steps_by_group(plan_next_steps(summary), by)
        if next_steps.is_empty:
            return summary
        step_rows = _explode_steps(rows, next_steps)


def _steps_by_group(steps: DataFrame, by: Sequence[str]) -> Lookup:
    return Lookup(
        aggregate(steps, by, "collect_list(step) AS steps").where("size(steps) > 0"), by
    )


def _explode_steps(rows: DataFrame, steps: Lookup) -> DataFrame:
    return steps.attach(rows).selectExpr("* EXCEPT (steps)", "explode(steps) AS step")


def _truncate_at_first_match(
    runs: DataFrame, by: Sequence[str], order_by: str, condition: str
) -> DataFrame:
    """Keep each group's runs through the first that meets ``condition``, flagged by ``stops``."""
    flagged = runs.selectExpr("*", f"coalesce({condition}, false) AS stops")
    earlier_stops = (
        f"count_if(stops) {over(by, order_by, PRECEDING_ROWS_FRAME)} AS earlier_stops"
    )
    return flagged.selectExpr("*", earlier_stops).where("earlier_stops = 0")
