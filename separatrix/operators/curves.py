"""Learning curves: classifier risk as a function of sample size.

Each group is evaluated at every sample size it has enough rows for. Segments are the grouping keys
of the examples, so one job covers all segments, sizes, replicates and models.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from separatrix.functions.sql import aggregate, quote_all
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.ordered import numbered
from separatrix.operators.results import risk_summary, union_tagged
from separatrix.operators.sampling import (
    replicate_samples,
    sample_candidates,
    training_quotas,
)
from separatrix.operators.small_samples import (
    CurveDesign,
    max_pooled_rows,
    pooled_risks,
)
from separatrix.operators.trials import Models, Trials
from separatrix.operators.validation import (
    NEIGHBOUR_COUNTS,
    RISK_MODELS,
    knn_models,
    trial_risks,
)

METHODS = ("holdout", "cv")
DEFAULT_DESIGN = CurveDesign()


def risk_by_segment(
    examples: Examples,
    models: Models = RISK_MODELS,
    methods: Sequence[str] = METHODS,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Aggregate risk across replicates for each group, ``method``, ``model`` and ``n``.

    A sample's ``holdout`` risk is its test error in a stratified split. Its ``cv`` risk is the mean
    error over successfully fitted stratified folds. ``n_failed`` counts samples with a null risk.
    """
    return _compute_curves(examples, models, methods, design).drop("n_failed_folds")


def learning_curve(
    examples: Examples,
    models: Models = RISK_MODELS,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute holdout risk by ``model`` and sample size ``n``."""
    return risk_by_segment(examples, models, ["holdout"], design).drop("method")


def cv_learning_curve(
    examples: Examples,
    models: Models = RISK_MODELS,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute cross-validated risk by ``model`` and sample size ``n``.

    Failed folds are excluded from the risk and counted in ``n_failed_folds``.
    """
    return _compute_curves(examples, models, ["cv"], design).drop("method")


def knn_learning_curve(
    examples: Examples,
    ks: Sequence[int] = NEIGHBOUR_COUNTS,
    design: CurveDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute k-NN holdout risk by ``k`` and ``n``, for samples with at least k training rows."""
    curve = learning_curve(examples, knn_models(ks), design).where("n_failed = 0")
    return curve.selectExpr(
        *quote_all(examples.by), "int(model) AS k", "n", "mean_risk", "std_risk"
    )


def holdout_vs_cv(curves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot ``risk_by_segment`` output into holdout and CV columns per ``model`` and ``n``."""
    agg_exprs = (
        f"max({stat}_risk) FILTER (WHERE method = '{method}') AS {method}_{stat}"
        for method in METHODS
        for stat in ("mean", "std")
    )
    return aggregate(curves, [*by, "model", "n"], *agg_exprs)


def sample_risks(
    examples: Examples, models: Models, methods: Sequence[str], design: CurveDesign
) -> DataFrame:
    """Compute ``risk`` and ``n_failed_folds`` per ``replicate``, ``n``, ``method`` and ``model``.

    Small samples are fitted in batches and large ones as separate groups. Both paths split samples
    by draw order, so they produce the same results.
    """
    if not methods or not set(methods) <= set(METHODS):
        raise ValueError(f"methods must be among {METHODS}")
    labelled_df = examples.labelled().frame
    sample_args = (
        labelled_df,
        "row_id",
        design.sizes,
        design.replicates,
        design.seed,
        examples.by,
    )
    if max(design.sizes) <= max_pooled_rows(examples, models):
        candidates_df, lots = sample_candidates(*sample_args)
        return pooled_risks(
            examples.with_frame(candidates_df), lots, models, methods, design
        )
    samples = examples.with_frame(
        replicate_samples(*sample_args), "replicate", "n"
    ).materialized()
    splitters = {"holdout": _split_in_draw_order, "cv": _fold_in_draw_order}
    agg_exprs = "avg(risk) AS risk", "count(*) - count(risk) AS n_failed_folds"
    risks = {
        method: trial_risks(splitters[method](samples, design), models)
        for method in methods
    }
    keys = [*samples.by, "model"]
    return union_tagged(
        {m: aggregate(risks[m], keys, *agg_exprs) for m in methods}, "method"
    )


def _compute_curves(
    examples: Examples, models: Models, methods: Sequence[str], design: CurveDesign
) -> DataFrame:
    keys = [*examples.by, "method", "model", "n"]
    risks = sample_risks(examples, models, methods, design)
    summary = risk_summary(
        risks, keys, measures=["int(sum(n_failed_folds)) AS n_failed_folds"]
    )
    return summary.selectExpr(
        *quote_all(keys),
        "int(n_failed) AS n_failed",
        "n_failed_folds",
        "mean_risk",
        "std_risk",
    )


def _split_in_draw_order(samples: Examples, design: CurveDesign) -> Trials:
    """Build a stratified holdout split, filling each class's training quota in draw order."""
    strata = [*samples.by, "label"]
    quotas = Lookup(
        training_quotas(samples.frame, "label", design.test_size, samples.by), strata
    )
    df = quotas.attach(
        numbered(samples.frame, strata, ["draw_no"], "_turn", max(design.sizes))
    )
    held_out_expr = "array(_turn > _quota) AS held_out"
    df = df.selectExpr("* EXCEPT (_rows, _quota, _turn, draw_no)", held_out_expr)
    return Trials(samples.with_frame(df).materialized(), 1)


def _fold_in_draw_order(samples: Examples, design: CurveDesign) -> Trials:
    """Assign stratified folds round-robin in draw order, reshuffling for each later repeat."""
    max_size = max(design.sizes)
    df = numbered(samples.frame, samples.by, ["label", "draw_no"], "_place", max_size)
    df = df.selectExpr(
        "*", f"explode(sequence(0, {design.n_repeats - 1})) AS repeat_no"
    )
    key = f"IF(repeat_no = 0, '', {design.reshuffle_sql('repeat_no', '_place - 1')}) AS _key"
    order_by = ["label", "_key", "_place"]
    df = numbered(
        df.selectExpr("*", key), [*samples.by, "repeat_no"], order_by, "_turn", max_size
    )
    fold_expr = f"(_turn - 1) % {design.folds} AS fold"
    df = df.selectExpr("* EXCEPT (_place, _key, _turn, draw_no)", fold_expr)
    return Trials.from_folds(
        samples.with_frame(df, "repeat_no").materialized(), design.folds
    )
