"""Compare classifiers on held-out data using hold-out splits and cross-validation.

``models`` maps names to built-in classifiers, custom classifiers wrapped in ``FromArrays``, or
``pyspark.ml`` estimators. All models use the same splits and folds, so comparisons are paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from separatrix.functions.sql import aggregate, quote, quote_all
from separatrix.functions.vectors import collect_in_order
from separatrix.operators.classifiers import (
    KNN,
    LDA,
    QDA,
    Fisher,
    GaussianNB,
    MinErrorFisher,
    RuleClassifier,
    Rules,
)
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.metrics import evaluate, require_known_metrics
from separatrix.operators.moments import class_moments, leave_one_segment_out_moments
from separatrix.operators.results import mark_best, risk_summary, union_all
from separatrix.operators.sampling import (
    ReplicateBuckets,
    repeated_stratified_kfold,
    require_positive,
    split_draw,
    train_size_expr,
    with_repeats,
)
from separatrix.operators.small_samples import (
    CurveDesign,
    max_pooled_rows,
    pooled_fold_risks,
    pooled_risks,
)
from separatrix.operators.trials import Models, Trials, predict_held_out

# Default models for a preprocessed binary classification table.
COMPARED_MODELS: Models = {
    "naive_bayes": GaussianNB(),
    "lda": LDA(),
    "qda": QDA(shrinkage=0.1),
    "knn": KNN(k=5),
    "fisher": Fisher(priors="empirical"),
}

# Default models for risk estimation. Fitting requires at least two training rows per class.
RISK_MODELS: Models = {
    "naive_bayes": GaussianNB(min_class_rows=2),
    "lda": LDA(min_class_rows=2),
    "qda": QDA(min_class_rows=2),
    "fisher": MinErrorFisher(),
}

NEIGHBOUR_COUNTS = (1, 3, 5, 11, 21)
HOLDOUT_METRICS = (
    "accuracy",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
    "auc",
)
FOLD_METRICS = ("accuracy", "balanced_accuracy", "f1_weighted", "auc")


def model_comparison(
    examples: Examples,
    models: Models = COMPARED_MODELS,
    metrics: Sequence[str] = HOLDOUT_METRICS,
    test_size: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Return metrics and ``n_test`` for each ``model`` on a single stratified split."""
    require_known_metrics(metrics)
    metrics_df = trial_metrics(
        Trials.holdout(examples, 1, test_size, seed), models, metrics
    )
    return metrics_df.drop("trial").withColumnRenamed("n_rows", "n_test")


def cross_validate(
    examples: Examples,
    models: Models = COMPARED_MODELS,
    metrics: Sequence[str] = FOLD_METRICS,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Evaluate each ``model`` on the same stratified folds and apply ``average_metrics``."""
    require_known_metrics(metrics)
    fold_metrics_df = trial_metrics(
        Trials.kfold(examples, folds, seed), models, metrics
    )
    return average_metrics(fold_metrics_df, metrics, [*examples.by, "model"], "trial")


def trial_metrics(trials: Trials, models: Models, metrics: Sequence[str]) -> DataFrame:
    """Run ``evaluate`` on the held-out predictions for each ``model`` and ``trial``."""
    classes = trials.examples.classes
    score_cols = (
        ["score" if len(classes) == 2 else "probability"] if "auc" in metrics else []
    )
    predictions_df = predict_held_out(trials, models, ["prediction", *score_cols])
    return evaluate(
        predictions_df, metrics, classes, [*trials.examples.by, "model", "trial"]
    )


def average_metrics(
    runs_df: DataFrame, metrics: Sequence[str], by: Sequence[str], order: str
) -> DataFrame:
    """Compute the unweighted mean of each metric across folds or periods, ignoring nulls.

    Also returns ``n_runs`` and the total ``n_rows``. Accuracy is reported as ``accuracy_mean``,
    ``accuracy_std`` (population standard deviation) and ``accuracies`` (sorted by ``order``).
    """
    agg_exprs = ["int(count(*)) AS n_runs", "sum(n_rows) AS n_rows"]
    if "accuracy" in metrics:
        agg_exprs += [
            f"{collect_in_order('accuracy', quote(order))} AS accuracies",
            "avg(accuracy) AS accuracy_mean",
            "stddev_pop(accuracy) AS accuracy_std",
        ]
    agg_exprs += [f"avg({name}) AS {name}" for name in metrics if name != "accuracy"]
    return aggregate(runs_df, by, *agg_exprs)


def trial_risks(trials: Trials, models: Models) -> DataFrame:
    """Return ``n_test`` and the misclassification rate (``risk``) per ``model`` and ``trial``."""
    predictions_df = predict_held_out(trials, models, ["prediction"])
    group_keys = [*trials.examples.by, "model", "trial"]
    risk_expr = "avg(int(prediction <> label)) AS risk"
    return aggregate(predictions_df, group_keys, "count(*) AS n_test", risk_expr)


def split_risks(
    examples: Examples, models: Models, replicates: int, test_size: float, seed: int
) -> DataFrame:
    """Compute ``trial_risks`` over repeated stratified splits.

    Small groups are pooled, which gives the same splits and risks with far less shuffling.
    """
    df, by = examples.labelled().frame, examples.by
    group_sizes, is_small = _group_sizes(examples.with_frame(df), models)
    risk_dfs = []
    if group_sizes.summary.any_small:
        sized_df = group_sizes.attach(df)
        small_groups_df = sized_df.where(is_small).selectExpr(
            "* EXCEPT (_rows)", "array(int(_rows)) AS sizes"
        )
        buckets = ReplicateBuckets.for_groups(group_sizes, replicates)
        bucketed_df = buckets.deal(small_groups_df, split_draw(seed, by, "row_id"))
        design = CurveDesign(replicates=replicates, test_size=test_size)
        n_test_expr = f"n - {train_size_expr('n', test_size)} AS n_test"
        risks_df = pooled_risks(
            examples.with_frame(bucketed_df), buckets, models, ["holdout"], design
        )
        risk_dfs.append(
            risks_df.selectExpr(
                *quote_all(by), "model", "replicate AS trial", n_test_expr, "risk"
            )
        )
        df = sized_df.where(f"NOT {is_small}").drop("_rows")
    if not group_sizes.summary.all_small:
        trials = Trials.holdout(examples.with_frame(df), replicates, test_size, seed)
        risk_dfs.append(trial_risks(trials, models))
    return union_all(risk_dfs)


def fold_risks(
    examples: Examples, models: Models, folds: int, n_repeats: int, seed: int
) -> DataFrame:
    """Compute ``trial_risks`` over the stratified folds of each ``repeat_no``.

    Small groups are pooled, which gives the same folds. With many groups, the cut-offs and fitted
    rules are too large to broadcast, and shuffle joins would move every row many times.
    """
    require_positive(n_repeats=n_repeats)
    df, by = examples.labelled().frame, examples.by
    group_sizes, is_small = _group_sizes(examples.with_frame(df), models)
    risk_dfs = []
    if group_sizes.summary.n_pooled:
        sized_df = group_sizes.attach(df)
        n_rows = group_sizes.summary.n_pooled * n_repeats
        small_groups = examples.with_frame(
            with_repeats(sized_df.where(is_small), n_repeats), "repeat_no"
        )
        risk_dfs.append(pooled_fold_risks(small_groups, n_rows, models, folds, seed))
        df = sized_df.where(f"NOT {is_small}").drop("_rows")
    if not (risk_dfs and group_sizes.summary.all_small):
        folds_df = repeated_stratified_kfold(
            df, "label", "row_id", folds, n_repeats, seed, by
        )
        large_groups = examples.with_frame(folds_df, "repeat_no").materialized()
        risk_dfs.append(trial_risks(Trials.from_folds(large_groups, folds), models))
    return union_all(risk_dfs)


def _group_sizes(examples: Examples, models: Models) -> tuple[Lookup, str]:
    """Return a lookup of group row counts (``_rows``) and a SQL predicate for poolable groups."""
    is_small = f"_rows <= {max_pooled_rows(examples, models)}"
    sizes_df = aggregate(examples.frame, examples.by, "count(*) AS _rows")
    agg_exprs = [f"any({is_small}) AS any_small", f"every({is_small}) AS all_small"]
    agg_exprs.append(f"sum(IF({is_small}, _rows, 0)) AS n_pooled")
    return Lookup(sizes_df, examples.by, agg_exprs), is_small


def holdout_risk(
    examples: Examples,
    models: Models = RISK_MODELS,
    replicates: int = 20,
    test_size: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Return a ``risk_summary`` of test errors per ``model`` over repeated stratified splits."""
    risks_df = split_risks(examples, models, replicates, test_size, seed)
    return risk_summary(risks_df, [*examples.by, "model", "n_test"], listed_by="trial")


def cv_risk(
    examples: Examples,
    models: Models = RISK_MODELS,
    folds: int = 5,
    n_repeats: int = 1,
    seed: int = 123,
) -> DataFrame:
    """Return a ``risk_summary`` of errors per ``model`` across all folds and repeats.

    ``mean_risk`` is the cross-validated risk, excluding failed folds. ``n_rows`` is the row count.
    """
    risks_df = fold_risks(examples, models, folds, n_repeats, seed)
    risks_df = risks_df.selectExpr("*", f"repeat_no * {folds} + trial AS run")
    n_rows_expr = f"sum(n_test) DIV {n_repeats} AS n_rows"
    return risk_summary(
        risks_df, [*examples.by, "model"], listed_by="run", measures=[n_rows_expr]
    )


def knn_models(k_values: Sequence[int]) -> Models:
    """Build one ``KNN`` per neighbour count, keyed by that count as a string."""
    return {str(k): KNN(k, needs_k_rows=True) for k in k_values}


def knn_k_sweep(
    examples: Examples,
    k_values: Sequence[int] = NEIGHBOUR_COUNTS,
    replicates: int = 20,
    test_size: float = 0.3,
    seed: int = 42,
) -> DataFrame:
    """Compute hold-out risk for each ``k`` not exceeding the training size, and flag the best."""
    risks_df = holdout_risk(examples, knn_models(k_values), replicates, test_size, seed)
    feasible_df = risks_df.where("n_failed = 0").selectExpr(
        *quote_all(examples.by), "int(model) AS k", "n_test", "mean_risk", "std_risk"
    )
    return mark_best(feasible_df, examples.by, tie_break="k")


def backtest(
    examples: Examples,
    classifier: RuleClassifier,
    period_col: str,
    metrics: Sequence[str],
) -> DataFrame:
    """Evaluate each calendar period with a model trained on all earlier periods."""
    by_period = examples.labelled().grouped_by(*examples.by, period_col)
    train_moments = class_moments(by_period).of_earlier_periods(period_col)
    return _evaluate_model(by_period, classifier.fit_moments(train_moments), metrics)


def leave_one_segment_out(
    examples: Examples,
    classifier: RuleClassifier,
    segment_col: str,
    metrics: Sequence[str],
) -> DataFrame:
    """Evaluate each segment with a model trained on the other segments in its group."""
    labelled = examples.labelled()
    model = classifier.fit_moments(leave_one_segment_out_moments(labelled, segment_col))
    return _evaluate_model(
        labelled.grouped_by(*examples.by, segment_col), model, metrics
    )


def _evaluate_model(test: Examples, model: Rules, metrics: Sequence[str]) -> DataFrame:
    """Run ``evaluate`` on the test set and include ``n_train`` and ``n_test``."""
    metrics_df = evaluate(model.predict(test), metrics, test.classes, test.by)
    return model.table.attach(metrics_df, "left", ["counts"]).selectExpr(
        *quote_all(test.by),
        "coalesce(aggregate(counts, 0L, (s, n) -> s + n), 0) AS n_train",
        "n_rows AS n_test",
        *quote_all(
            name for name in metrics_df.columns if name not in (*test.by, "n_rows")
        ),
    )
