"""Model selection and hyperparameter tuning for account classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import literal_array
from separatrix.operators import curves, sampling
from separatrix.operators.classifiers import KNN, QDA
from separatrix.operators.results import mark_best
from separatrix.operators.trials import Trials
from separatrix.operators.validation import cv_risk, trial_metrics
from separatrix.plans.accounts.inputs import GAUSSIAN_MODELS, read_accounts
from separatrix.sources.tables import read_table

# Plans with fewer accounts than folds are excluded from all comparisons.
FOLDS = 5


def multiclass_holdout_comparison(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Compare four classifiers on one split using weighted metrics and one-vs-rest ROC AUC."""
    accounts = read_accounts(spark, data_dir, FOLDS)
    if len(accounts.classes) < 2:
        accounts = accounts.where("false")
    trials = Trials.holdout(accounts, seed=seed)
    metrics = ["accuracy", "precision_weighted", "f1_weighted", "auc"]
    metrics_df = trial_metrics(trials, GAUSSIAN_MODELS | {"knn": KNN()}, metrics)
    n_train_expr = f"{trials.examples.frame.count()}L - n_rows AS n_train"
    return metrics_df.selectExpr("model", n_train_expr, "n_rows AS n_test", *metrics)


def qda_shrinkage_sweep(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = (0, 1, 10, 50, 90),
    seed: int = 42,
) -> DataFrame:
    """Compute QDA's cross-validated risk for each shrinkage value, reusing the same moments.

    If no plan has enough accounts, every fold of every setting counts as failed.
    """
    models = {
        str(pct): QDA(shrinkage=pct / 100, min_eigenvalue=1e-9) for pct in percentages
    }
    risks_df = cv_risk(read_accounts(spark, data_dir, FOLDS), models, FOLDS, seed=seed)
    param_grid_df = spark.sql(
        f"SELECT explode({literal_array(models, 'string')}) AS model"
    )
    risks_df = param_grid_df.join(risks_df, "model", "left").selectExpr(
        "int(model) AS shrinkage_pct",
        "coalesce(n_rows, 0) AS n_rows",
        f"int(coalesce(n_failed, {FOLDS})) AS n_failed",
        "mean_risk",
        "std_risk",
    )
    return mark_best(risks_df, [], tie_break="shrinkage_pct")


def cv_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gaussian models' cross-validated error by number of labelled accounts."""
    return curves.cv_learning_curve(
        read_accounts(spark, data_dir, FOLDS), GAUSSIAN_MODELS
    )


def knn_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KNN error by neighbour count and number of labelled accounts."""
    return curves.knn_learning_curve(read_accounts(spark, data_dir, FOLDS))


def stratified_kfold(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign each labelled account to a fold, stratified by plan."""
    accounts_df = read_table(spark, data_dir, "account_vectors").where(
        "label IS NOT NULL"
    )
    labels_df = accounts_df.select("account_id", "label")
    return sampling.stratified_kfold(labels_df, "label", "account_id", FOLDS, seed)
