"""Trials: multiple train/test splits of the same rows.

The trial index is an additional grouping key, so five folds or twenty replicates need the same
number of Spark jobs as a single split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from separatrix.functions.sql import aggregate, array, project, with_columns
from separatrix.operators.classifiers import (
    KNN,
    Classifier,
    FromEstimator,
    Model,
    RuleClassifier,
    fit_rules,
)
from separatrix.operators.classifiers.base import OUTPUTS, Folds
from separatrix.operators.classifiers.knn import (
    count_votes,
    neighbour_counts,
    predict_from_votes,
)
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.moments import Moments, class_moments, masked_moments
from separatrix.operators.neighbours import neighbour_labels
from separatrix.operators.neighbours.across_trials import (
    fits_vote_bitmask,
    count_votes_across_trials,
)
from separatrix.operators.results import union_all, union_tagged
from separatrix.operators.sampling import repeated_stratified_split, stratified_kfold
from separatrix.session import run_concurrently

Models = Mapping[str, Classifier | Estimator]


@dataclass(frozen=True)
class Trials:
    """Labelled rows with a ``held_out`` array that flags test set membership for each trial.

    Attributes:
        examples: The labelled rows.
        count: The number of trials.
        are_folds: Whether every row is held out in exactly one trial.
        training_share: The fraction of rows used for training per trial, if equal across groups.
    """

    examples: Examples
    count: int
    are_folds: bool = False
    training_share: float | None = None

    @classmethod
    def holdout(
        cls,
        examples: Examples,
        replicates: int = 1,
        test_size: float = 0.3,
        seed: int = 42,
    ) -> Trials:
        """Create independent stratified train/test splits."""
        split_df = repeated_stratified_split(
            examples.labelled().frame,
            "label",
            "row_id",
            replicates,
            test_size,
            seed,
            examples.by,
        )
        split_examples = examples.with_frame(split_df)
        materialized = (
            split_examples.spread() if replicates > 1 else split_examples.materialized()
        )
        return cls(materialized, replicates, False, 1 - test_size)

    @classmethod
    def kfold(cls, examples: Examples, folds: int = 5, seed: int = 42) -> Trials:
        """Create stratified k-fold splits."""
        labelled_df = examples.labelled().frame
        folds_df = stratified_kfold(
            labelled_df, "label", "row_id", folds, seed, examples.by
        )
        return cls.from_folds(examples.with_frame(folds_df).materialized(), folds)

    @classmethod
    def from_sides(cls, examples: Examples) -> Trials:
        """Create a single train/test split from the ``side`` column."""
        df = examples.frame.selectExpr(
            "* EXCEPT (side)", "array(side = 'test') AS held_out"
        )
        return cls(examples.with_frame(df), 1)

    @classmethod
    def from_folds(cls, examples: Examples, folds: int) -> Trials:
        """Create one trial per fold from the ``fold`` column."""
        held_out = array(f"fold = {fold}" for fold in range(folds))
        df = examples.frame.selectExpr("* EXCEPT (fold)", f"{held_out} AS held_out")
        return cls(examples.with_frame(df), folds, True, 1 - 1 / folds)

    def test(self) -> Examples:
        """Return the test rows, grouped by ``trial``."""
        return self.examples.with_frame(
            _explode_trials(self.examples.frame, tested=True), "trial"
        )

    def train(self) -> Examples:
        """The training rows, grouped by ``trial``."""
        return self.examples.with_frame(
            _explode_trials(self.examples.frame, tested=False), "trial"
        )

    def training_moments(self) -> Moments:
        """Compute the class moments of ``train`` in one pass, regardless of the number of trials."""
        if self.are_folds:
            return class_moments(self.test()).of_other_folds("trial", self.count)
        if self.count > 1:
            return masked_moments(self.examples, self.count)
        return class_moments(self.train())

    def fit(self, classifier: Classifier) -> Model:
        """Fit one model per group and ``trial``."""
        if self.are_folds:
            return classifier.fit_folds(self.test(), Folds("trial", self.count))
        return classifier.fit(self.train())


def predict_held_out(
    trials: Trials, models: Models, outputs: Sequence[str] = OUTPUTS
) -> DataFrame:
    """Return an out-of-sample prediction for each test row, per ``trial`` and ``model``.

    Moment-based models share their passes over the data, and exact ``KNN`` models share one search.
    Approximate ``KNN`` models search separately, so their results never depend on the other models.
    """
    if not models:
        raise ValueError("no models to evaluate")
    rule_models = {
        name: m for name, m in models.items() if isinstance(m, RuleClassifier)
    }
    knn_models = {name: m for name, m in models.items() if isinstance(m, KNN)}
    others = {
        name: m
        for name, m in models.items()
        if name not in rule_models and name not in knn_models
    }
    train, test = trials.train(), trials.test()

    def predict_rule_models() -> DataFrame:
        return fit_rules(rule_models, train, trials.training_moments()).predict_each(
            test, outputs
        )

    def predict_knn_models(group: Mapping[str, KNN], slack: float) -> DataFrame:
        votes_df = _held_out_vote_counts(trials, neighbour_counts(group), slack)
        return predict_from_votes(votes_df, group, train.classes, outputs)

    def predict_single_model(name: str, model: Classifier | Estimator) -> DataFrame:
        return union_tagged(
            {name: trials.fit(_as_classifier(model)).predict(test)}, "model"
        )

    knn_groups = defaultdict(dict)
    for name, knn in knn_models.items():
        knn_groups[knn.slack, knn.k if knn.slack else None][name] = knn
    shared_jobs = [predict_rule_models] if rule_models else []
    shared_jobs += [
        partial(predict_knn_models, group, slack)
        for (slack, _), group in knn_groups.items()
    ]
    standalone_jobs = [
        partial(predict_single_model, name, model) for name, model in others.items()
    ]
    prediction_dfs = run_concurrently(
        test.frame.sparkSession, *shared_jobs, *standalone_jobs
    )
    return union_all(
        project(df, *test.carried, "model", *outputs) for df in prediction_dfs
    )


def cross_predict(
    examples: Examples,
    classifier: Classifier | Estimator,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return out-of-sample predictions for labelled and unlabelled rows, using per-group models.

    Labelled rows are assigned to stratified folds, and each ``fold`` is predicted by a model trained
    on the others. Unlabelled rows have a null fold and use a model trained on all labelled rows.
    ``n_train`` is the training set size of each row's model, even if the fit failed. Rows with a
    label outside the configured classes are dropped.
    """
    labelled_df = examples.labelled().frame
    fold_spec = Folds("fold", folds, also_whole=True)
    fold_data = stratified_kfold(
        labelled_df, "label", "row_id", folds, seed, examples.by
    )
    fold_data = examples.with_frame(fold_data, "fold").materialized()
    model = _as_classifier(classifier).fit_folds(fold_data, fold_spec)
    train_sizes = fold_spec.for_the_others(
        aggregate(fold_data.frame, fold_data.by, "count(*) AS _rows")
    )
    train_sizes = Lookup(
        aggregate(train_sizes, fold_data.by, "sum(_rows) AS n_train"), fold_data.by
    )
    df = fold_data.frame.unionByName(
        examples.unlabelled().frame, allowMissingColumns=True
    )
    df = with_columns(
        train_sizes.attach(df, "left"), {"n_train": "coalesce(n_train, 0)"}
    )
    return model.predict(fold_data.with_frame(df))


def _as_classifier(model: Classifier | Estimator) -> Classifier:
    return FromEstimator(model) if isinstance(model, Estimator) else model


def _explode_trials(df: DataFrame, tested: bool) -> DataFrame:
    exploded_df = df.selectExpr(
        "* EXCEPT (held_out)", "posexplode(held_out) AS (trial, _tested)"
    )
    return exploded_df.where(f"_tested = {tested}").drop("_tested")


def _held_out_vote_counts(trials: Trials, ks: Sequence[int], slack: float) -> DataFrame:
    """The ``tallies`` of each test row's nearest training rows in each of its trials."""
    train = trials.train()
    train_fraction = trials.training_share
    if (
        train_fraction is not None
        and trials.count > 1
        and fits_vote_bitmask(trials.count, len(train.classes))
    ):
        return count_votes_across_trials(
            trials.examples, train, trials.count, train_fraction, ks, slack
        )
    return count_votes(
        neighbour_labels(train, trials.test(), max(ks), slack), ks, train.classes
    )
