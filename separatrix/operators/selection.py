"""Per-group model selection by cross-validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from separatrix.functions.sql import (
    aggregate,
    array,
    literal,
    literal_array,
    quote_all,
    with_columns,
)
from separatrix.operators.classifiers import Model, RuleClassifier, Rules, fit_rules
from separatrix.operators.classifiers.base import OUTPUTS
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup, join_on
from separatrix.operators.results import RISK_TIE
from separatrix.operators.validation import RISK_MODELS, cv_risk
from separatrix.session import materialize, run_concurrently
from separatrix.sources.store import TableStore


@dataclass(frozen=True)
class BestModels(Model):
    """Each group's ``cv_risks``, its selected model (``winner``), and only that model's rule."""

    rules: Rules

    @classmethod
    def fit(
        cls,
        train: Examples,
        models: Mapping[str, RuleClassifier] = RISK_MODELS,
        folds: int = 5,
        seed: int = 42,
    ) -> BestModels:
        """Cross-validate the models in each group and keep the best, refitted on the whole group.

        A model is eligible if it has a CV risk and can be refitted. Ties for the lowest risk are
        broken by model order. A group with fewer rows than folds has no risks, so none is selected.
        """

        def cross_validate() -> DataFrame:
            risks = cv_risk(
                train.in_groups_with(min_rows=folds), models, folds, seed=seed
            )
            risk_array = array(
                f"max(mean_risk) FILTER (WHERE model = {literal(m)})" for m in models
            )
            return materialize(aggregate(risks, train.by, f"{risk_array} AS cv_risks"))

        spark = train.frame.sparkSession
        risks, rules = run_concurrently(
            spark, cross_validate, lambda: fit_rules(models, train)
        )
        rule_cols = {name: rules.column(name) for name in models}
        candidates = array(
            f"IF({rule} IS NULL, NULL, cv_risks[{i}])"
            for i, rule in enumerate(rule_cols.values())
        )
        is_best = f"transform({candidates}, risk -> risk <= array_min({candidates}) + {RISK_TIE})"
        best_model = f"get({literal_array(models, 'string')}, int(array_position({is_best}, true)) - 1)"
        table = join_on(rules.table.frame, risks, train.by, "left")
        table = with_columns(table, {"winner": best_model})
        masked_rules = {
            rule: f"IF(winner = {literal(m)}, {rule}, NULL)"
            for m, rule in rule_cols.items()
        }
        return cls(
            replace(rules, table=Lookup(with_columns(table, masked_rules), train.by))
        )

    def choices(self) -> DataFrame:
        """Return each group's ``cv_risks``, in model order, and its selected ``model``."""
        keys = quote_all(self.rules.table.keys)
        return self.rules.table.frame.selectExpr(*keys, self._risks, "winner AS model")

    def predict(self, examples: Examples) -> DataFrame:
        """Score each row with its group's selected ``model`` and attach the ``cv_risks``.

        Predictions are null for groups with no selected model.
        """
        rows = self.rules.table.attach(examples.frame, "left", ["cv_risks", "winner"])
        predictions = self.rules.predict_each(examples.with_frame(rows))
        fallback_model = literal(next(iter(self.rules.classifiers)))
        selected = predictions.where(f"model = coalesce(winner, {fallback_model})")
        passthrough_cols = quote_all(examples.carried)
        return selected.selectExpr(
            *passthrough_cols, self._risks, "winner AS model", *OUTPUTS
        )

    def save(self, store: TableStore, name: str) -> None:
        """Write the selected models and the CV risks as one table."""
        self.rules.save(store, name)

    @classmethod
    def load(cls, store: TableStore, name: str) -> BestModels:
        """Load the models written by ``save``."""
        return cls(Rules.load(store, name))

    @property
    def _risks(self) -> str:
        null_risks = f"array_repeat(double(NULL), {len(self.rules.classifiers)})"
        return f"coalesce(cv_risks, {null_risks}) AS cv_risks"
