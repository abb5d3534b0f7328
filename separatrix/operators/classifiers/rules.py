"""Classifiers whose model is a compact decision rule computed from class moments.

Multiple classifiers share one pass for fitting and one for prediction, across all groups.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from separatrix.functions.arrow import to_structs
from separatrix.functions.matrices import ClassStatistics
from separatrix.functions.sql import array, literal, literal_array, quote_all
from separatrix.functions.vectors import argmax, softmax
from separatrix.operators.classifiers.base import OUTPUTS, Classifier, Model
from separatrix.operators.classifiers.scoring import (
    Formula,
    Parameters,
    Scorer,
    with_discriminants,
)
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.moments import Moments, class_moments
from separatrix.sources.store import TableStore, get_settings, with_settings


def rule_schema(arrays: Sequence[str], numbers: Sequence[str] = ()) -> StructType:
    """Build the schema of a rule from its flat array fields and scalar fields."""
    fields = [StructField(name, ArrayType(DoubleType())) for name in arrays]
    return StructType(fields + [StructField(name, DoubleType()) for name in numbers])


class RuleClassifier(Classifier, Formula):
    """A classifier that predicts the class with the largest discriminant.

    Subclasses are frozen dataclasses. Their NumPy methods are vectorized over G groups.
    """

    schema: ClassVar[StructType]
    kinds: ClassVar[dict[str, type[RuleClassifier]]] = {}

    def __init_subclass__(cls) -> None:
        RuleClassifier.kinds[cls.__name__] = cls

    def description(self) -> tuple[str, dict]:
        """Return the class name and settings in a serializable form."""
        return type(self).__name__, asdict(self)

    @staticmethod
    def of(kind: str, settings: dict) -> RuleClassifier:
        """Reconstruct a classifier from its ``description``."""
        return RuleClassifier.kinds[kind](**settings)

    def fit(self, train: Examples) -> Rules:
        return fit_rules({"model": self}, train)

    def fit_moments(self, moments: Moments) -> Rules:
        """Fit from precomputed moments, such as those saved from earlier loads."""
        return solve_rules({"model": self}, moments)

    def parameters_from(self, moments: Moments) -> DataFrame:
        """Return ``fit_moments(moments).parameters()`` as a lazy plan, without materializing it."""
        rules_df = _rule_frame({"rule": self}, moments)
        return rules_df.selectExpr(*quote_all(moments.by), "counts", "rule.*")

    @abstractmethod
    def solve(self, statistics: ClassStatistics) -> tuple[Parameters, np.ndarray]:
        """Return the ``schema`` fields for every group and a mask of successful fits."""

    def tune(self, rules: Rules, name: str, train: Examples) -> Rules:
        """Complete the rule ``name`` by another look at the training rows, if it needs one."""
        return rules

    def tune_samples(
        self, rule: Parameters, vectors: np.ndarray, slots: np.ndarray
    ) -> Parameters:
        """Like ``tune``, for samples (G, n, p) whose rows are sorted by class index (G, n)."""
        return rule

    def winner(self, discriminants: np.ndarray) -> np.ndarray:
        """Return the index of the predicted class. Ties go to the smallest label."""
        return discriminants.argmax(axis=1)

    def outputs_sql(
        self, discriminants: Sequence[str], classes: Sequence[int]
    ) -> dict[str, str]:
        """Build the SQL expressions for ``OUTPUTS``. Scores are log-odds to avoid saturation."""
        if len(classes) == 2:
            first, second = discriminants
            values = f"IF({first} IS NULL, NULL, {array(discriminants)})"
            class_index = f"int({second} > {first})"
            score = f"{second} - {first}"
        else:
            (values,) = discriminants
            class_index = argmax(values)
            score = "double(NULL)"
        prediction = f"{literal_array(classes, 'int')}[{class_index}]"
        return {
            "prediction": prediction,
            "score": score,
            "probability": softmax(values),
        }


@dataclass(frozen=True)
class Rules(Model):
    """Fitted rules: a table with one row per group and one column per named classifier."""

    table: Lookup
    classifiers: Mapping[str, RuleClassifier]
    width: int
    classes: tuple[int, ...]

    def column(self, name: str = "model") -> str:
        """Return the name of a classifier's rule column in ``table``. Failed fits are null."""
        return _rule_columns(self.classifiers)[name]

    def discriminant_columns(self, name: str = "model") -> list[str]:
        """Return a classifier's discriminant column names: two if binary, otherwise one array."""
        return self._scorer(name).outputs

    def parameters(self, name: str = "model") -> DataFrame:
        """Return each group's keys, class sizes (``counts``) and rule fields."""
        keys = quote_all(self.table.keys)
        return self.table.frame.selectExpr(*keys, "counts", f"{self.column(name)}.*")

    def with_parameters(
        self, df: DataFrame, fields: Sequence[str], name: str = "model"
    ) -> DataFrame:
        """Left-join the given rule fields onto each row by group key."""
        rule_col = self.column(name)
        joined = self.table.attach(df, "left", [rule_col])
        return joined.selectExpr(
            f"* EXCEPT ({rule_col})", *(f"{rule_col}.{f}" for f in fields)
        )

    def require_fitted(self) -> Rules:
        """Raise unless there were training rows and every fit succeeded."""
        checks = [
            f"every({self.column(name)} IS NOT NULL)" for name in self.classifiers
        ]
        fitted_flags = self.table.frame.selectExpr(*checks).first()
        for classifier, is_fitted in zip(self.classifiers.values(), fitted_flags):
            if not is_fitted:
                raise ValueError(
                    f"{classifier} cannot be fitted: too few or too uniform rows"
                )
        return self

    def predict(self, examples: Examples) -> DataFrame:
        if len(self.classifiers) != 1:
            raise ValueError(
                "these are the rules of several classifiers: use predict_each"
            )
        return self.predict_each(examples).drop("model")

    def predict_each(
        self,
        examples: Examples,
        outputs: Sequence[str] = OUTPUTS,
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``outputs`` per input row and ``model`` in ``names`` (default: all models)."""
        names = names or list(self.classifiers)
        model_exprs = []
        for name in names:
            columns = self.discriminant_columns(name)
            sql = self.classifiers[name].outputs_sql(columns, self.classes)
            model_exprs.append(
                [f"{literal(name)} AS model", *(f"{sql[o]} AS {o}" for o in outputs)]
            )
        passthrough_cols = quote_all(examples.carried)
        scored_df = self.discriminants(examples, names)
        if len(names) == 1:
            return scored_df.selectExpr(*passthrough_cols, *model_exprs[0])
        structs = array(f"struct({', '.join(exprs)})" for exprs in model_exprs)
        return scored_df.selectExpr(*passthrough_cols, f"inline({structs})")

    def discriminants(
        self, examples: Examples, names: Sequence[str] = ("model",)
    ) -> DataFrame:
        """Replace ``features`` with the named classifiers' ``discriminant_columns``."""
        if examples.width != self.width:
            raise ValueError(
                f"fitted on {self.width} features, but given {examples.width}"
            )
        return with_discriminants(examples, self.table, list(map(self._scorer, names)))

    def _scorer(self, name: str) -> Scorer:
        return Scorer(self.classifiers[name], self.column(name), len(self.classes))

    def save(self, store: TableStore, name: str) -> None:
        """Write the rules and the metadata needed to apply them as a single table."""
        metadata = {
            "classifiers": {
                model: clf.description() for model, clf in self.classifiers.items()
            },
            "width": self.width,
            "classes": self.classes,
            "by": self.table.keys,
        }
        store.write(name, with_settings(self.table.frame, metadata))

    @classmethod
    def load(cls, store: TableStore, name: str) -> Rules:
        """Load rules written by ``save``."""
        df = store.read(name)
        meta = get_settings(df)
        classifiers = {
            key: RuleClassifier.of(*spec) for key, spec in meta["classifiers"].items()
        }
        return cls(
            Lookup(df, meta["by"]), classifiers, meta["width"], tuple(meta["classes"])
        )


def fit_rules(
    classifiers: Mapping[str, RuleClassifier],
    train: Examples,
    moments: Moments | None = None,
) -> Rules:
    """Fit several classifiers at once. ``moments``, if given, must be computed from ``train``."""
    rules = solve_rules(classifiers, moments or class_moments(train))
    for name, classifier in classifiers.items():
        rules = classifier.tune(rules, name, train)
    return rules


def solve_rules(classifiers: Mapping[str, RuleClassifier], moments: Moments) -> Rules:
    """Compute one rule per classifier from each group's moments."""
    columns = {
        column: classifiers[name] for name, column in _rule_columns(classifiers).items()
    }
    table = Lookup(_rule_frame(columns, moments), moments.by)
    return Rules(table, dict(classifiers), moments.width, moments.classes)


def _rule_frame(columns: Mapping[str, RuleClassifier], moments: Moments) -> DataFrame:
    for classifier in columns.values():
        classifier.check_classes(moments.classes)

    def solve_batch(statistics: ClassStatistics) -> dict[str, pa.Array]:
        return {
            column: to_structs(*clf.solve(statistics))
            for column, clf in columns.items()
        }

    return moments.solve(
        solve_batch, {column: clf.schema for column, clf in columns.items()}
    )


def _rule_columns(classifiers: Mapping[str, RuleClassifier]) -> dict[str, str]:
    """Map model names to numbered columns, since the names may differ only in case."""
    return {name: f"rule{index}" for index, name in enumerate(classifiers)}
