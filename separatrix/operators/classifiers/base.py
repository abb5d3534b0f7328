"""Classifier and model interfaces used in model comparison and cross-validation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame

from separatrix.functions.sql import literal_array, quote, with_columns
from separatrix.operators.examples import Examples, require_two_classes

OUTPUTS = ("prediction", "score", "probability")


class Folds(NamedTuple):
    """Cross-validation folds, numbered from 0 in ``column``.

    ``also_whole`` adds a fold with a null ID that trains on the full dataset.
    """

    column: str
    n_folds: int
    also_whole: bool = False

    def for_the_others(self, df: DataFrame) -> DataFrame:
        """Replicate each row into the training set of every fold except its own."""
        fold_col = quote(self.column)
        train_folds = f"array_remove(sequence(0, {self.n_folds - 1}), {fold_col})"
        if self.also_whole:
            train_folds = f"array_append({train_folds}, NULL)"
        return with_columns(df, {self.column: f"explode({train_folds})"})


class Model(ABC):
    """A classifier fitted to each group of some training rows."""

    @abstractmethod
    def predict(self, examples: Examples) -> DataFrame:
        """Return every row of ``examples`` with ``features`` replaced by three output columns.

        ``prediction`` is the predicted label. ``score`` increases with confidence in the second
        class for binary problems, and is null otherwise. ``probability`` holds the class
        probabilities, if the model provides them. All are null for groups whose fit failed.
        """


class Classifier(ABC):
    """Base class for algorithms that fit a ``Model``."""

    two_classes_only: ClassVar[bool] = False

    def check_classes(self, classes: Sequence[int]) -> None:
        """Raise if the classifier does not support this number of classes."""
        if self.two_classes_only:
            require_two_classes(classes, type(self).__name__)

    @abstractmethod
    def fit(self, train: Examples) -> Model:
        """Fit every group on its labelled rows. A group that cannot be fitted stops no other."""

    def fit_folds(self, examples: Examples, folds: Folds) -> Model:
        """Fit one model per fold on the other folds. The group keys must include the fold."""
        return self.fit(examples.with_frame(folds.for_the_others(examples.frame)))


def class_probabilities(predictions: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Explode each prediction into one row per ``class_label`` with its ``probability``."""
    array_exprs = {
        "class_label": literal_array(classes, "int"),
        "probability": "coalesce(probability, array())",
    }
    return with_columns(predictions, array_exprs).selectExpr(
        "* EXCEPT (class_label, probability)",
        "inline(arrays_zip(class_label, probability))",
    )
