"""Adapter for user-defined NumPy classifiers, fitted per group inside Spark tasks."""

from __future__ import annotations

import copy
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType

from separatrix.functions.arrow import (
    build_output_schema,
    to_lists,
    to_tensor,
    to_vector,
)
from separatrix.functions.sql import project, quote_all
from separatrix.operators.blocks import apply_by_key
from separatrix.operators.classifiers.base import OUTPUTS, Classifier, Model
from separatrix.operators.classifiers.failures import FailureGuard
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.sampling import repeated_training_sample
from separatrix.sources.store import TableStore, get_settings, with_settings


class ArrayEstimator(Protocol):
    """A scikit-learn-style estimator.

    ``predict_proba`` (columns in ascending label order) and ``decision_function`` are optional
    and used when available.
    """

    def fit(self, vectors: np.ndarray, labels: np.ndarray, /) -> object: ...

    def predict(self, vectors: np.ndarray, /) -> np.ndarray: ...


@dataclass(frozen=True)
class FromArrays(Classifier):
    """Fits a fresh copy of ``estimator`` on each group, with rows sorted by ``row_id``.

    All groups run in one Spark job. An estimator error during fitting or prediction is logged and
    treated as a failed fit for that group. A group's training rows must fit in one task's memory,
    so groups larger than ``max_rows`` train on a uniform sample of that size; prediction still
    covers every row. To train on groups of any size without sampling, see ``FromSummaries``.
    """

    estimator: ArrayEstimator
    max_rows: int = 100_000
    seed: int = 42

    def fit(self, train: Examples) -> Model:
        by, width = train.by, train.width
        df = project(train.labelled().frame, *by, "row_id", "features", "label")
        df = repeated_training_sample(
            df, "row_id", str(self.max_rows), 1, self.seed, by
        )

        def fit_group(group: pa.Table) -> pa.Table:
            group, pickled_model = group.sort_by("row_id"), None
            with FailureGuard():
                labels = to_vector(group["label"])
                model = self._fitted(to_tensor(group["features"], width), labels)
                pickled_model = cloudpickle.dumps((model, np.unique(labels)))
            keys = {key: group[key][:1] for key in by}
            return pa.table(keys | {"_fitted": pa.array([pickled_model], pa.binary())})

        groups = df.where("NOT held_out[0]").drop("held_out").groupBy(*quote_all(by))
        models_df = groups.applyInArrow(
            fit_group, build_output_schema(df, by, {"_fitted": BinaryType()})
        )
        return FittedCopies(
            Lookup(models_df.where("_fitted IS NOT NULL"), by), train.classes
        )

    def fit_and_predict(
        self, vectors: np.ndarray, labels: np.ndarray, queries: np.ndarray
    ) -> np.ndarray | None:
        """Fit on one sample and predict labels for ``queries``. Return None if either fails."""
        with FailureGuard():
            return _predict_labels(self._fitted(vectors, labels), queries)

    def _fitted(self, vectors: np.ndarray, labels: np.ndarray) -> ArrayEstimator:
        estimator = copy.deepcopy(self.estimator)
        estimator.fit(vectors.copy(), labels.copy())
        return estimator


@dataclass(frozen=True)
class FittedCopies(Model):
    """One fitted estimator per group, pickled in ``_fitted`` with its distinct training labels."""

    table: Lookup
    classes: tuple[int, ...]

    def predict(self, examples: Examples) -> DataFrame:
        passthrough_cols = examples.carried
        width = examples.width
        classes = self.classes

        def predict_block(block: pa.Table, model_table: pa.Table) -> pa.Table:
            result = {
                "prediction": pa.nulls(len(block), pa.int32()),
                "score": pa.nulls(len(block), pa.float64()),
                "probability": pa.nulls(len(block), pa.list_(pa.float64())),
            }
            if len(block) and len(model_table):
                model, model_classes = cloudpickle.loads(
                    model_table["_fitted"][0].as_py()
                )
                with FailureGuard():
                    result |= _outputs(
                        model,
                        model_classes,
                        classes,
                        to_tensor(block["features"], width),
                    )
            return pa.table({name: block[name] for name in passthrough_cols} | result)

        types = IntegerType(), DoubleType(), ArrayType(DoubleType())
        schema = build_output_schema(
            examples.frame, passthrough_cols, dict(zip(OUTPUTS, types))
        )
        return apply_by_key(examples.frame, self.table, predict_block, schema)

    def save(self, store: TableStore, name: str) -> None:
        """Write the fitted estimators as a table with one row per group."""
        settings = {"classes": self.classes, "by": self.table.keys}
        store.write(name, with_settings(self.table.frame, settings))

    @classmethod
    def load(cls, store: TableStore, name: str) -> FittedCopies:
        """Load a saved model. Unpickling can execute arbitrary code, so only use trusted stores."""
        df = store.read(name)
        settings = get_settings(df)
        classes = None if settings["classes"] is None else tuple(settings["classes"])
        return cls(Lookup(df, settings["by"]), classes)


def _predict_labels(model: ArrayEstimator, vectors: np.ndarray) -> np.ndarray:
    return np.asarray(model.predict(vectors.copy()), np.int32).reshape(len(vectors))


def _outputs(
    model: ArrayEstimator,
    model_classes: np.ndarray,
    classes: tuple[int, ...],
    vectors: np.ndarray,
) -> dict[str, pa.Array]:
    outputs = {"prediction": pa.array(_predict_labels(model, vectors))}
    if hasattr(model, "predict_proba"):
        probs = np.zeros((len(vectors), len(classes)))
        probs[:, np.searchsorted(classes, model_classes)] = model.predict_proba(
            vectors.copy()
        )
        outputs["probability"] = to_lists(probs)
        if len(classes) == 2:
            outputs["score"] = pa.array(probs[:, 1])
    if len(classes) == 2 and hasattr(model, "decision_function"):
        scores = np.asarray(model.decision_function(vectors.copy()), float)
        outputs["score"] = pa.array(scores.reshape(len(vectors)))
    return outputs
