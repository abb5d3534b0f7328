"""Train a user-defined classifier on groups of any size using tree aggregation.

Each task aggregates its rows into a partial *state* per group. The states are then merged and
finalized into a model. Every training row is used, and none is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from separatrix.functions.arrow import build_output_schema, to_tensor, to_vector
from separatrix.functions.sql import project
from separatrix.operators.blocks import apply_by_key, map_by_key
from separatrix.operators.classifiers.arrays import FittedCopies
from separatrix.operators.classifiers.base import Classifier, Folds, Model
from separatrix.operators.classifiers.failures import FailureGuard
from separatrix.operators.examples import BINARY, Examples
from separatrix.operators.lookup import Lookup
from separatrix.operators.merging import merge_in_tree
from separatrix.operators.sampling import require_positive


class MergeableEstimator(Protocol):
    """An estimator whose state must be bounded in size and independent of row partitioning."""

    def partial_fit(self, vectors: np.ndarray, labels: np.ndarray, /) -> Any:
        """Return the state for a batch, which may lack a class. Must not mutate the estimator."""

    def merge(self, left: Any, right: Any, /) -> Any:
        """Merge two partial states into one."""

    def finish(self, state: Any, /) -> Any:
        """Return the fitted model, which must implement ``predict``.

        It may also implement ``decision_function`` or ``predict_proba``.
        """


@dataclass(frozen=True)
class FromSummaries(Classifier):
    """Trains ``estimator`` on all rows of every group, running one job per pass.

    With multiple ``passes``, as in Newton's method, each pass's model is the estimator for the
    next. Exceptions raised by the estimator are logged and mark that group's fit as failed.
    """

    estimator: MergeableEstimator
    passes: int = 1

    def __post_init__(self) -> None:
        require_positive(passes=self.passes)

    def fit(self, train: Examples) -> Model:
        return self._trained(self._first_states(train), train)

    def summarise(self, train: Examples) -> DataFrame:
        """Return each group's keys and pickled ``state``, which can be saved instead of its rows."""
        return merge_in_tree(self._first_states(train), train.by, _merge_states)

    def fit_summaries(
        self, states: DataFrame, classes: Sequence[int] = BINARY
    ) -> FittedCopies:
        """Fit from any union of ``summarise`` outputs, such as states saved from earlier loads."""
        if self.passes > 1:
            raise ValueError("every further pass needs the training rows themselves")
        by = tuple(name for name in states.columns if name != "state")
        return FittedCopies(
            _finalize_models(merge_in_tree(states, by, _merge_states), by),
            tuple(classes),
        )

    def fit_folds(self, examples: Examples, folds: Folds) -> Model:
        """Aggregate each fold once, then merge the training folds' states for each split."""
        train = examples.with_frame(folds.for_the_others(examples.frame))
        return self._trained(folds.for_the_others(self.summarise(examples)), train)

    def _first_states(self, train: Examples) -> DataFrame:
        train_df = _training_rows(train)
        compute_state = partial(
            _compute_partial_state, train.by, train.width, self.estimator
        )
        schema = build_output_schema(train_df, train.by, {"state": BinaryType()})
        return map_by_key(
            train_df, train.by, lambda block: [compute_state(block)], schema
        )

    def _trained(self, states: DataFrame, train: Examples) -> Model:
        by, width = train.by, train.width

        def refit_block(block: pa.Table, model_table: pa.Table) -> pa.Table:
            estimators = [
                cloudpickle.loads(model.as_py())[0] for model in model_table["_fitted"]
            ]
            return _compute_partial_state(
                by, width, next(iter(estimators), None), block
            )

        models = _finalize_models(merge_in_tree(states, by, _merge_states), by)
        for _ in range(1, self.passes):
            next_states = apply_by_key(
                _training_rows(train), models, refit_block, states.schema
            )
            models = _finalize_models(merge_in_tree(next_states, by, _merge_states), by)
        return FittedCopies(models, train.classes)


def _training_rows(train: Examples) -> DataFrame:
    return project(train.labelled().frame, *train.by, "row_id", "features", "label")


def _compute_partial_state(
    by: tuple[str, ...],
    width: int,
    estimator: MergeableEstimator | None,
    block: pa.Table,
) -> pa.Table:
    """Return a block's keys and pickled (estimator, state, labels), which is null on failure."""
    pickled, labels = None, to_vector(block["label"])
    if estimator is not None and len(block):
        with FailureGuard():
            state = estimator.partial_fit(
                to_tensor(block["features"], width).copy(), labels.copy()
            )
            pickled = cloudpickle.dumps((estimator, state, np.unique(labels)))
    keys = {key: block[key][:1] for key in by}
    return pa.table(keys | {"state": pa.array([pickled][: len(block)], pa.binary())})


def _merge_states(states: Iterator[bytes | None]) -> bytes | None:
    def merge_pair(a: bytes | None, b: bytes | None) -> bytes | None:
        if a is None or b is None:
            return None
        (estimator, state_a, labels_a), (_, state_b, labels_b) = map(
            cloudpickle.loads, (a, b)
        )
        with FailureGuard():
            merged = (
                estimator,
                estimator.merge(state_a, state_b),
                np.union1d(labels_a, labels_b),
            )
            return cloudpickle.dumps(merged)

    return reduce(merge_pair, states)


def _finalize_models(states: DataFrame, by: tuple[str, ...]) -> Lookup:
    def finalize_state(pickled: bytes) -> bytes | None:
        estimator, state, labels = cloudpickle.loads(pickled)
        with FailureGuard():
            return cloudpickle.dumps((estimator.finish(state), labels))

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = pa.array(
                map(finalize_state, batch["state"].to_pylist()), pa.binary()
            )
            yield pa.record_batch({key: batch[key] for key in by} | {"_fitted": models})

    schema = build_output_schema(states, by, {"_fitted": BinaryType()})
    models_df = states.where("state IS NOT NULL").mapInArrow(finalize_batches, schema)
    return Lookup(models_df.where("_fitted IS NOT NULL"), by)
