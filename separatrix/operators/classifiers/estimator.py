"""Adapter from ``pyspark.ml`` estimators to classifiers. For the reverse, see ``AsEstimator``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from separatrix.functions.sql import aggregate, literal_array, project, quote, quote_all
from separatrix.operators.classifiers.base import Classifier, Model
from separatrix.operators.classifiers.failures import FailureGuard
from separatrix.operators.examples import Examples
from separatrix.operators.lookup import join_on
from separatrix.operators.results import union_all
from separatrix.session import materialize, run_concurrently

# Number of groups per prediction batch. Materializing each batch keeps query plans small.
_WAVE = 32


@dataclass(frozen=True)
class FromEstimator(Classifier):
    """Wraps an estimator that follows MLlib's conventions.

    The estimator receives ``features`` as a vector and ``label`` as a class index. It must add
    ``prediction`` and may add ``probability`` or ``rawPrediction``. It is not group-aware, so each
    group runs its own Spark jobs; ``FromArrays`` is much faster for many small groups. A fit fails
    if the group has a single class or the estimator raises. Storage and executor failures abort
    the run instead.
    """

    estimator: Estimator

    def fit(self, train: Examples) -> Model:
        df = train.labelled().materialized().frame
        trainable_df = aggregate(
            df, train.by, "min(label) < max(label) AS _mixed"
        ).where("_mixed")
        label_index = (
            f"double(array_position({literal_array(train.classes, 'int')}, label) - 1)"
        )

        def fit_group(group: Row) -> tuple[Row, Transformer] | None:
            group_df = _get_group_rows(df, group).withColumn(
                "label", F.expr(label_index)
            )
            with FailureGuard():
                return group, self.estimator.copy().fit(group_df)

        groups = trainable_df.drop("_mixed").collect()
        fitted = run_concurrently(
            df.sparkSession, *(partial(fit_group, group) for group in groups)
        )
        return _FittedEstimators(list(filter(None, fitted)), train.classes)


@dataclass(frozen=True)
class _FittedEstimators(Model):
    fitted: list[tuple[Row, Transformer]]
    classes: tuple[int, ...]

    def predict(self, examples: Examples) -> DataFrame:
        # Materialize first so Spark cannot push a group's transformer down to other groups' rows.
        df = examples.materialized().frame
        keys = [*examples.by, "row_id"]

        def predict_group(group: Row, transformer: Transformer) -> DataFrame | None:
            with FailureGuard():
                predictions = transformer.transform(_get_group_rows(df, group))
                return materialize(self._outputs(predictions, keys))

        empty_df = self._outputs(
            df.limit(0).selectExpr("*", "double(NULL) AS prediction"), keys
        )
        batch_dfs = [empty_df]
        for batch in batched(self.fitted, _WAVE):
            group_dfs = run_concurrently(
                df.sparkSession, *(partial(predict_group, *fit) for fit in batch)
            )
            batch_dfs.append(
                materialize(union_all([empty_df, *filter(None, group_dfs)]))
            )
        return join_on(
            project(df, *examples.carried), union_all(batch_dfs), keys, "left"
        )

    def _outputs(self, df: DataFrame, keys: list[str]) -> DataFrame:
        score = "double(NULL)"
        probability = "CAST(NULL AS array<double>)"
        score_cols = [
            name for name in ("probability", "rawPrediction") if name in df.columns
        ]
        if score_cols:
            df = df.withColumn("_evidence", vector_to_array(F.col(score_cols[0])))
            if len(self.classes) == 2:
                score = "_evidence[1]"
        if "probability" in score_cols:
            zero_padding = f"array_repeat(0D, {len(self.classes)} - size(_evidence))"
            probability = f"concat(_evidence, {zero_padding})"
        return df.selectExpr(
            *quote_all(keys),
            f"{literal_array(self.classes, 'int')}[int(prediction)] AS prediction",
            f"{score} AS score",
            f"{probability} AS probability",
        )


def _get_group_rows(df: DataFrame, group: Row) -> DataFrame:
    """Filter to one group and convert ``features`` to MLlib vectors."""
    for key, value in zip(group.__fields__, group):
        df = df.where(F.col(quote(key)).eqNullSafe(value))
    return df.withColumn("features", array_to_vector(F.col("features")))
