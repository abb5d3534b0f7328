"""Preprocessing and classifiers as ``pyspark.ml`` stages that support tuning and persistence.

A fitted stage stores its state in tables alongside its metadata, so saving collects nothing to the
driver, regardless of the number of categorical levels, groups or training rows.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator
from pyspark.ml import Model as MLModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from separatrix.functions.sql import quote, quote_all, struct
from separatrix.operators.classifiers import (
    KNN,
    Classifier,
    Model,
    RuleClassifier,
    Rules,
)
from separatrix.operators.classifiers.knn import Neighbourhood
from separatrix.operators.examples import Examples, observed_classes
from separatrix.operators.preparation import Preparation, TableSpec
from separatrix.sources.store import TableStore


class _Stage(HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    def _set_given(self, **values: object) -> None:
        self._set(
            **{name: value for name, value in values.items() if value is not None}
        )


class _FittedStage(MLModel, _Stage):
    @abstractmethod
    def _save_tables(self, store: TableStore) -> None: ...

    @abstractmethod
    def _load_tables(self, store: TableStore) -> None: ...

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance._save_tables(TableStore(self.sparkSession, f"{path}/data"))
        super().saveImpl(path)


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage._load_tables(TableStore(self.sparkSession, f"{path}/data"))
        return stage


class _PreparationParams(HasSeed):
    spec = Param(
        Params._dummy(),
        "spec",
        "the role of each column, as a TableSpec or its fields",
        lambda spec: asdict(spec if isinstance(spec, TableSpec) else TableSpec(**spec)),
    )
    idCols = Param(
        Params._dummy(),
        "idCols",
        "what decides a row's draws",
        TypeConverters.toListString,
    )
    sparse = Param(
        Params._dummy(),
        "sparse",
        "whether to give sparse vectors",
        TypeConverters.toBoolean,
    )


class PrepareTable(_Stage, _PreparationParams, Estimator):
    """Estimator for ``Preparation`` that adds a ``featuresCol`` vector and an encoded ``labelCol``.

    All other columns pass through unchanged. Rows that cannot be encoded are dropped; to quarantine
    them, see ``TableSpec.uncodable``. Set ``sparse`` to output sparse MLlib vectors.
    """

    def __init__(
        self,
        spec: TableSpec | None = None,
        idCols: Sequence[str] | None = None,
        **params: object,
    ):
        super().__init__()
        self._setDefault(seed=11, sparse=False)
        self._set_given(spec=spec, idCols=idCols, **params)

    def _fit(self, dataset: DataFrame) -> PrepareTableModel:
        spec = TableSpec(**self.getOrDefault("spec"))
        return self._copyValues(
            PrepareTableModel(Preparation.fit(dataset, spec, self.getSeed()))
        )


class PrepareTableModel(_FittedStage, _PreparationParams):
    """Model fitted by ``PrepareTable``. The fitted state is available as ``preparation``."""

    def __init__(self, preparation: Preparation | None = None):
        super().__init__()
        self.preparation = preparation

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        packed_df = _with_row_struct(dataset, but=[features_col, label_col])
        transform_fn = self.preparation.transform
        vector = array_to_vector(F.col("features"))
        if self.getOrDefault("sparse"):
            transform_fn = self.preparation.transform_sparse
            vector = _sparse_vector()
        df = transform_fn(packed_df, self.getOrDefault("idCols"), keep=["_row"])
        df = df.withColumn("features", _evaluate_once(F.col("features")))
        return df.select(
            "_row.*", F.col("label").alias(label_col), vector.alias(features_col)
        )

    def _save_tables(self, store: TableStore) -> None:
        self.preparation.save(store, "preparation")

    def _load_tables(self, store: TableStore) -> None:
        self.preparation = Preparation.load(store, "preparation")


def _described(classifier: Classifier | list) -> Classifier | list:
    """Convert a built-in classifier to its class name and parameters for JSON persistence."""
    if isinstance(classifier, (RuleClassifier, KNN)):
        return [type(classifier).__name__, asdict(classifier)]
    return classifier


class _ClassifierParams(HasPredictionCol):
    classifier = Param(
        Params._dummy(), "classifier", "the classifier to fit", _described
    )
    idCol = Param(
        Params._dummy(), "idCol", "the unique id of a row", TypeConverters.toString
    )
    by = Param(
        Params._dummy(),
        "by",
        "columns whose groups get a model each",
        TypeConverters.toListString,
    )

    def getClassifier(self) -> Classifier:
        """Return the value of ``classifier``, deserializing it if needed."""
        value = self.getOrDefault("classifier")
        if isinstance(value, Classifier):
            return value
        return (
            KNN(**value[1]) if value[0] == KNN.__name__ else RuleClassifier.of(*value)
        )

    def _examples(
        self, df: DataFrame, n_features: int, label: str | None = None
    ) -> Examples:
        packed_df = _with_row_struct(
            df, but=[self.getPredictionCol(), "score", "probability"]
        )
        feature_array = vector_to_array(F.col(quote(self.getFeaturesCol())))
        array_df = packed_df.withColumn("_vector", _evaluate_once(feature_array))
        id_col = self.getOrDefault("idCol")
        by = self.getOrDefault("by")
        return Examples.from_vectors(
            array_df, "_vector", n_features, label, id_col, by, keep=["_row"]
        )


class AsEstimator(_Stage, _ClassifierParams, Estimator):
    """Estimator wrapping a separatrix classifier. To tune it, list classifiers in a parameter grid.

    Reads the vector ``featuresCol`` and the integer-valued ``labelCol``, and adds
    ``predictionCol``, ``score`` and the array ``probability``. Rows with non-finite features are
    dropped. Built-in classifiers can be saved; classifiers that wrap custom code cannot.
    """

    def __init__(
        self,
        classifier: Classifier | None = None,
        idCol: str | None = None,
        by: Sequence[str] = (),
        **params: object,
    ):
        super().__init__()
        self._set_given(classifier=classifier, idCol=idCol, by=by, **params)

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        first_row = (
            dataset.select(quote(self.getFeaturesCol())).toDF("vector").dropna().first()
        )
        if first_row is None:
            raise ValueError("there are no rows to fit on")
        train = self._examples(dataset, len(first_row[0]), self.getLabelCol())
        model = self.getClassifier().fit(
            train.with_classes(observed_classes(train.frame))
        )
        return self._copyValues(ClassifierModel(model))._set(numFeatures=train.width)


class ClassifierModel(_FittedStage, _ClassifierParams):
    """Model fitted by ``AsEstimator``. The fitted classifier is available as ``model``."""

    numFeatures = Param(
        Params._dummy(), "numFeatures", "the vectors' length", TypeConverters.toInt
    )

    def __init__(self, model: Model | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions = self.model.predict(
            self._examples(dataset, self.getOrDefault("numFeatures"))
        )
        prediction_expr = f"double(prediction) AS {quote(self.getPredictionCol())}"
        return predictions.selectExpr("_row.*", prediction_expr, "score", "probability")

    def _save_tables(self, store: TableStore) -> None:
        if not isinstance(self.model, (Rules, Neighbourhood)):
            raise TypeError(
                f"a model of {type(self.getClassifier()).__name__} cannot be saved"
            )
        self.model.save(store, "model")

    def _load_tables(self, store: TableStore) -> None:
        model_cls = Neighbourhood if isinstance(self.getClassifier(), KNN) else Rules
        self.model = model_cls.load(store, "model")


def _sparse_vector() -> Column:
    """Build an MLlib sparse vector from the ``features`` and ``indicators`` columns."""
    indices = "concat(transform(features, (x, j) -> j), indicators)"
    values = "concat(features, array_repeat(1D, size(indicators)))"
    fields = struct(type="0Y", size="n_features", indices=indices, values=values)
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.expr(struct(vector=fields))), schema)["vector"]


def _evaluate_once(column: Column) -> Column:
    """Wrap a column in a generator so later filters cannot recompute it or run it on other rows."""
    return F.explode(F.array(column))


def _with_row_struct(df: DataFrame, but: Sequence[str]) -> DataFrame:
    """Add a ``_row`` struct of all columns except the stage's output columns, listed in ``but``."""
    passthrough_cols = (
        name for name in df.columns if name.lower() not in map(str.lower, but)
    )
    return df.withColumn("_row", F.struct(*quote_all(passthrough_cols)))
