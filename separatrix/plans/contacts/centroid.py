"""A nearest-centroid baseline as a standard ``pyspark.ml`` estimator, and a template for others."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from separatrix.functions.sql import dot, literal, without_codegen


class NearestCentroid(Estimator):
    """Binary classifier that predicts the class with the nearest mean in standardised features."""

    def _fit(self, dataset: DataFrame) -> NearestCentroidModel:
        features = F.col("features")
        label = F.col("label")
        summary = dataset.agg(
            Summarizer.mean(features, 1 - label),
            Summarizer.mean(features, label),
            Summarizer.variance(features),
        ).first()
        mean0, mean1, variance = (vector.toArray() for vector in summary)
        weights = (mean1 - mean0) / np.where(variance > 0, variance, np.inf)
        return NearestCentroidModel(weights, weights @ (mean0 + mean1) / 2)


class NearestCentroidModel(Model):
    """Linear model whose decision boundary lies halfway between the two class means."""

    def __init__(self, weights: np.ndarray, midpoint: float):
        super().__init__()
        self.weights, self.midpoint = weights, midpoint

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_exprs = (f"_x[{j}]" for j in range(len(self.weights)))
        margin_expr = f"{dot(map(literal, self.weights), feature_exprs)} - {literal(self.midpoint)}"
        return (
            dataset.withColumn("_x", vector_to_array(F.col("features")))
            .selectExpr("* EXCEPT (_x)", f"{without_codegen(margin_expr)} AS _margin")
            .withColumn(
                "rawPrediction", array_to_vector(F.expr("array(-_margin, _margin)"))
            )
            .selectExpr("* EXCEPT (_margin)", "double(_margin > 0) AS prediction")
        )
