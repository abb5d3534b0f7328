"""Tests for using feature preparation and classifiers as ``pyspark.ml`` pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

import separatrix as sx
from separatrix.plans.observations.centroid import NearestMean
from tests.compare import assert_rows_equal
from tests.frames import frame

SPEC = sx.TableSpec("y", ["x"], {"size": ["s", "m", "l"]}, nominals=["job", "shop"])


@pytest.fixture(scope="module")
def table(spark):
    """Return a two-class DataFrame where x has equal class means but different variances."""
    rng, rows = np.random.default_rng(0), []
    for key in range(400):
        categories = rng.choice(["s", "l", "unknown"]), rng.choice(
            ["a", "b", "unknown"]
        )
        rows.append(
            (
                key,
                rng.normal() * (1 + key % 2 * 9),
                *categories,
                key % 11,
                ["no", "yes"][key % 2],
            )
        )
    schema = "id long, x double, size string, job string, shop long, y string"
    return frame(spark, schema, [*rows, (400, None, "s", "a", 1, "no")])


@pytest.mark.parametrize("classifier", [sx.LDA(), sx.KNN(3)], ids=["lda", "knn"])
def test_pipeline_round_trips_before_and_after_fitting(
    spark, table, tmp_path, classifier
):
    stages = [sx.PrepareTable(SPEC, ["id"], seed=5), sx.AsEstimator(classifier, "id")]
    Pipeline(stages=stages).save(f"{tmp_path}/recipe")
    Pipeline.load(f"{tmp_path}/recipe").fit(table).save(f"{tmp_path}/model")
    result = PipelineModel.load(f"{tmp_path}/model").transform(table.drop("y"))
    added_cols = ["label", "features", "prediction", "score", "probability"]
    assert result.columns == [*table.columns[:-1], *added_cols]
    preparation = sx.Preparation.fit(table, SPEC, seed=5)
    dataset = preparation.examples(preparation.transform(table, ["id"]), "id")
    expected = classifier.fit(dataset).predict(dataset)
    assert_rows_equal(
        result.select("id", *added_cols[2:]), expected.select("id", *added_cols[2:])
    )


def test_classifier_grid_search_supports_custom_column_names(table):
    column_params = {"featuresCol": "v.1", "labelCol": "y"}
    prepared_df = (
        sx.PrepareTable(SPEC, ["id"], **column_params).fit(table).transform(table)
    )
    stage = sx.AsEstimator(idCol="id", predictionCol="guess", **column_params)
    grid = ParamGridBuilder().addGrid(stage.classifier, [sx.LDA(), sx.QDA(0.1)])
    tuner = TrainValidationSplit(
        estimator=stage,
        estimatorParamMaps=grid.build(),
        evaluator=BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y"),
        seed=1,
    )
    best = tuner.fit(prepared_df).bestModel
    assert (
        best.getClassifier() == sx.QDA(0.1)
        and "guess" in best.transform(prepared_df).columns
    )


def test_prepared_features_work_with_mllib_estimators(table):
    model = Pipeline(
        stages=[sx.PrepareTable(SPEC, ["id"]), LogisticRegression(maxIter=2)]
    ).fit(table)
    assert (
        model.stages[1].numFeatures
        == len(model.stages[0].preparation.feature_names)
        == 13
    )
    assert model.transform(table).count() == 400


def test_sparse_and_dense_vectors_match(table):
    stages = (sx.PrepareTable(SPEC, ["id"], sparse=sparse) for sparse in (False, True))
    dense, sparse = (
        stage.fit(table).transform(table).orderBy("id").collect() for stage in stages
    )
    assert all(len(row.features.indices) <= 4 for row in sparse)
    assert [list(row.features.toArray()) for row in sparse] == [
        list(row.features) for row in dense
    ]


def test_saving_custom_classifier_model_raises(table, tmp_path):
    prepared_df = sx.PrepareTable(SPEC, ["id"]).fit(table).transform(table)
    model = sx.AsEstimator(sx.FromSummaries(NearestMean()), "id", by=["shop"]).fit(
        prepared_df
    )
    assert model.transform(prepared_df).where("prediction IS NOT NULL").count() == 400
    with pytest.raises(TypeError, match="cannot be saved"):
        model.save(f"{tmp_path}/model")
