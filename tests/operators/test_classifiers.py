"""Tests for classifiers, covering hand-computed values, degenerate groups and both scoring paths."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler

from separatrix import (
    KNN,
    LDA,
    QDA,
    AsEstimator,
    Examples,
    Fisher,
    FromEstimator,
    GaussianNB,
    MinErrorFisher,
    Rules,
    TableStore,
    class_moments,
    fit_rules,
)
from separatrix.operators import blocks
from separatrix.operators.classifiers import scoring
from separatrix.operators.lookup import BROADCAST_BYTES_SETTING
from separatrix.operators.validation import RISK_MODELS
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import (
    column,
    examples,
    frame,
    make_gaussian_classes,
    get_physical_plan,
)

POINTS = [
    (0, 0),
    (1, 0),
    (0, 1),
    (2, 1),
    (1, 2),
    (2, 2),
    (1, 1),
    (3, 2),
    (3, 4),
    (5, 5),
]
LABELS = [0] * 6 + [1] * 4
NEW_POINTS = [(0, 0.5), (2.5, 2), (4, 4)]


@pytest.fixture(scope="module")
def ten_points(spark):
    return examples(spark, POINTS, LABELS)


@pytest.mark.parametrize(
    ("classifier", "scores"),
    [
        (GaussianNB(), [-4.178149, 0.559351, 11.434351]),
        (LDA(), [-2.993700, 0.065123, 2.418064]),
        (QDA(), [-2.310132, 0.163827, 6.252368]),
        (QDA(shrinkage=0.1), [-2.333179, 0.185133, 6.371074]),
        (KNN(3), [0, 1 / 3, 1]),
        (Fisher(), [0.081305, 1.407597, 2.382244]),
    ],
    ids=repr,
)
def test_scores_match_hand_computed_values(spark, ten_points, classifier, scores):
    predictions = classifier.fit(ten_points).predict(examples(spark, NEW_POINTS))
    assert column(predictions, "score") == pytest.approx(scores, abs=1e-6)


@pytest.mark.parametrize(
    ("classifier", "threshold"),
    [
        (Fisher(priors=None), 1.191122),
        (Fisher(priors="equal"), 1.191122),
        (Fisher(), 1.362499),
        (Fisher(priors=0.6, cost_fn=5), 0.682241),
        (MinErrorFisher(), 1.407942),
    ],
    ids=repr,
)
def test_thresholds_match_hand_computed_values(ten_points, classifier, threshold):
    params = classifier.fit(ten_points).parameters().first()
    assert params.threshold == pytest.approx(threshold, abs=1e-6)


def test_score_at_threshold_is_positive_only_for_min_error_fisher(spark):
    train = examples(spark, [[-2], [-1], [0], [0], [1], [2]], [0, 0, 0, 1, 1, 1])
    rules = fit_rules(
        {"priors": Fisher(), "errors": MinErrorFisher(), "lda": LDA()}, train
    )
    predictions = rules.predict_each(examples(spark, [[0]])).collect()
    assert {row.model: row.prediction for row in predictions} == {
        "priors": 0,
        "errors": 1,
        "lda": 0,
    }


def test_fit_failures_are_isolated_to_degenerate_groups(spark):
    square = [(0, 0), (2, 0), (0, 2), (2, 2)]
    all_but_qda = {"naive_bayes", "lda", "fisher"}
    groups = {
        "sound": (POINTS, LABELS, {"naive_bayes", "lda", "qda", "fisher"}),
        "one class": (POINTS, [0] * 10, set()),
        "a lone row": (POINTS, [0] * 9 + [1], set()),
        "no labels": (POINTS, [None] * 10, set()),
        "constant": ([(a, 0.1) for a, _ in POINTS], LABELS, all_but_qda),
        "copied": ([(a, a) for a, _ in POINTS], LABELS, all_but_qda),
        "huge copy": ([(a * 1e9,) * 2 for a, _ in POINTS], LABELS, all_but_qda),
        "equal means": (square * 2, [0] * 4 + [1] * 4, {"naive_bayes", "lda", "qda"}),
        "all equal": ([(0.1, 0.7)] * 10, LABELS, {"lda"}),
        "overflowing": ([(1e200, 0), *POINTS[1:]], LABELS, set()),
    }
    x, y, group = zip(
        *(
            (point, label, group_id)
            for group_id, (points, labels, _) in enumerate(groups.values())
            for point, label in zip(points, labels)
        )
    )
    dataset = examples(spark, x, y, group)
    rules = fit_rules(RISK_MODELS, dataset)
    predictions = to_pandas(rules.predict_each(dataset))
    assert len(predictions) == 4 * len(x)
    assert column(rules.parameters("fisher"), "counts", "g")[-1] == [6, 4]
    for group_id, (name, (_, _, expected)) in enumerate(groups.items()):
        group_predictions = predictions[
            (predictions.g == group_id) & predictions.prediction.notna()
        ]
        assert set(group_predictions.model) == expected, name
        assert np.isfinite(group_predictions.score).all(), name


def test_codegen_and_matrix_scoring_match(spark, monkeypatch, configure):
    x, y = make_gaussian_classes(300, width=4)
    group = np.arange(300) % 4
    y[group == 2] = 0
    dataset = examples(spark, x, y, group)
    rules = fit_rules({**RISK_MODELS, "priors": Fisher()}, dataset.where("g < 3"))
    monkeypatch.setattr(scoring, "MAX_NATIVE_TERMS", 10_000)
    native_df = rules.predict_each(dataset)
    monkeypatch.setattr(scoring, "MAX_NATIVE_TERMS", 0)
    assert_rows_equal(rules.predict_each(dataset), native_df)
    configure(BROADCAST_BYTES_SETTING, 10)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 20)
    assert_rows_equal(rules.predict_each(dataset), native_df)


def test_ungrouped_model_above_size_limit_is_not_broadcast(spark, configure):
    x, y = make_gaussian_classes(300, width=8)
    dataset = examples(spark, x, y + (x[:, 0] > 2), classes=(0, 1, 2))
    rules = QDA().fit(dataset)
    broadcast_predictions = rules.predict(dataset)
    configure(BROADCAST_BYTES_SETTING, 10)
    assert "CoGroups" in get_physical_plan(rules.predict(dataset))
    assert_rows_equal(rules.predict(dataset), broadcast_predictions)


def test_probabilities_are_finite_for_extreme_outlier(spark, ten_points):
    rules = fit_rules({"nb": GaussianNB(), "lda": LDA(), "qda": QDA()}, ten_points)
    for row in rules.predict_each(examples(spark, [(1e6, 1e6)])).collect():
        assert row.probability == [0, 1] and np.isfinite(row.score)


def test_naive_bayes_matches_mllib(spark):
    x, y = make_gaussian_classes(300)
    dataset = examples(spark, x, 3 + 2 * y + 4 * (x[:, 0] > 2), classes=(3, 5, 7, 9))
    actual = GaussianNB().fit(dataset).predict(dataset)
    expected = (
        FromEstimator(NaiveBayes(modelType="gaussian")).fit(dataset).predict(dataset)
    )
    assert_rows_equal(actual, expected, absolute=1e-6)


def test_classifier_works_as_final_pipeline_stage(spark, ten_points):
    df = ten_points.frame.selectExpr(
        "row_id", "features[0] AS a", "features[1] AS b", "label"
    )
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    pipeline_model = Pipeline(stages=[assembler, AsEstimator(LDA(), "row_id")]).fit(df)
    result = pipeline_model.transform(df.drop("label"))
    assert result.columns == [
        "row_id",
        "a",
        "b",
        "features",
        "prediction",
        "score",
        "probability",
    ]
    expected = LDA().fit(ten_points).predict(ten_points).drop("label")
    assert_rows_equal(result.drop("a", "b", "features"), expected)


def test_identical_high_dimensional_vectors_get_identical_predictions(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    x, y = make_gaussian_classes(300, width=24, shift=0.2)
    rules = fit_rules(
        {"nb": GaussianNB(), "lda": LDA(), "qda": QDA(0.1)}, examples(spark, x, y)
    )
    predictions = rules.predict_each(examples(spark, [x[0]] * 301))
    assert predictions.drop("row_id").distinct().count() == 3


def test_predictions_match_after_save_and_load(spark, ten_points, tmp_path):
    rules = fit_rules({"a": QDA(shrinkage=0.2), "A": MinErrorFisher()}, ten_points)
    rules.save(TableStore(spark, str(tmp_path)), "rules")
    loaded = Rules.load(TableStore(spark, str(tmp_path)), "rules")
    assert loaded.classifiers == rules.classifiers
    assert_rows_equal(loaded.predict_each(ten_points), rules.predict_each(ten_points))


def test_invalid_usage_raises_value_error(spark, ten_points):
    with pytest.raises(ValueError, match="cannot be fitted"):
        Fisher().fit(ten_points.where("label = 0")).require_fitted()
    with pytest.raises(ValueError, match="cannot be fitted"):
        LDA().fit(ten_points.where("false")).require_fitted()
    with pytest.raises(ValueError, match="two classes"):
        Fisher().fit(examples(spark, POINTS, LABELS, classes=(0, 1, 2)))
    with pytest.raises(ValueError, match="2 features"):
        LDA().fit(ten_points).predict(examples(spark, [[1]]))
    with pytest.raises(ValueError, match="rename the columns"):
        Examples.from_columns(
            frame(spark, "x int, Model int", []), ["x"], None, "x", by=["Model"]
        )
    with pytest.raises(ValueError, match="training rows"):
        MinErrorFisher().fit_moments(class_moments(ten_points))
    for invalid_kwargs in ({"priors": 1.0}, {"priors": "even"}, {"cost_fp": 0}):
        with pytest.raises(ValueError, match="must be"):
            Fisher(**invalid_kwargs)


def test_from_vectors_drops_malformed_and_non_finite_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1, 2, 3],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [-np.inf, 1],
    ]
    df = frame(
        spark, "id int, v array<float>", list(enumerate([[1, -2], *invalid_vectors]))
    )
    assert column(Examples.from_vectors(df, "v", 2, None, "id").frame, "features") == [
        [1, -2]
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(-4, 4), min_size=1, max_size=12)] * 2)
def test_pooled_sample_threshold_matches_brute_force(negatives, positives):
    scores = np.array(negatives + positives, float)
    class_indices = np.array([0] * len(negatives) + [1] * len(positives))
    rule = {"weights": np.ones((1, 1))}
    tuned = MinErrorFisher().tune_samples(
        rule, scores[None, :, None], class_indices[None]
    )
    assert tuned["threshold"] == brute.best_threshold(scores, class_indices)[1]
