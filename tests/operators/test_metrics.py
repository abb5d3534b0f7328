"""Tests for metrics, ROC operators and result formatting."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

import separatrix as sx
from separatrix.operators.results import mark_best
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import frame

SCORED_SCHEMA = "label int, score double"


@pytest.fixture(scope="module")
def eight_rows(spark):
    rows = [(0, s) for s in (0.1, 0.2, 0.4, 0.6, 0.7)] + [
        (1, s) for s in (0.4, 0.7, 0.9)
    ]
    return frame(spark, SCORED_SCHEMA, rows).selectExpr(
        "*", "int(score > 0.5) AS prediction"
    )


@pytest.fixture(scope="module")
def tied_scores():
    """Return heavily tied scores for one large group and many small groups."""
    rng = np.random.default_rng(2)
    group = np.where(rng.random(6000) < 0.5, 0, rng.integers(1, 400, 6000))
    label = (rng.random(6000) < 0.4).astype("int32")
    score = np.round(
        (rng.normal(size=6000) + label * (group % 3 - 1)) * np.where(group, 1, 300)
    )
    return pd.DataFrame({"g": group, "label": label, "score": score})


def test_metrics_match_hand_computed_values(eight_rows):
    expected = {
        "n_rows": 8,
        "tn": 3,
        "fp": 2,
        "fn": 1,
        "tp": 2,
        "accuracy": 0.625,
        "risk": 0.375,
    }
    expected |= {"balanced_accuracy": 0.633333, "precision_weighted": 0.65625}
    expected |= {"recall_weighted": 0.625, "f1_weighted": 0.630952, "auc": 0.8}
    assert_rows_equal(sx.evaluate(eight_rows), [expected], absolute=1e-6)


def test_metrics_match_mllib(spark, tied_scores):
    df = spark.createDataFrame(tied_scores)
    # MLlib ranks -0.0 below 0.0 instead of treating them as tied; adding zero normalizes -0.0 to 0.0.
    normalized_df = df.selectExpr("label", "score + 0D AS score")
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(normalized_df)
    assert sx.roc_auc(df).first().auc == pytest.approx(expected_auc)
    predictions_df = df.selectExpr(
        "int(g % 4) AS label", "int(pmod(score, 3)) AS prediction"
    )
    actual = sx.evaluate(
        predictions_df, ["precision_weighted", "f1_weighted"], classes=range(4)
    ).first()
    mllib_input_df = predictions_df.selectExpr(
        "label", "double(prediction) AS prediction"
    )
    for name, mllib_name in [
        ("precision_weighted", "weightedPrecision"),
        ("f1_weighted", "f1"),
    ]:
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_name)
        assert actual[name] == pytest.approx(evaluator.evaluate(mllib_input_df))


@pytest.mark.usefixtures("many_partitions")
def test_auc_and_thresholds_match_brute_force_across_partitions(spark, tied_scores):
    df = spark.createDataFrame(tied_scores)
    expected_aucs, expected_thresholds = [], []
    for key, group in tied_scores.groupby("g"):
        score = group.score.to_numpy()
        label = group.label.to_numpy()
        n_errors, threshold = brute.best_threshold(score, label)
        expected_aucs.append({"g": key, "auc": brute.auc(label == 1, score)})
        expected_thresholds.append(
            {
                "g": key,
                "n_rows": len(group),
                "threshold": threshold,
                "n_errors": n_errors,
            }
        )
    assert_rows_equal(sx.roc_auc(df, ["g"]).select("g", "auc"), expected_aucs)
    rescaled_df = df.selectExpr("g", "label", "cbrt(score) AS score")
    assert_rows_equal(sx.roc_auc(rescaled_df, ["g"]).select("g", "auc"), expected_aucs)
    assert_rows_equal(sx.min_error_threshold(df, ["g"]), expected_thresholds)


def test_positive_and_negative_zero_scores_tie(spark):
    df = frame(spark, SCORED_SCHEMA, [(0, 0.0), (1, -0.0)])
    assert sx.roc_auc(df).first().auc == sx.approx_roc_auc(df).first().auc == 0.5
    assert sx.roc_curve(df).count() == 1


def test_threshold_separates_adjacent_and_very_large_doubles(spark):
    for low, high in [(1.0, math.nextafter(1.0, 2)), (1.5e308, 1.7e308)]:
        result = sx.min_error_threshold(
            frame(spark, SCORED_SCHEMA, [(0, low), (1, high)])
        ).first()
        assert low < result.threshold <= high and result.n_errors == 0


def test_approximations_are_within_tolerance_at_any_score_scale(spark):
    rng = np.random.default_rng(3)
    label = (rng.random(40_000) < 0.1).astype("int32")
    signal = rng.normal(size=40_000) + 1.5 * label
    scaled_scores = [
        signal,
        1e9 + signal / 1e4,
        np.tanh(9 * signal),
        np.round(signal),
        0 * signal,
    ]
    group_pdfs = (
        pd.DataFrame({"g": g, "label": label, "score": s})
        for g, s in enumerate(scaled_scores)
    )
    df = spark.createDataFrame(pd.concat(group_pdfs))
    assert_rows_equal(
        sx.approx_roc_auc(df, ["g"]), sx.roc_auc(df, ["g"]), absolute=0.002
    )
    min_errors = to_pandas(sx.roc_curve(df, ["g"])).groupby("g").n_errors.min()
    for g, n_rows, threshold, n_errors in sx.approx_min_error_threshold(
        df, ["g"]
    ).collect():
        assert (
            n_errors
            == ((scaled_scores[g] >= threshold) != label).sum()
            <= min_errors[g] + 0.002 * n_rows
        )


def test_single_class_has_null_auc_and_threshold(eight_rows):
    negatives_df = eight_rows.where("label = 0")
    result = sx.evaluate(negatives_df).first()
    assert result.auc is None and result.balanced_accuracy == result.accuracy == 0.6
    assert sx.approx_roc_auc(negatives_df).first().auc is None
    assert sx.approx_min_error_threshold(negatives_df).first().threshold is None


def test_failed_fit_has_null_metrics(eight_rows):
    failed_df = eight_rows.selectExpr(
        "label", "double(NULL) AS score", "int(NULL) AS prediction"
    )
    assert set(sx.evaluate(failed_df).first()) == {8, None}
    assert tuple(sx.accuracy(failed_df).first()) == (8, None)


def test_counts_errors_at_given_thresholds(spark, eight_rows):
    thresholds_df = frame(
        spark, "threshold double", [(0.4,), (0.4,), (0.0,), (2.0,), (None,)]
    )
    counts = sx.errors_at_thresholds(eight_rows, thresholds_df).collect()
    assert counts == [
        (0.4, 2, 1),
        (0.4, 2, 1),
        (0, 5, 0),
        (2, 0, 3),
        (None, None, None),
    ]


def test_risk_summary_skips_failed_runs_and_preserves_ties(spark):
    runs = [
        ("a", 0, 0.1),
        ("a", 1, 0.2),
        ("a", 2, math.nan),
        ("b", 0, 0.15),
        ("c", 0, None),
    ]
    runs_df = frame(spark, "m string, t int, risk double", runs)
    summary_df = sx.risk_summary(runs_df, ["m"], listed_by="t")
    assert sorted(mark_best(summary_df, [], tie_break="m").collect()) == [
        ("a", 3, 1, 0.15, 0.05, [0.1, 0.2, None], True),
        ("b", 1, 0, 0.15, 0, [0.15], False),
        ("c", 1, 1, None, None, [None], False),
    ]


def test_formats_report_line(spark):
    metric_names = [
        "accuracy_mean",
        "accuracy_std",
        "balanced_accuracy",
        "f1_weighted",
        "auc",
    ]
    schema = ", ".join(["model string", *(f"{name} double" for name in metric_names)])
    report_df = sx.format_report(
        frame(spark, schema, [("50% é", 0.91249, 1e-17, 0.64, 0.9996, None)])
    )
    assert (
        report_df.first().report
        == "50% é | Acc=0.912±0.000 | BAcc=0.640 | F1w=1.000 | AUC=nan"
    )


def test_tagged_union_sorts_with_nulls_last(spark):
    dfs_by_tag = {
        "x": frame(spark, "n int", [(None,), (2,)]),
        "y": frame(spark, "n int", [(1,)]),
    }
    sorted_df = sx.sort_results(sx.union_tagged(dfs_by_tag, "from"), ["n"])
    assert sorted_df.collect() == [("y", 1), ("x", 2), ("x", None)]
