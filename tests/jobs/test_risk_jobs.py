"""Tests for resampling jobs. Each reproduces the job's samples and recomputes its metrics."""

from fractions import Fraction
from functools import partial
from statistics import pvariance

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from separatrix import (
    TableStore,
    repeated_stratified_kfold,
    stratified_kfold,
    stratified_split,
)
from separatrix.operators.sampling import (
    repeated_stratified_split,
    repeated_training_sample,
)
from separatrix.operators.small_samples import CurveDesign
from separatrix.plans.observations import curves, models, risk, sampling
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.tables import add_file

DESIGN = CurveDesign(sizes=(50, 100), replicates=3)


def valid_observations(spark, tables, group_key):
    """Return valid observations and a Spark DataFrame of their IDs, group keys and labels."""
    rows = (
        brute.filter_binary_labels(tables.observations())
        .dropna(subset=group_key)
        .astype({group_key: int})
    )
    schema = f"obs_id long, {group_key} long, label int"
    return rows, spark.createDataFrame(rows[["obs_id", group_key, "label"]], schema)


def replicate_risks(classifier, rows):
    return [
        brute.risk(classifier, rows[~is_test], rows[is_test])
        for is_test in np.stack(rows.held_out).T
    ]


def fold_risks(classifier, rows):
    return [
        brute.risk(classifier, rows[rows.fold != fold], test)
        for fold, test in rows.groupby("fold")
    ]


def test_holdout_risk(spark, tables):
    rows, ids_df = valid_observations(spark, tables, "scenario_id")
    splits_df = repeated_stratified_split(
        ids_df, "label", "obs_id", 4, by=["scenario_id"]
    )
    rows = rows.merge(to_pandas(splits_df))
    expected = []
    for scenario, scenario_rows in rows.groupby("scenario_id"):
        for model, classifier in brute.RISK_MODELS.items():
            risks = replicate_risks(classifier, scenario_rows)
            base_row = {
                "scenario_id": scenario,
                "model": model,
                "n_test": -(-3 * len(scenario_rows) // 10),
            }
            expected.append(base_row | {"risks": risks} | brute.summary(risks))
    assert_rows_equal(risk.holdout_risk(spark, tables.dir, replicates=4), expected)


def test_knn_k_sweep(spark, tables):
    rows, ids_df = valid_observations(spark, tables, "scenario_id")
    splits_df = repeated_stratified_split(
        ids_df, "label", "obs_id", 2, by=["scenario_id"]
    )
    rows = rows.merge(to_pandas(splits_df))
    expected = []
    for scenario, scenario_rows in rows.groupby("scenario_id"):
        candidates = []
        for k in (k for k in (1, 3, 5, 11, 21) if k <= 7 * len(scenario_rows) // 10):
            risks = []
            for is_test in np.stack(scenario_rows.held_out).T:
                predicted = brute.apply(
                    partial(brute.knn, k=k),
                    scenario_rows[~is_test],
                    scenario_rows[is_test],
                )
                risks.append(
                    np.mean(predicted.prediction != scenario_rows.label[is_test])
                )
            base_row = {"scenario_id": scenario, "k": k, "n_test": is_test.sum()}
            candidates.append(
                base_row | {"mean_risk": np.mean(risks), "std_risk": np.std(risks)}
            )
        best = min(
            candidates, key=lambda row: round(row["mean_risk"], 12), default=None
        )
        expected += [row | {"is_best": row is best} for row in candidates]
    assert_rows_equal(risk.knn_k_sweep(spark, tables.dir, replicates=2), expected)


def test_cv_risk_by_cohort(spark, tables):
    rows, ids_df = valid_observations(spark, tables, "cohort_id")
    folds_df = repeated_stratified_kfold(
        ids_df, "label", "obs_id", seed=42, by=["cohort_id"]
    )
    expected = []
    for cohort, cohort_rows in rows.merge(to_pandas(folds_df)).groupby("cohort_id"):
        if len(cohort_rows) < 5:
            continue
        risks = {
            model: fold_risks(classifier, cohort_rows)
            for model, classifier in brute.RISK_MODELS.items()
        }
        means = pd.DataFrame(risks, dtype=float).mean()
        expected += [
            {
                "cohort_id": cohort,
                "model": model,
                "n_rows": len(cohort_rows),
                "fold_risks": risks[model],
            }
            | {"cv_risk": mean, "is_best": mean <= means.min() + 1e-9}
            for model, mean in means.items()
        ]
    assert_rows_equal(risk.cv_risk_by_cohort(spark, tables.dir), expected)


def test_classifies_each_cohort_with_refitted_best_model(spark, tables, tmp_path):
    risks = to_pandas(risk.cv_risk_by_cohort(spark, tables.dir))
    risks = risks.pivot(index="cohort_id", columns="model", values="cv_risk")[
        list(brute.RISK_MODELS)
    ]
    rows, expected = tables.observations(), []
    for cohort, unlabelled_rows in rows[rows.label.isna()].groupby("cohort_id"):
        train = brute.filter_binary_labels(rows[rows.cohort_id == cohort])
        cohort_risks = risks.reindex([cohort]).iloc[0]
        outputs = {
            m: brute.apply(brute.RISK_MODELS[m], train, unlabelled_rows)
            for m in cohort_risks.dropna().index
        }
        candidates = cohort_risks[[name for name, output in outputs.items() if output]]
        best_model = next(
            iter(candidates.index[candidates <= candidates.min() + 1e-9]), None
        )
        predictions = (
            outputs[best_model].prediction
            if best_model
            else [None] * len(unlabelled_rows)
        )
        expected += [
            {"obs_id": obs_id, "cohort_id": cohort, "cv_risks": list(cohort_risks)}
            | {"model": best_model, "prediction": prediction}
            for obs_id, prediction in zip(unlabelled_rows.obs_id, predictions)
        ]
    assert_rows_equal(
        models.classify_with_best_model(spark, tables.dir, str(tmp_path)), expected
    )
    assert read_published_table(spark, tmp_path, "choices").model.nunique() == 4

    unlabelled = tables.arrow("observations").filter(pc.field("label").is_null())
    input_tables = add_file(tmp_path / "feed", "observations", unlabelled)
    assert_rows_equal(
        models.classify_observations(spark, input_tables.dir, str(tmp_path)), expected
    )


def test_repeated_cross_validation_lists_all_folds_of_all_repeats(spark, small_tables):
    rows, ids_df = valid_observations(spark, small_tables, "scenario_id")
    folds_df = repeated_stratified_kfold(
        ids_df, "label", "obs_id", n_repeats=2, by=["scenario_id"]
    )
    rows = rows.merge(to_pandas(folds_df))
    for result in risk.cv_risk(spark, small_tables.dir).collect():
        repeats = rows[rows.scenario_id == result.scenario_id].groupby("repeat_no")
        risks = [
            r
            for _, repeat_rows in repeats
            for r in fold_risks(brute.RISK_MODELS[result.model], repeat_rows)
        ]
        assert result.risks == pytest.approx(risks)
        assert result.n_rows == repeats.size()[0]


def test_model_comparison_matches_reference_metrics(spark, small_tables):
    rows, ids_df = valid_observations(spark, small_tables, "scenario_id")
    rows = rows.merge(
        to_pandas(stratified_split(ids_df, "label", "obs_id", by=["scenario_id"]))
    )
    scenario_rows = rows[rows.scenario_id == rows.scenario_id.mode()[0]]
    train = scenario_rows[scenario_rows.side == "train"]
    test = scenario_rows[scenario_rows.side == "test"]
    result = to_pandas(risk.model_comparison(spark, small_tables.dir))
    result = result.set_index(["scenario_id", "model"])
    for model, classifier in brute.COMPARED_MODELS.items():
        expected = brute.metrics(test.label, brute.apply(classifier, train, test))
        actual = result.loc[scenario_rows.scenario_id.iloc[0], model].drop("n_test")
        assert actual.to_dict() == pytest.approx(
            {name: expected[name] for name in actual.index}
        )


def test_cross_validate_matches_reference_fold_risks(spark, small_tables):
    rows, ids_df = valid_observations(spark, small_tables, "scenario_id")
    rows = rows.merge(
        to_pandas(stratified_kfold(ids_df, "label", "obs_id", by=["scenario_id"]))
    )
    largest_scenario = rows.scenario_id.mode()[0]
    result = to_pandas(risk.cross_validate(spark, small_tables.dir)).set_index(
        ["scenario_id", "model"]
    )
    for model, classifier in brute.COMPARED_MODELS.items():
        risks = fold_risks(classifier, rows[rows.scenario_id == largest_scenario])
        assert 1 - result.accuracies[largest_scenario, model] == pytest.approx(risks)


def test_adds_replicates_until_estimate_converges(spark, tables):
    rows, ids_df = valid_observations(spark, tables, "cohort_id")
    result = to_pandas(risk.holdout_risk_until_stable(spark, tables.dir)).set_index(
        "cohort_id"
    )
    class_counts = pd.crosstab(rows.cohort_id, rows.label)
    assert result.n_rows.sort_index().equals(
        class_counts[class_counts.min(axis=1) >= 5].sum(axis=1)
    )
    for row in result.itertuples():
        exact_risks = [
            Fraction(value).limit_denominator(row.n_rows) for value in row.risks
        ]
        variances = [
            pvariance(exact_risks[:n]) / n for n in range(20, len(exact_risks) + 1, 20)
        ]
        converged_by_round = [
            variance <= Fraction("0.005") ** 2 for variance in variances
        ]
        assert converged_by_round == [False] * (row.n_rounds - 1) + [row.converged]
        assert len(exact_risks) == 20 * row.n_rounds and (
            row.converged or row.n_rounds == 10
        )
        assert row.mean_risk == pytest.approx(np.mean(row.risks))
        assert row.std_error == pytest.approx(variances[-1] ** 0.5)
    second_round_df = ids_df.selectExpr("*", "2 AS step")
    splits_df = repeated_stratified_split(
        second_round_df, "label", "obs_id", 20, by=["cohort_id", "step"]
    )
    rows = rows.merge(to_pandas(splits_df))
    for cohort in result.index[result.n_rounds >= 2][:10]:
        risks = replicate_risks(brute.lda, rows[rows.cohort_id == cohort])
        assert result.risks[cohort][20:40] == pytest.approx(risks)


@pytest.fixture
def samples(spark, tables):
    """Return the samples used for the scenario curves, sorted by label and draw number."""
    sampled = to_pandas(
        sampling.replicate_samples(spark, tables.dir, DESIGN.sizes, DESIGN.replicates)
    )
    sampled["row_id"] = sampled.obs_id
    return sampled.merge(tables.observations()[["obs_id", "x"]]).sort_values(
        ["label", "draw_no"]
    )


def curve_points(samples, risk_fn):
    for (scenario, n), replicates in samples.groupby(["scenario_id", "n"]):
        for model, classifier in brute.RISK_MODELS.items():
            risks = [
                risk_fn(classifier, rows) for _, rows in replicates.groupby("replicate")
            ]
            yield {"scenario_id": scenario, "model": model, "n": n} | brute.summary(
                risks
            )


def read_published_table(spark, output_dir, table_name):
    return pq.read_table(
        TableStore(spark, str(output_dir)).location(table_name)
    ).to_pandas()


def assert_sorted(table, keys):
    assert len(table) and table[keys].equals(
        table[keys].sort_values(keys, ignore_index=True)
    )


def test_skips_folds_where_custom_classifier_raises(spark, tables, samples, tmp_path):
    def nearest_centroid(x, y, x_test):
        if min(np.bincount(y)) >= 5:
            sq_dist_0, sq_dist_1 = (
                ((x_test - x[y == c].mean(axis=0)) ** 2).sum(axis=1) for c in (0, 1)
            )
            return brute.Predictions((sq_dist_1 < sq_dist_0).astype(int), None)

    builtin_models = {
        name: brute.RISK_MODELS[name] for name in ("naive_bayes", "lda", "qda")
    }
    expected = []
    for (scenario, n), replicates in samples.groupby(["scenario_id", "n"]):
        cv_samples = [
            rows.assign(fold=np.arange(n) % 5)
            for _, rows in replicates.groupby("replicate")
        ]
        for model, classifier in (
            builtin_models | {"nearest_centroid": nearest_centroid}
        ).items():
            runs = [brute.summary(fold_risks(classifier, rows)) for rows in cv_samples]
            summary = brute.summary([run["mean_risk"] for run in runs])
            expected.append(
                {"scenario_id": scenario, "model": model, "n": n}
                | {"n_failed_folds": sum(run["n_failed"] for run in runs)}
                | {name: summary[name] for name in ("mean_risk", "std_risk")}
            )
    result = curves.custom_classifier_risk_curve(
        spark, tables.dir, str(tmp_path), DESIGN
    )
    assert_rows_equal(result, expected)
    failures = (
        read_published_table(spark, tmp_path, "cv_risk_curves")
        .groupby("model")
        .n_failed_folds.sum()
    )
    assert failures.nearest_centroid > failures.lda


def test_cohort_curves_cover_sample_sizes_up_to_cohort_size(spark, tables, tmp_path):
    curves.risk_curves_by_cohort(spark, tables.dir, str(tmp_path))
    table = read_published_table(spark, tmp_path, "cohort_curves")
    assert_sorted(table, ["cohort_id", "method", "model", "n"])
    cohort_sizes = brute.filter_binary_labels(
        tables.observations()
    ).cohort_id.value_counts()
    expected_counts = {
        (c, n): 8
        for c, size in cohort_sizes.items()
        for n in (50, 100, 200, 500)
        if n <= size
    }
    assert table.groupby(["cohort_id", "n"]).size().to_dict() == expected_counts
    assert table.mean_risk.isna().equals(table.n_failed == 20)
    risk_by_method = table.pivot(
        index=["cohort_id", "model", "n"], columns="method", values="mean_risk"
    )
    assert abs((risk_by_method.holdout - risk_by_method.cv).mean()) < 0.01
