"""Test the multiclass jobs on high-dimensional vectors against brute-force reference results."""

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from separatrix import (
    CurveDesign,
    repeated_stratified_kfold,
    replicate_samples,
    stratified_split,
)
from separatrix.operators.neighbours.index import CELL_ROWS_SETTING
from separatrix.plans.accounts import classification, parameters, selection
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.tables import Tables, add_file

MODELS = {
    name: brute.COMPARED_MODELS[name] for name in ("naive_bayes", "lda", "qda", "knn")
}


@pytest.fixture
def accounts(tables):
    pdf = tables.accounts()
    return pdf[pdf.label.notna()].astype({"label": int}), pdf[pdf.label.isna()]


def filter_frequent_classes(spark, labelled):
    pdf = labelled[labelled.groupby("label").label.transform("size") >= 5]
    return pdf, spark.createDataFrame(
        pdf[["account_id", "label"]], "account_id long, label int"
    )


def test_lda_fit_handles_constant_and_collinear_features(spark, tables, accounts):
    x = brute.vectors(accounts[0])
    y = accounts[0].label.to_numpy()
    expected = []
    for label in np.unique(y):
        mean = x[y == label].mean(axis=0)
        weights = brute.lda_precision(x, y) @ (mean - x.mean(axis=0))
        intercept = np.log(np.mean(y == label)) - weights @ (mean + x.mean(axis=0)) / 2
        expected += [
            {
                "label": label,
                "feature_index": j,
                "weight": weight,
                "intercept": intercept,
            }
            for j, weight in enumerate(weights)
        ]
    assert_rows_equal(parameters.lda_fit(spark, tables.dir), expected)


@pytest.mark.parametrize(
    ("job", "model"),
    [(classification.lda_predict, "lda"), (classification.qda_predict, "qda")],
)
def test_discriminant_predictions(spark, tables, accounts, job, model):
    reference = brute.apply(MODELS[model], *accounts)
    expected = accounts[1][["account_id"]].assign(
        prediction=reference.prediction, probability=reference.probability.max(axis=1)
    )
    assert_rows_equal(job(spark, tables.dir), expected)


def test_probabilities_of_all_classes_under_all_models(spark, tables, accounts):
    labelled, unlabelled = accounts
    expected = [
        {
            "account_id": account,
            "model": model,
            "class_label": label,
            "probability": probability,
        }
        for model, classifier in MODELS.items()
        for account, row in zip(
            unlabelled.account_id, brute.apply(classifier, *accounts).probability
        )
        for label, probability in zip(np.unique(labelled.label), row)
    ]
    assert_rows_equal(classification.class_probabilities(spark, tables.dir), expected)


@pytest.mark.parametrize("cell_rows", [100_000, 60], ids=["one cell", "many cells"])
def test_exact_neighbours(spark, tables, accounts, configure, cell_rows):
    configure(CELL_ROWS_SETTING, cell_rows)
    labelled, unlabelled = accounts
    x, expected = brute.vectors(labelled), []
    for account, query in zip(unlabelled.account_id, unlabelled.x):
        for rank, (idx, squared_dist) in enumerate(
            zip(*brute.neighbours(x, query, 5)), start=1
        ):
            expected.append(
                {
                    "account_id": account,
                    "neighbour_rank": rank,
                    "neighbour_id": labelled.account_id.iloc[idx],
                    "neighbour_label": labelled.label.iloc[idx],
                    "distance": np.sqrt(squared_dist),
                }
            )
    assert_rows_equal(classification.knn_neighbours(spark, tables.dir), expected)


def test_neighbour_votes(spark, tables, accounts):
    reference = brute.apply(brute.knn, *accounts)
    vote_share = reference.probability.max(axis=1)
    expected = accounts[1][["account_id"]].assign(
        prediction=reference.prediction,
        votes=np.rint(5 * vote_share),
        probability=vote_share,
    )
    assert_rows_equal(classification.knn_classify(spark, tables.dir), expected)


@pytest.mark.parametrize("cell_rows", [100_000, 200], ids=["one cell", "many cells"])
def test_approximate_knn_has_high_recall(spark, tables, accounts, configure, cell_rows):
    configure(CELL_ROWS_SETTING, cell_rows)
    labelled, unlabelled = (pdf.set_index("account_id") for pdf in accounts)
    result = classification.approx_knn_classify(spark, tables.dir).collect()
    assert sorted(row.account_id for row in result) == list(unlabelled.index)
    x, hits = brute.vectors(labelled), []
    for account, knn_ids, prediction in result:
        exact_distances = brute.neighbours(x, unlabelled.x[account], 5)[1]
        distances = (
            (brute.vectors(labelled.loc[knn_ids]) - unlabelled.x[account]) ** 2
        ).sum(axis=1)
        assert len(set(knn_ids)) == 5
        assert sorted(zip(distances, knn_ids)) == list(zip(distances, knn_ids))
        assert (distances <= 4 * exact_distances).all()
        assert prediction == labelled.label[knn_ids].mode().min()
        hits.extend(distances <= exact_distances[-1])
    assert np.mean(hits) >= 0.95


def test_stratified_kfold_preserves_class_proportions(spark, tables):
    folds = to_pandas(selection.stratified_kfold(spark, tables.dir))
    assert len(folds) == tables.pandas("account_vectors").label.count()
    brute.assert_balanced_folds(folds)


def test_multiclass_holdout(spark, tables, accounts):
    pdf, ids_df = filter_frequent_classes(spark, accounts[0])
    pdf = pdf.merge(to_pandas(stratified_split(ids_df, "label", "account_id")))
    train = pdf[pdf.side == "train"]
    test = pdf[pdf.side == "test"]
    classes, support = np.unique(test.label, return_counts=True)
    expected = []
    for model, classifier in MODELS.items():
        reference = brute.apply(classifier, train, test)
        metrics = brute.metrics(test.label, reference)
        aucs = [
            brute.auc(test.label == c, p)
            for c, p in zip(classes, reference.probability.T)
        ]
        expected.append(
            {"model": model, "n_train": len(train), "n_test": len(test)}
            | {
                name: metrics[name]
                for name in ("accuracy", "precision_weighted", "f1_weighted")
            }
            | {"auc": np.average(aucs, weights=support)}
        )
    # Probabilities close to 1 may round to a tie in one implementation but not the other.
    assert_rows_equal(
        selection.multiclass_holdout_comparison(spark, tables.dir), expected, rel=1e-4
    )


def test_shrinkage_sweep(spark, tables, accounts):
    pdf, ids_df = filter_frequent_classes(spark, accounts[0])
    pdf = pdf.merge(
        to_pandas(repeated_stratified_kfold(ids_df, "label", "account_id", seed=42))
    )
    expected = [{"shrinkage_pct": 0, "n_rows": len(pdf)} | brute.summary([None] * 5)]
    for percent in (1, 10, 50, 90):
        classifier = partial(brute.qda, shrinkage=percent / 100)
        risks = [
            np.mean(
                brute.apply(classifier, pdf[pdf.fold != fold], test).prediction
                != test.label
            )
            for fold, test in pdf.groupby("fold")
        ]
        expected.append(
            {"shrinkage_pct": percent, "n_rows": len(pdf)} | brute.summary(risks)
        )
    best = min(expected[1:], key=lambda row: round(row["mean_risk"], 12))
    expected = [row | {"is_best": row is best} for row in expected]
    assert_rows_equal(selection.qda_shrinkage_sweep(spark, tables.dir), expected)


def test_shrinkage_sweep_lists_all_settings_without_frequent_classes(
    spark, small_tables, tmp_path
):
    subset = add_file(
        tmp_path, "account_vectors", small_tables.arrow("account_vectors")[:4]
    )
    rows = sorted(selection.qda_shrinkage_sweep(spark, subset.dir).collect())
    assert rows == [
        (percent, 0, 5, None, None, False) for percent in (0, 1, 10, 50, 90)
    ]


def test_supports_over_1000_classes(spark, data_root, tmp_path):
    table = Tables(data_root / "sf0.01").arrow("account_vectors")[:2000]
    labels = table["label"].to_pandas()
    labels[labels.dropna().index[:1100]] = range(100, 1200)
    labels[labels.index[labels.isna()][20:]] = 1
    table = table.drop("label").append_column("label", pa.array(labels, pa.int32()))
    tables = add_file(tmp_path, "account_vectors", table)
    pdf = tables.accounts()
    accounts = pdf[pdf.label.notna()].astype({"label": int}), pdf[pdf.label.isna()]
    test_probabilities_of_all_classes_under_all_models(spark, tables, accounts)
    test_discriminant_predictions(
        spark, tables, accounts, classification.lda_predict, "lda"
    )
    test_neighbour_votes(spark, tables, accounts)
    assert (
        parameters.lda_fit(spark, tables.dir).count()
        == 24 * accounts[0].label.nunique()
    )


@pytest.fixture
def samples(spark, accounts):
    """Return learning curve samples keyed by size, each sorted by label and draw number."""
    pdf, ids_df = filter_frequent_classes(spark, accounts[0])
    sampled = to_pandas(
        replicate_samples(ids_df, "account_id", CurveDesign().sizes)
    ).merge(pdf)
    sampled = sampled.rename(columns={"account_id": "row_id"}).sort_values(
        ["label", "draw_no"]
    )
    return {
        n: [rep for _, rep in group.groupby("replicate")]
        for n, group in sampled.groupby("n")
    }


def error(classifier, train, test):
    return np.mean(brute.apply(classifier, train, test).prediction != test.label)


def test_large_k_requires_more_training_data(spark, tables, samples):
    curve = selection.knn_learning_curve(spark, tables.dir)
    risks = to_pandas(curve).pivot(index="k", columns="n", values="mean_risk")
    assert list(risks.index) == [1, 3, 5, 11, 21]
    assert (risks[200] < risks[50]).all() and risks[50].idxmax() == 21
    for k, n in product(risks.index, (50, 200)):
        splits = map(brute.split_in_draw_order, samples[n])
        errors = [error(partial(brute.knn, k=k), train, test) for train, test in splits]
        assert risks[n][k] == pytest.approx(np.mean(errors))


def test_cv_error_decreases_with_sample_size(spark, tables, samples):
    curve = to_pandas(selection.cv_learning_curve(spark, tables.dir))
    risks = curve.pivot(index="model", columns="n", values="mean_risk")
    assert not curve.n_failed.any()
    assert (risks[200] < risks[50]).all()
    for model, n in product(risks.index, (50, 200)):
        errors = [
            brute.sample_cv_risk(MODELS[model], sample, error) for sample in samples[n]
        ]
        assert risks[n][model] == pytest.approx(np.mean(errors))
