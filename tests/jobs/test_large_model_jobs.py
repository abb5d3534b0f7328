"""The jobs whose levels, classes or training rows grow with the data, against dense NumPy."""

import numpy as np
import pandas as pd
import pytest

from separatrix import TableStore, stratified_kfold
from separatrix.plans.contacts.inputs import numeric_examples, read_contacts
from separatrix.plans.contacts.levels import (
    LEVEL_COLUMNS,
    many_level_campaign_scoring,
    many_level_cross_validation,
)
from separatrix.plans.leads import scoring
from separatrix.plans.observations.models import custom_classifier_full_training
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.tables import NUMERIC_COLUMNS


def dense_vectors(tables, contacts, columns):
    """Return the encoded (column, level) pairs and a matrix of numeric then one-hot features."""
    all_contacts = tables.pandas("campaign_contacts")
    levels = [
        (name, level)
        for name in columns
        for level in sorted(set(all_contacts[name].dropna()) - {"unknown"})[1:]
    ]
    x = np.column_stack(
        [brute.vectors(contacts), *(contacts[name] == level for name, level in levels)]
    )
    return levels, x


def test_high_cardinality_scoring_matches_dense_models(spark, tables, tmp_path):
    contacts = tables.contacts()
    levels, x = dense_vectors(tables, contacts, LEVEL_COLUMNS)
    train = x[contacts.label.notna()]
    y = contacts.label.dropna().to_numpy(int)
    bayes = brute.naive_bayes(train, y, x)
    fisher = brute.fisher(train, y, x)
    expected = {
        "contact_id": contacts.contact_id,
        "n_features": x.shape[1],
        "active_indicators": [7 + np.flatnonzero(row[7:]) for row in x],
        "nb_log_odds": bayes.score,
        "nb_prediction": bayes.prediction,
        "fisher_score": fisher.score,
        "fisher_threshold": fisher.threshold,
        "fisher_prediction": fisher.prediction,
    }
    assert_rows_equal(
        many_level_campaign_scoring(spark, tables.dir, str(tmp_path)),
        pd.DataFrame(expected),
    )
    stored = to_pandas(TableStore(spark, str(tmp_path)).read("parameters")).sort_values(
        "position"
    )
    names = [
        f"{name}_{int(level) if name == 'branch_id' else level}"
        for name, level in levels
    ]
    assert stored.feature.tolist() == NUMERIC_COLUMNS + names
    assert np.allclose(stored.fisher_weight, brute.fisher_direction(train, y, 1e-3)[0])
    assert np.allclose(np.stack(stored.nb_means)[:, 1], train[y == 1].mean(axis=0))
    var_smoothing = 1e-9 * train.var(axis=0).max()
    assert np.allclose(
        np.stack(stored.nb_variances)[:, 0], train[y == 0].var(axis=0) + var_smoothing
    )


def test_high_cardinality_cross_validation_matches_dense_models(spark, tables):
    labelled_df = numeric_examples(read_contacts(spark, tables.dir)).labelled().frame
    folds_df = stratified_kfold(labelled_df, "label", "row_id", 5, 42)
    contacts = tables.contacts().merge(
        to_pandas(folds_df.selectExpr("row_id AS contact_id", "fold"))
    )
    y = contacts.label.to_numpy(int)
    test_masks = [(contacts.fold == fold).to_numpy() for fold in range(5)]
    feature_sets = {
        "numbers": (),
        "answers": LEVEL_COLUMNS[:-1],
        "branches": LEVEL_COLUMNS,
    }
    results = many_level_cross_validation(spark, tables.dir).collect()
    assert len({(row.model, row.feature_set) for row in results}) == len(results) == 6
    for row in results:
        _, x = dense_vectors(tables, contacts, feature_sets[row.feature_set])
        classifier = getattr(brute, row.model)
        folds = [
            (y[mask], classifier(x[~mask], y[~mask], x[mask])) for mask in test_masks
        ]
        assert row.accuracies == pytest.approx(
            [np.mean(pred.prediction == y_true) for y_true, pred in folds]
        )
        assert row.auc == pytest.approx(
            np.mean([brute.auc(y_true == 1, pred.score) for y_true, pred in folds])
        )


def test_full_training_matches_reference_for_each_fold(spark, tables):
    rows = tables.observations().dropna(subset="scenario_id")
    rows = rows[rows.label.isin([0, 1]) | rows.label.isna()]
    result = to_pandas(custom_classifier_full_training(spark, tables.dir)).merge(
        rows[["obs_id", "x"]]
    )
    assert (
        len(result) == len(rows) and (result.fold.isna() == result.label.isna()).all()
    )
    for _, scenario_rows in result.groupby("scenario_id"):
        labelled = scenario_rows.dropna(subset="label")
        brute.assert_balanced_folds(labelled.astype({"fold": int}))
        for fold, test in scenario_rows.groupby("fold", dropna=False):
            train = labelled[labelled.fold != fold]
            x_by_class = [
                brute.vectors(train[train.label == label]) for label in (0, 1)
            ]
            assert (test.n_train == len(train)).all()
            if min(map(len, x_by_class)) < 5:
                assert test.score.isna().all() and test.prediction.isna().all()
                continue
            sq_distance0, sq_distance1 = (
                ((brute.vectors(test) - brute.mean(x)) ** 2).sum(axis=1)
                for x in x_by_class
            )
            assert np.allclose(test.score, sq_distance0 - sq_distance1, 1e-7, 1e-9)
            assert (test.prediction == (test.score > 0)).all()


def test_ml_pipeline_scores_match_saved_model(spark, tables):
    saved_model_df = scoring.score_leads_with_saved_model(spark, tables.dir).where(
        "is_scored"
    )
    pipeline_df = scoring.score_leads_with_ml_pipeline(spark, tables.dir)
    assert pipeline_df.count() == saved_model_df.count()
    non_imputed_df = saved_model_df.where("n_imputed = 0").select(pipeline_df.columns)
    assert_rows_equal(
        pipeline_df.join(non_imputed_df, "lead_id", "semi"), non_imputed_df
    )
