"""Test the campaign data preparation and lead scoring jobs."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from separatrix import TableStore
from separatrix.plans.contacts import preparation
from separatrix.plans.contacts.inputs import EDUCATION_LEVELS
from separatrix.plans.leads import scoring
from tests import brute
from tests.compare import assert_rows_equal, to_pandas
from tests.tables import NUMERIC_COLUMNS, add_file

FLAGS = ["in_default", "housing", "loan"]
NOMINALS = ["job", "marital", "contact", "contact_month", "day_of_week", "poutcome"]
STRING_COLUMNS = ["education", *FLAGS, *NOMINALS]


def codable(rows):
    is_valid = np.isfinite(rows[NUMERIC_COLUMNS].to_numpy(float)).all(axis=1)
    is_valid &= rows[FLAGS].isin(["yes", "no", "unknown"]).all(axis=1)
    is_valid &= rows.education.isin([*EDUCATION_LEVELS, "unknown"])
    return (
        rows[is_valid & rows.y.isin(["yes", "no"])] if "y" in rows else rows[is_valid]
    )


def encode(rows, training):
    """Encode rows as feature vectors, with NaN for entries derived from an "unknown" value."""
    codes = {level: code for code, level in enumerate(EDUCATION_LEVELS)} | {
        "no": 0,
        "yes": 1,
    }
    columns = [rows[name] for name in NUMERIC_COLUMNS]
    columns += [rows[name].map(codes) for name in ["education", *FLAGS]]
    for name in NOMINALS:
        for level in sorted(set(training[name].dropna()) - {"unknown"})[1:]:
            columns.append((rows[name] == level).where(rows[name] != "unknown"))
    return np.column_stack(columns).astype(float)


def read_stored_table(spark, store_dir, name):
    rows = to_pandas(TableStore(spark, str(store_dir)).read(name))
    return rows.rename(columns={"features": "x"}).sort_values(rows.columns[0])


def test_preparation_preserves_known_values(spark, tables, tmp_path):
    contacts = tables.pandas("campaign_contacts").sort_values("contact_id")
    valid_contacts = codable(contacts)
    result = preparation.campaign_prepare(spark, tables.dir, str(tmp_path))
    rows = to_pandas(result).sort_values("contact_id")
    features = np.stack(rows.features)
    expected = encode(valid_contacts, valid_contacts)
    assert list(rows.contact_id) == list(valid_contacts.contact_id)
    assert list(rows.label) == list(valid_contacts.y == "yes")
    assert list(rows.n_imputed) == list(
        (valid_contacts[STRING_COLUMNS] == "unknown").sum(axis=1)
    )
    assert np.isfinite(features).all()
    assert ((features == expected) | np.isnan(expected)).all()
    assert set(rows.n_features) == {
        len(read_stored_table(spark, tmp_path, "feature_names"))
    }
    assert len(read_stored_table(spark, tmp_path, "quarantine")) == len(contacts) - len(
        valid_contacts
    )
    assert_rows_equal(preparation.prepare_table(spark, tables.dir), result)


def test_imputation_preserves_distribution_of_known_values(spark, tables):
    before = tables.pandas("campaign_contacts").set_index("contact_id")
    after = to_pandas(preparation.impute_proportional(spark, tables.dir)).set_index(
        "contact_id"
    )
    after = after.loc[before.index]
    for name in [*STRING_COLUMNS, "y"]:
        is_unknown = before[name] == "unknown"
        assert before[name][~is_unknown].equals(after[name][~is_unknown])
        proportions = before[name][~is_unknown].value_counts(normalize=True)
        imputed_counts = (
            after[name][is_unknown]
            .value_counts()
            .reindex(proportions.index, fill_value=0)
        )
        expected = proportions * is_unknown.sum()
        assert imputed_counts.sum() == is_unknown.sum()
        assert (
            abs(imputed_counts - expected)
            <= 5 * np.sqrt(expected * (1 - proportions)) + 3
        ).all()


def test_one_hot_encoding_matches_pandas(spark, tables):
    rows = tables.pandas("campaign_contacts")[["contact_id", *NOMINALS]]
    expected = pd.get_dummies(rows.mask(rows == "unknown"), drop_first=True, dtype=int)
    result = preparation.one_hot(spark, tables.dir)
    assert [name.rstrip("_") for name in result.columns] == [
        name.rstrip("_") for name in expected
    ]
    assert_rows_equal(result.toDF(*expected), expected)


def test_flat_table_columns_match_prepared_features(spark, tables, tmp_path):
    result = preparation.campaign_flat_table(spark, tables.dir, str(tmp_path))
    valid_contacts = codable(tables.pandas("campaign_contacts"))
    levels = {
        name: sorted(set(valid_contacts[name].dropna()) - {"unknown"})[1:]
        for name in NOMINALS
    }
    names = np.array(
        [f"{name}_{level}" for name in NOMINALS for level in levels[name]], object
    )
    prepared = to_pandas(preparation.prepare_table(spark, tables.dir)).sort_values(
        "contact_id"
    )
    dense_features, indicators = np.hsplit(np.stack(prepared.features), [11])
    expected = pd.DataFrame(
        dense_features, prepared.index, [*NUMERIC_COLUMNS, "education", *FLAGS]
    ).assign(
        contact_id=prepared.contact_id,
        y=prepared.label,
        n_indicators=len(names),
        indicators=[list(names[row == 1]) for row in indicators],
    )
    leading_cols = ["contact_id", "age", "education", *FLAGS, *NUMERIC_COLUMNS[1:], "y"]
    assert_rows_equal(result, expected[[*leading_cols, "n_indicators", "indicators"]])

    flat_table = read_stored_table(spark, tmp_path, "flat_table")
    stored_names = (
        read_stored_table(spark, tmp_path, "indicator_names")
        .set_index("original_name")
        .stored_name
    )
    assert list(flat_table) == [*leading_cols, *stored_names[names]]
    assert (flat_table[stored_names[names]].to_numpy() == indicators).all()


def test_split_is_exact_and_independent_of_id_order(spark, tables):
    rows = to_pandas(preparation.stratified_split(spark, tables.dir)).sort_values(
        "contact_id"
    )
    assert len(rows) == tables.pandas("campaign_contacts").y.isin(["yes", "no"]).sum()
    brute.assert_exact_split(rows)
    for chunk in np.array_split((rows.side == "test").to_numpy(), 4):
        assert abs(chunk.sum() - 0.3 * len(chunk)) <= 2 * np.sqrt(len(chunk))


def test_scores_leads_from_saved_model_without_training_data(spark, tables, tmp_path):
    model_dir = str(tmp_path / "model")
    output_dir = tmp_path / "output"
    scoring.train_lead_model(spark, tables.dir, model_dir)
    leads_only = add_file(
        tmp_path / "feed", "campaign_leads", tables.arrow("campaign_leads")
    )
    result = to_pandas(
        scoring.score_current_leads(spark, leads_only.dir, model_dir, str(output_dir))
    )
    result = result.set_index("lead_id").sort_index()

    feed = tables.pandas("campaign_leads").sort_values(["lead_id", "revision"])
    latest = feed.drop_duplicates("lead_id", keep="last").set_index("lead_id")
    valid_leads = codable(latest)
    assert result.revision.equals(latest.revision)
    assert list(result.index[result.is_scored]) == list(valid_leads.index)
    assert (
        result[~result.is_scored][["n_imputed", "log_odds", "prediction"]]
        .isna()
        .all(axis=None)
    )
    assert len(read_stored_table(spark, output_dir, "quarantine")) == len(latest) - len(
        valid_leads
    )

    training = to_pandas(preparation.prepare_table(spark, tables.dir))
    complete_leads = valid_leads[(valid_leads[STRING_COLUMNS] != "unknown").all(axis=1)]
    encoded = encode(complete_leads, codable(tables.pandas("campaign_contacts")))
    predictions = brute.lda(
        np.stack(training.features), training.label.to_numpy(), encoded
    )
    assert list(result.index[result.n_imputed == 0]) == list(complete_leads.index)
    assert np.allclose(result.log_odds[complete_leads.index], predictions.score)
    assert list(result.prediction[complete_leads.index]) == list(predictions.prediction)
