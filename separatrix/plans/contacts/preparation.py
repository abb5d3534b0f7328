"""Clean and encode the campaign table, as individual steps or as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import array, literal_array, project
from separatrix.operators import encoding, imputation, preparation, sampling
from separatrix.operators.categories import Categories
from separatrix.operators.preparation import Preparation
from separatrix.operators.profiling import string_columns
from separatrix.plans.contacts.inputs import (
    CAMPAIGN_SPEC,
    EDUCATION_LEVELS,
    read_contacts,
)
from separatrix.session import run_concurrently
from separatrix.sources.store import TableStore


def campaign_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 11
) -> DataFrame:
    """Publish the model-ready ``prepared`` table, its feature names and the quarantined rows."""
    store = TableStore.open(spark, output_dir, "campaign_prepare")
    contacts_df = read_contacts(spark, data_dir)
    preprocessor = publish_preparation(contacts_df, store, seed)
    return store.write("prepared", preprocessor.transform(contacts_df, ["contact_id"]))


def campaign_flat_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 11
) -> DataFrame:
    """Publish the model-ready contacts as ``flat_table``, with one named column per feature.

    ``indicator_names`` maps each indicator to its column name, which differs when names collide
    case-insensitively. The returned DataFrame has a fixed schema: the indicator columns are
    replaced by their count (``n_indicators``) and the names of those set to 1 (``indicators``).
    """
    store = TableStore.open(spark, output_dir, "campaign_flat_table")
    contacts_df = read_contacts(spark, data_dir)
    preprocessor = publish_preparation(contacts_df, store, seed)
    flat_df = store.write(
        "flat_table", preprocessor.flatten(contacts_df, ["contact_id"])
    )

    indicator_names = preprocessor.encoder.names
    base_cols = flat_df.columns[: len(flat_df.columns) - len(indicator_names)]
    original_names, stored_names = (
        literal_array(n, "string")
        for n in (indicator_names, flat_df.columns[len(base_cols) :])
    )
    mapping_expr = f"inline(arrays_zip({original_names}, {stored_names})) AS (original_name, stored_name)"
    store.write("indicator_names", spark.sql(f"SELECT {mapping_expr}"))

    indicator_cols = [f"_indicator{i}" for i in range(len(indicator_names))]
    values_expr = f"CAST({array(indicator_cols)} AS array<int>)"
    active_expr = f"array_compact(zip_with({original_names}, {values_expr}, (name, cell) -> IF(cell = 1, name, NULL)))"
    summary_exprs = (
        f"{len(indicator_cols)} AS n_indicators",
        f"{active_expr} AS indicators",
    )
    return flat_df.toDF(*base_cols, *indicator_cols).selectExpr(
        *base_cols, *summary_exprs
    )


def publish_preparation(
    contacts_df: DataFrame, store: TableStore, seed: int
) -> Preparation:
    """Fit a ``Preparation`` on the contacts, and publish ``quarantine`` and ``feature_names``."""

    def fit_preprocessor() -> Preparation:
        preprocessor = Preparation.fit(contacts_df, CAMPAIGN_SPEC, seed)
        store.stage("feature_names", preprocessor.feature_table)
        return preprocessor

    def quarantine_invalid_rows() -> None:
        store.stage("quarantine", lambda: CAMPAIGN_SPEC.uncodable(contacts_df))

    return run_concurrently(store.spark, fit_preprocessor, quarantine_invalid_rows)[0]


def prepare_table(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Return the model-ready contacts as a DataFrame without writing any tables."""
    return preparation.prepare_table(
        read_contacts(spark, data_dir), CAMPAIGN_SPEC, ["contact_id"], seed
    )


def encoding_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid value that excludes a contact from the model-ready table."""
    return preparation.encoding_violations(
        read_contacts(spark, data_dir), CAMPAIGN_SPEC, ["contact_id"]
    )


def filter_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted contacts whose job and education are both known."""
    excluded_values = dict.fromkeys(["job", "education"], CAMPAIGN_SPEC.sentinel)
    converted_df = encoding.filter_rows(
        read_contacts(spark, data_dir), {"y": "yes"}, excluded_values
    )
    return project(converted_df, "contact_id", "job", "education", "age")


def impute_proportional(
    spark: SparkSession, data_dir: str, seed: int = 11
) -> DataFrame:
    """Impute missing values in the string columns by sampling from the observed distribution."""
    contacts_df = read_contacts(spark, data_dir)
    imputed_df = imputation.impute_proportional(contacts_df, ["contact_id"], seed=seed)
    return project(imputed_df, "contact_id", "n_imputed", *string_columns(contacts_df))


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each nominal column's levels to one-hot indicators, dropping the first level."""
    categories = Categories.fit(read_contacts(spark, data_dir), CAMPAIGN_SPEC.nominals)
    return encoding.one_hot_levels(categories, CAMPAIGN_SPEC.nominals)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the nominal columns as named 0/1 columns. Missing values become all zeros."""
    nominal_df = project(
        read_contacts(spark, data_dir), "contact_id", *CAMPAIGN_SPEC.nominals
    )
    return encoding.one_hot(nominal_df, CAMPAIGN_SPEC.nominals)


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the yes/no columns and the label as 1/0."""
    binary_cols = [*CAMPAIGN_SPEC.flags, CAMPAIGN_SPEC.label]
    encoded_df = encoding.binary_encode(read_contacts(spark, data_dir), binary_cols)
    return project(encoded_df, "contact_id", *binary_cols)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode education level as an ordinal code."""
    education_df = project(read_contacts(spark, data_dir), "contact_id", "education")
    return encoding.ordinal_encode(
        education_df, "education", EDUCATION_LEVELS, "education_code"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and numeric features, excluding IDs and call duration (target leakage)."""
    encoded_df = encoding.binary_encode(read_contacts(spark, data_dir), ["y"])
    return encoding.select_features(
        encoded_df, "y", "contact_id", drop=["branch_id", "duration"]
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign each labelled contact to train or test in an exactly stratified 70/30 split."""
    encoded_df = encoding.binary_encode(read_contacts(spark, data_dir), ["y"])
    labelled_df = encoded_df.where("y IS NOT NULL").selectExpr(
        "contact_id", "y AS label"
    )
    return sampling.stratified_split(labelled_df, "label", "contact_id", seed=seed)
