"""Lead encoding and scoring jobs. A higher ``revision`` of a lead supersedes a lower one."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import project
from separatrix.operators.categories import Categories
from separatrix.operators.classifiers import LDA, GaussianNB, Model, Rules
from separatrix.operators.encoding import OneHotEncoder, filter_rows
from separatrix.operators.examples import Examples, unusable_rows
from separatrix.operators.ordered import top_n_per_group
from separatrix.operators.preparation import Preparation
from separatrix.plans.contacts.inputs import (
    CAMPAIGN_SPEC,
    NUMERIC_COLUMNS,
    numeric_examples,
    read_contacts,
)
from separatrix.session import materialize
from separatrix.sources.keyed_table import KeyedTable
from separatrix.sources.store import TableStore
from separatrix.sources.tables import read_table
from separatrix.stages import AsEstimator, PrepareTable

VERSION_KEYS = ("lead_id", "revision")


def returning_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rule-based call list of current leads who accepted before and are not in default."""
    leads = _get_latest_revisions(read_table(spark, data_dir, "campaign_leads"))
    eligible = filter_rows(
        leads, equals={"poutcome": "accepted"}, not_equals={"in_default": "yes"}
    )
    return project(eligible, *VERSION_KEYS, "contact", "in_default")


def one_hot_encode_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each lead revision with categories from past calls and count unseen values."""
    categories = Categories.fit(read_contacts(spark, data_dir), CAMPAIGN_SPEC.nominals)
    encoder = OneHotEncoder(categories, CAMPAIGN_SPEC.nominals)
    leads = read_table(spark, data_dir, "campaign_leads")
    revisions = project(leads, *VERSION_KEYS, *CAMPAIGN_SPEC.nominals).distinct()
    return encoder.locate(revisions).selectExpr(
        *VERSION_KEYS,
        f"{encoder.vector()} AS indicators",
        f"{encoder.unseen()} AS n_unseen",
    )


def score_leads_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 11
) -> DataFrame:
    """Run ``train_lead_model`` and then ``score_current_leads``, passing the model via storage."""
    model_dir = TableStore.open(spark, output_dir, "lead_model").folder
    train_lead_model(spark, data_dir, model_dir, seed)
    return score_current_leads(spark, data_dir, model_dir, model_dir)


def train_lead_model(
    spark: SparkSession, data_dir: str, model_dir: str, seed: int = 11
) -> None:
    """Fit preprocessing and LDA on past calls, and save them as ``preparation`` and ``model``."""
    contacts = read_contacts(spark, data_dir)
    preparation = Preparation.fit(contacts, CAMPAIGN_SPEC, seed)
    prepared = preparation.transform(contacts, ["contact_id"])
    model = (
        LDA(min_class_rows=2)
        .fit(preparation.examples(prepared, "contact_id"))
        .require_fitted()
    )
    store = TableStore(spark, model_dir)
    preparation.save(store, "preparation")
    model.save(store, "model")


def score_current_leads(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the latest revision of each lead using only the saved model artifacts.

    Writes the results to ``scored_leads``, and leads that cannot be encoded to ``quarantine``.
    """
    model_store = TableStore(spark, model_dir)
    preparation = Preparation.load(model_store, "preparation")
    model = Rules.load(model_store, "model")
    store = TableStore.open(spark, output_dir, "lead_scores")
    leads = materialize(
        _get_latest_revisions(read_table(spark, data_dir, "campaign_leads"))
    )
    quarantined = store.write("quarantine", preparation.spec.uncodable(leads))
    prepared = preparation.examples(
        preparation.transform(leads, VERSION_KEYS), "lead_id"
    )
    scored = model.predict(prepared).selectExpr(
        *VERSION_KEYS,
        "true AS is_scored",
        "n_imputed",
        "score AS log_odds",
        "prediction",
    )
    unscored = quarantined.selectExpr(*VERSION_KEYS, "false AS is_scored")
    return store.write(
        "scored_leads", scored.unionByName(unscored, allowMissingColumns=True)
    )


def score_leads_with_ml_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 11
) -> DataFrame:
    """Fit and save a ``pyspark.ml`` pipeline of preprocessing and LDA, then score leads with it.

    The model is saved to the ``pipeline`` directory, which must not already exist, and can be
    loaded by any tool that serves Spark ML models. Leads that cannot be encoded are dropped.
    """
    path = f"{TableStore.open(spark, output_dir, 'lead_pipeline').folder}/pipeline"
    stages = PrepareTable(CAMPAIGN_SPEC, ["id"], seed=seed), AsEstimator(
        LDA(min_class_rows=2), "id"
    )
    contacts = read_contacts(spark, data_dir).withColumnRenamed("contact_id", "id")
    Pipeline(stages=list(stages)).fit(contacts).save(path)
    leads = _get_latest_revisions(
        read_table(spark, data_dir, "campaign_leads")
    ).selectExpr("*", "lead_id AS id")
    scored = PipelineModel.load(path).transform(leads)
    return scored.selectExpr(*VERSION_KEYS, "score AS log_odds", "int(prediction)")


def lead_scores_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Score leads with naive Bayes in weekly batches and upsert them into ``lead_scores``.

    ``since`` is an ISO date. Leads that arrived before it are assumed to be in the table already
    and are skipped.
    """
    model = GaussianNB(min_class_rows=1).fit(
        numeric_examples(read_contacts(spark, data_dir))
    )
    leads = read_table(spark, data_dir, "campaign_leads")
    if since:
        leads = leads.where(
            f"arrived_at >= TIMESTAMP_NTZ '{date.fromisoformat(since)}'"
        )
    store = TableStore.open(spark, output_dir, "lead_scores_upsert")
    schema = _score_batch(leads, model).schema
    table = KeyedTable(
        store, "lead_scores", schema, keys=["lead_id"], version="revision"
    )
    # Partition by week up front to avoid rescanning the source for every batch.
    weekly_leads = leads.selectExpr(
        *VERSION_KEYS, *NUMERIC_COLUMNS, "trunc(date(arrived_at), 'week') AS week"
    )
    arrivals = store.write("arrivals", weekly_leads, partition_by=["week"])
    for (week,) in sorted(arrivals.select("week").distinct().collect()):
        table.upsert(_score_batch(arrivals.where(f"week = DATE '{week}'"), model))
    return table.compact()


def _score_batch(leads: DataFrame, model: Model) -> DataFrame:
    """Score a batch of leads.

    A revision with invalid features is kept with a null score so it overwrites any earlier score.
    """
    valid_examples = Examples.from_columns(
        leads, NUMERIC_COLUMNS, None, "lead_id", keep=VERSION_KEYS
    )
    scored = model.predict(valid_examples).selectExpr(
        *VERSION_KEYS, "score AS log_odds", "prediction"
    )
    unscored = project(unusable_rows(leads, NUMERIC_COLUMNS), *VERSION_KEYS)
    return scored.unionByName(unscored, allowMissingColumns=True)


def _get_latest_revisions(leads: DataFrame) -> DataFrame:
    return top_n_per_group(leads, ["lead_id"], "revision DESC")
