"""Readers and filters for scores logged by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from separatrix.functions.sql import is_finite
from separatrix.functions.vectors import argmax, is_finite_vector
from separatrix.sources.tables import read_table

PRODUCTS = (0, 1, 2, 3, 4)

DAY = "date(scored_at) AS event_date"
WEEK = "trunc(date(scored_at), 'week') AS week_start"

HAS_LABEL_AND_SCORE = f"label IN (0, 1) AND {is_finite('score')}"
HAS_PREDICTION = f"{HAS_LABEL_AND_SCORE} AND {is_finite('cutoff')}"
PREDICTION_EXPR = "int(score > cutoff)"


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw score log, including duplicates."""
    return read_table(spark, data_dir, "score_log")


def deduplicate_events(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event with ``score_id``, ``model`` and the given ``columns``.

    Assumes rows with the same ``score_id`` are exact duplicates.
    """
    return score_log.selectExpr("score_id", "model", *columns).distinct()


def get_scored_events(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated events with a valid label and a finite score."""
    return deduplicate_events(
        score_log.where(HAS_LABEL_AND_SCORE), "label", "score", *columns
    )


def get_predicted_events(score_log: DataFrame, *columns: str) -> DataFrame:
    """Derive ``prediction`` for deduplicated, labelled events with a finite score and cutoff."""
    return deduplicate_events(
        score_log.where(HAS_PREDICTION),
        "label",
        f"{PREDICTION_EXPR} AS prediction",
        *columns,
    )


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read offers with a valid label and complete probabilities, and predict the argmax product."""
    has_valid_probabilities = is_finite_vector("probabilities", len(PRODUCTS))
    offers = read_table(spark, data_dir, "offer_scores")
    return offers.where(
        f"label IN {PRODUCTS} AND {has_valid_probabilities}"
    ).selectExpr(
        "model",
        "label",
        "probabilities AS probability",
        f"{argmax('probabilities')} AS prediction",
    )
