"""Reader and column specification for the campaign contacts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from separatrix.operators.encoding import binary_encode
from separatrix.operators.examples import Examples
from separatrix.operators.preparation import TableSpec
from separatrix.sources.tables import read_table

# Education levels in ascending order; each level's index is its ordinal code.
EDUCATION_LEVELS = (
    "illiterate",
    "basic.4y",
    "basic.6y",
    "basic.9y",
    "high.school",
    "professional.course",
    "university.degree",
)

# Call duration is excluded to avoid target leakage: it is only known after the call ends.
NUMERIC_COLUMNS = (
    "age",
    "attempts",
    "days_since_last",
    "prior_contacts",
    "balance",
    "price_index",
    "ref_rate",
)

CAMPAIGN_SPEC = TableSpec(
    label="y",
    numbers=NUMERIC_COLUMNS,
    ordinals={"education": EDUCATION_LEVELS},
    flags=("in_default", "housing", "loan"),
    nominals=("job", "marital", "contact", "contact_month", "day_of_week", "poutcome"),
)


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged campaign calls."""
    return read_table(spark, data_dir, "campaign_contacts")


def numeric_examples(
    contacts_df: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()
) -> Examples:
    """Build examples from contacts with finite ``NUMERIC_COLUMNS``: 1 if converted, 0 if not."""
    encoded_df = binary_encode(contacts_df, ["y"])
    return Examples.from_columns(
        encoded_df, NUMERIC_COLUMNS, "y", "contact_id", by, keep
    )
