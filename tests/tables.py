"""Helpers for reading the input tables without Spark and generating dirty copies of them."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from separatrix.sources.tables import SCHEMAS

NUMERIC_COLUMNS = [
    "age",
    "attempts",
    "days_since_last",
    "prior_contacts",
    "balance",
    "price_index",
    "ref_rate",
]

_NON_NULL_COLUMNS = {
    "campaign_contacts": ["contact_id", "contacted_at"],
    "campaign_leads": ["lead_id", "revision", "updated_at", "arrived_at"],
    "contact_export_lines": ["file_name", "line_no", "received_at", "raw_line"],
    "decision_policies": ["policy_name"],
    "scenarios": ["scenario_id"],
    "observations": ["obs_id", "cohort_id", "observed_at", "loaded_on"],
    "account_vectors": ["account_id"],
    "embeddings": ["vec_id"],
    "score_log": ["score_id", "model", "scored_at", "arrived_at"],
    "offer_scores": ["offer_id", "model"],
}
_DEDUP_KEYS = {"campaign_leads": ["lead_id", "revision"], "score_log": ["score_id"]}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of Parquet input tables."""

    folder: Path

    @property
    def dir(self) -> str:
        return str(self.folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def pandas(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()

    def sql(self, query: str) -> pd.DataFrame:
        connection = duckdb.connect()
        for name in SCHEMAS:
            path = self.folder / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return pd.DataFrame(result.fetchall(), columns=result.columns, dtype=object)

    def contacts(self) -> pd.DataFrame:
        """Return contacts with seven finite numeric features, adding ``label`` and vector ``x``."""
        df = self.pandas("campaign_contacts")
        return with_vectors(
            df.assign(label=df.y.map({"no": 0, "yes": 1})), NUMERIC_COLUMNS
        )

    def observations(self) -> pd.DataFrame:
        """Return observations with finite features in vector column ``x``, sorted by ID."""
        return with_vectors(self.pandas("observations"), ["x1", "x2"]).sort_values(
            "obs_id"
        )

    def accounts(self) -> pd.DataFrame:
        """Return accounts with 24 finite features in vector column ``x``, sorted by ID."""
        df = self.pandas("account_vectors").rename(columns={"features": "x"})
        is_valid = [
            x is not None and len(x) == 24 and np.isfinite(x).all() for x in df.x
        ]
        return df[is_valid].sort_values("account_id")


def with_vectors(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """Assemble ``columns`` into vector column ``x``, dropping rows with non-finite values."""
    values = df[columns].to_numpy(float)
    return df.assign(x=list(values))[np.isfinite(values).all(axis=1)]


def add_file(folder: Path, name: str, table: pa.Table) -> Tables:
    """Append a Parquet part file to a table directory."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return Tables(folder)


def write_dirty_copy(source: Tables, folder: Path) -> Tables:
    """Copy each table into three files in random row order, injecting nulls and duplicates."""
    rng = np.random.default_rng(7)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = source.arrow(name)
        if name in _DEDUP_KEYS:
            is_duplicate = table.select(_DEDUP_KEYS[name]).to_pandas().duplicated()
            table = table.filter(~is_duplicate.to_numpy())
        indices = np.arange(table.num_rows)
        columns = {}
        for column in table.column_names:
            null_mask = (rng.random(table.num_rows) < 0.015) & (
                column not in non_null_columns
            )
            columns[column] = table[column].take(pa.array(indices, mask=null_mask))
        if name in _DEDUP_KEYS:
            indices = np.concatenate(
                [indices, indices[::9], np.full(len(indices) // 2, 5)]
            )
        for part_indices in np.array_split(rng.permutation(indices), 3):
            add_file(folder, name, pa.table(columns).take(part_indices))
    return Tables(folder)
