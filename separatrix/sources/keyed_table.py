"""A versioned, merge-on-read table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from separatrix.functions.sql import project, quote
from separatrix.operators.ordered import top_n_per_group
from separatrix.sources.store import TableStore

_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest ``version`` for each value of ``keys``.

    Rows with the same keys and version must be exact duplicates, which makes upserts idempotent
    and order-independent. Each upsert appends only its own rows as a new part. The table is
    compacted once it exceeds ``compact_after`` live parts, limiting how many a read must merge.
    """

    store: TableStore
    name: str
    schema: StructType
    keys: Sequence[str]
    version: str
    compact_after: int = 16

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows atomically, so that a failed job never exposes a partial write."""
        self._append("changes", project(df, *self.schema.names))
        if len(self._live_parts()) > self.compact_after:
            self.compact()

    def compact(self) -> DataFrame:
        """Write the current rows as a single snapshot and return it."""
        return self._append(_SNAPSHOT, self.read())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self.store.read_all(self._live_parts(), self.schema)
        return top_n_per_group(df, self.keys, f"{quote(self.version)} DESC")

    def _append(self, part_type: str, df: DataFrame) -> DataFrame:
        parts = self.store.parts(self.name)
        last_seq = (
            int(parts[-1].removeprefix(f"{self.name}/").split("-")[0]) if parts else 0
        )
        return self.store.write(f"{self.name}/{last_seq + 1:09d}-{part_type}", df)

    def _live_parts(self) -> list[str]:
        """Return the parts from the latest committed snapshot onward, or all if there is none."""
        parts = self.store.parts(self.name)
        for index in reversed(range(len(parts))):
            if parts[index].endswith(_SNAPSHOT) and self.store.has(parts[index]):
                return parts[index:]
        return parts
