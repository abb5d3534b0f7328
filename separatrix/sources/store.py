"""A directory of versioned Parquet tables that jobs write to and resume from.

Each write creates a new subdirectory, such as ``<table>/v000001``, and reads use the latest one
committed with a ``_SUCCESS`` marker. A failed job therefore leaves the last committed version
readable. Versions are never overwritten or deleted. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from separatrix.session import get_shared_folder

RESULTS_FOLDER_SETTING = "spark.separatrix.resultsDir"

_VERSION = re.compile(r"v\d{6}")


class TableStore:
    """Versioned tables stored under ``folder``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False):
        self.spark = spark
        self.resume = resume
        self.folder = folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str | None,
        job_name: str,
        resume: bool = False,
    ) -> TableStore:
        """Open the store at ``folder``, defaulting to a new one for ``job_name``.

        New stores go under the directory configured by ``RESULTS_FOLDER_SETTING``, falling back to
        the shared directory for intermediate results.
        """
        if not folder:
            results_dir = spark.conf.get(
                RESULTS_FOLDER_SETTING, None
            ) or get_shared_folder(spark)
            folder = f"{results_dir}/{job_name}-{uuid.uuid4().hex}"
        return cls(spark, folder, resume)

    def has(self, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self.location(table) is not None

    def location(self, table: str) -> str | None:
        """Return the directory of the table's latest committed version, if any."""
        for version in reversed(self._versions(table)):
            version_dir = f"{self.folder}/{table}/{version}"
            if self._files.exists(self._path(f"{version_dir}/_SUCCESS")):
                return version_dir
        return None

    def parts(self, table: str) -> list[str]:
        """Return the sorted ``<table>/<part>`` names of an incrementally written table."""
        return [f"{table}/{part}" for part in self._list(table)]

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of the table and return a DataFrame backed by the written files."""
        version_dir = self._next_version(table)
        _writer(df).partitionBy(*partition_by).parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_text(self, table: str, lines: DataFrame) -> None:
        """Write a single string column as UTF-8 text, preserving row order."""
        _writer(lines).text(self._next_version(table))

    def stage(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table, or reuse its committed version when resuming a run."""
        return self.read(table) if self.is_done(table) else self.write(table, build())

    def is_done(self, table: str) -> bool:
        """Return whether the run is resuming and the table is already committed."""
        return self.resume and self.has(table)

    def read(self, table: str) -> DataFrame:
        """Read the table's latest committed version."""
        version_dir = self.location(table)
        if version_dir is None:
            raise FileNotFoundError(f"no complete table {table!r} in {self.folder}")
        return self.spark.read.parquet(version_dir)

    def read_all(
        self, tables: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the union of the committed ``tables``. Requires ``schema`` if there are none."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*filter(None, map(self.location, tables)))

    def read_parts(
        self, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read all committed parts of an incrementally written table, such as a streaming sink."""
        return self.read_all(self.parts(table), schema)

    def _next_version(self, table: str) -> str:
        last_version = max(
            (int(version[1:]) for version in self._versions(table)), default=0
        )
        return f"{self.folder}/{table}/v{last_version + 1:06d}"

    def _versions(self, table: str) -> list[str]:
        return [name for name in self._list(table) if _VERSION.fullmatch(name)]

    def _list(self, table: str) -> list[str]:
        path = self._path(f"{self.folder}/{table}")
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )


def with_settings(df: DataFrame, settings: dict) -> DataFrame:
    """Store settings in the schema metadata so that they are written atomically with the data."""
    return df.withMetadata(df.columns[-1], {"settings": json.dumps(settings)})


def get_settings(df: DataFrame) -> dict:
    """Return the settings stored in the schema metadata by ``with_settings``."""
    return json.loads(df.schema[-1].metadata["settings"])


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of ``folder`` within its file system, without scheme or host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath()


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
