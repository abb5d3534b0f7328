"""Shared fixtures: a local SparkSession and the input datasets for the job tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from separatrix import build_session
from tests.tables import Tables, write_dirty_copy

DAMAGED = "damaged"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default=DAMAGED,
        help=f"folders of TEST_DATA_DIR to run the jobs on; '{DAMAGED}' is made from sf0.01",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        folders = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", folders, indirect=True)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many short jobs, which finish faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def damaged_tables(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_dirty_copy(
        Tables(data_root / "sf0.01"), tmp_path_factory.mktemp(DAMAGED)
    )


@pytest.fixture(scope="session")
def small_tables(data_root: Path) -> Tables:
    return Tables(data_root / "sf0.001")


@pytest.fixture
def tables(request: pytest.FixtureRequest, data_root: Path) -> Tables:
    if request.param == DAMAGED:
        return request.getfixturevalue("damaged_tables")
    return Tables(data_root / request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so that small shuffles exercise cross-partition logic."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
