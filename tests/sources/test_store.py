"""Tests for atomic table writes and order-independent upserts."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from separatrix import TableStore
from separatrix.session import SHARED_FOLDER_SETTING, get_shared_folder
from separatrix.sources.keyed_table import KeyedTable
from tests.frames import frame


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('no')) AS id"),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5


def test_stages_are_reused_only_on_resume(spark, tmp_path):
    TableStore(spark, str(tmp_path)).stage("t", lambda: spark.range(1))
    resumed_store = TableStore(spark, str(tmp_path), resume=True)
    assert resumed_store.stage("t", lambda: spark.range(2)).count() == 1
    assert (
        TableStore(spark, str(tmp_path)).stage("t", lambda: spark.range(3)).count() == 3
    )


def test_upserts_keep_highest_version_across_compactions(spark, tmp_path):
    schema = "key int, version int, text string"
    batches = [
        [(1, 2, "new"), (1, 2, "new")],
        [(1, 1, "late"), (2, 1, "b")],
        [],
        [(2, 3, None)],
    ]
    struct_type = frame(spark, schema, []).schema
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable(store, "t", struct_type, ["key"], "version", compact_after=2)
    assert table.read().count() == 0
    for batch in [*batches, batches[1]]:
        table.upsert(frame(spark, schema, batch))
    (tmp_path / "t" / "000000099-snapshot" / "v000001").mkdir(parents=True)
    assert sorted(table.read().collect()) == [(1, 2, "new"), (2, 3, None)]
    assert (
        sum(store.has(part) and part.endswith("snapshot") for part in store.parts("t"))
        == 2
    )


def test_results_default_to_the_shared_folder(spark):
    assert TableStore.open(spark, None, "job").folder.startswith(
        get_shared_folder(spark)
    )


def make_stub_session(master, conf):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_is_read_from_session_config():
    session = make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_shared_folder_is_optional_only_in_local_mode():
    assert Path(get_shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn", {}))


def test_results_are_written_to_configured_results_dir(spark, configure, tmp_path):
    configure("spark.separatrix.resultsDir", tmp_path)
    TableStore.open(spark, None, "job").write("numbers", spark.range(3))
    assert len(list(tmp_path.glob("job-*/numbers/v000001/_SUCCESS"))) == 1
