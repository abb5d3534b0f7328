"""Tests for cluster behaviour that cannot be verified from local-mode results alone."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from separatrix import QDA
from separatrix.operators.neighbours.index import CELL_ROWS_SETTING
from separatrix.operators.neighbours.within_cell import CellSearcher
from separatrix.plans.accounts.classification import knn_classify
from separatrix.plans.contacts.fisher import fisher_policy_thresholds, fisher_predict
from separatrix.plans.contacts.preparation import (
    filter_contacts,
    prepare_table,
    stratified_split,
)
from separatrix.plans.scores.ranking import threshold_error_curve
from tests.compare import assert_rows_equal, to_pandas
from tests.frames import get_physical_plan


def test_task_code_deserializes_without_the_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); print('separatrix' in sys.modules)"
    payload = cloudpickle.dumps((CellSearcher, QDA(0.1).solve))
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"False"


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_tables, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(filter_contacts(spark, small_tables.dir))
    assert "EqualTo(y,yes)" in plan and "balance" not in plan


@pytest.mark.parametrize("job", [prepare_table, stratified_split, fisher_predict])
def test_prepare_split_and_score_avoid_shuffles_and_python_udfs(
    spark, small_tables, job
):
    plan = get_physical_plan(job(spark, small_tables.dir))
    assert "FileScan parquet" in plan
    assert "partitioning(" not in plan and "Arrow" not in plan and "Python" not in plan


@pytest.mark.parametrize("job", [knn_classify, fisher_policy_thresholds])
def test_plans_avoid_cartesian_and_nested_loop_joins(
    spark, small_tables, configure, job
):
    configure(CELL_ROWS_SETTING, 100)
    status_store = spark._jsparkSession.sharedState().statusStore()
    job(spark, small_tables.dir).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList(
        max(status_store.executionsCount() - 30, 0), 30
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    assert plans and not any(
        "NestedLoop" in plan or "Cartesian" in plan for plan in plans
    )


@pytest.mark.usefixtures("many_partitions")
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_tables):
    curve = threshold_error_curve(spark, small_tables.dir)
    expected = to_pandas(curve)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(curve, expected)
