"""Tests for running independent steps concurrently."""

import threading
import time

import pytest

from separatrix.session import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(n_rows):
        barrier.wait()
        return spark.range(n_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
        3,
        5,
    ]


def test_steps_inherit_the_callers_job_properties(spark):
    context = spark.sparkContext

    def get_owner():
        return context.getLocalProperty("owner")

    context.setLocalProperty("owner", "analytics")
    try:
        assert run_concurrently(spark, get_owner, get_owner) == [
            "analytics",
            "analytics",
        ]
    finally:
        context.setLocalProperty("owner", None)


def test_exception_propagates_after_other_steps_finish(spark):
    finished = threading.Event()

    def slow_step():
        time.sleep(0.3)
        finished.set()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert finished.is_set()
