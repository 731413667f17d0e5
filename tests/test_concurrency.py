"""Tests that concurrent jobs inherit the caller's local properties and are cancelled on failure."""

import time

import pytest

from playmart.concurrency import run_concurrently, started


def test_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "charts")
    results = run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
    )
    assert results == [3, "charts"] and not sc.getJobTags()


def test_failure_cancels_running_jobs(spark):
    long_running_job = spark.range(10**12).selectExpr("max(hash(id))").collect
    with pytest.raises(InterruptedError), started(spark, [long_running_job]) as (
        future,
    ):
        while not (
            future.done() or spark.sparkContext.statusTracker().getActiveJobsIds()
        ):
            time.sleep(0.05)
        raise InterruptedError
    assert "cancelled" in str(future.exception())
