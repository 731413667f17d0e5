"""Run independent Spark jobs concurrently to make use of otherwise idle cores."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


@contextmanager
def started(
    spark: SparkSession, jobs: Sequence[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Submit the jobs and yield their futures. Cancel running Spark jobs if the block raises."""
    job_tag = uuid4().hex

    def run_with_tag(job: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(job_tag)
        return job()

    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), job)
            for job in jobs
        ]
        try:
            yield futures
        except BaseException:
            # Cancel in a loop: a single call would miss a job that is between two Spark actions.
            while wait(futures, timeout=0.2).not_done:
                spark.sparkContext.cancelJobsWithTag(job_tag)
            raise


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run the jobs concurrently and return their results in submission order."""
    with started(spark, jobs) as futures:
        return [future.result() for future in futures]
