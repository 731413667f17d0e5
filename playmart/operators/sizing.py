"""DataFrame size estimation and size-aware repartitioning.

Sizes come from Spark's statistics for files and cached data, so estimating them triggers no job.
PySpark does not expose these statistics, so this module calls the JVM directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20
# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 128 * 2**10
# Input size that keeps a task busy for a sizeable fraction of a second per iteration.
_ITERATION_TASK_BYTES = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= _get_broadcast_threshold(df.sparkSession)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and cached data that ``df`` is computed from."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the entire input of ``df`` could be broadcast, and so fits in any task."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by keys with an explicit count, so that AQE won't coalesce small partitions.

    Intended for compute-heavy stages. Small inputs are capped at one partition per core.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if is_small_input(df):
        num_partitions = min(
            num_partitions, df.sparkSession.sparkContext.defaultParallelism
        )
    return df.repartition(num_partitions, *keys)


def tasks_per_iteration(df: DataFrame) -> int:
    """Return the task count for iterating over ``df``: one per core, or more for large inputs.

    Each task has launch and reporting overhead, which adds up over the steps of an iterative job.
    """
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _ITERATION_TASK_BYTES,
    )
    return min(num_tasks, get_shuffle_partitions(spark))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the available cores if the input is too small for Spark to split.

    Useful before expensive work on highly compressed data. Large inputs are not shuffled.
    """
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > 1 and input_bytes <= _ROW_GROUP_BYTES
        else df
    )


def gathered_by(df: DataFrame, key: str) -> DataFrame:
    """Cluster rows by ``key`` for a partitioned write, splitting skewed keys.

    Small inputs are repartitioned explicitly, because Spark would otherwise coalesce them into one
    task that writes every file sequentially.
    """
    return (
        repartition_for_compute(df, key)
        if is_small_input(df)
        else df.hint("rebalance", key)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``, in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
