"""SparkSession creation and recommended configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These do not affect results and never override values set by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    # Streaming state holds days of events. The on-heap store is faster, but large logs outgrow it.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The JVM does not JIT-compile longer methods, which codegen can produce for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.parquet.compression.codec": "zstd",
}


def start_session(
    app_name: str = "playmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, then apply any unset recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    # Capturing the Python call site of every expression costs more than running many small jobs.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _apply_missing_settings(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
