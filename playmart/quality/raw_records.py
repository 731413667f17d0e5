"""Raw input checks: records that a load rejects and JSON keys that it silently ignores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.merging import union_by_name
from playmart.sources.json_values import count_top_level_keys
from playmart.sources.records import CATALOG_FORMAT, RecordFormat, build_event_format
from playmart.storage.batch import BLANK


def find_rejected_records(
    event_records: DataFrame, event_paths: Sequence[str], catalog_records: DataFrame
) -> DataFrame:
    """Return every numbered log line and catalog file that cannot be loaded, with the reason."""
    return union_by_name(
        record_format.parse(records)
        .filter(F.col("reason") != BLANK)
        .select(source, "file_path", "line_no", "reason", "column_name", "raw_text")
        for source, records, record_format in _build_sources(
            event_records, event_paths, catalog_records
        )
    )


def detect_key_drift(
    event_records: DataFrame, event_paths: Sequence[str], catalog_records: DataFrame
) -> DataFrame:
    """Count occurrences of each top-level key by JSON type, and flag whether a load maps it."""
    return union_by_name(
        count_top_level_keys(records)
        .groupBy(source, "json_key", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("files"),
            F.min("file_path").alias("first_file"),
        )
        .withColumn("mapped", F.col("json_key").isin(record_format.keys()))
        for source, records, record_format in _build_sources(
            event_records, event_paths, catalog_records
        )
    )


def _build_sources(
    event_records: DataFrame, event_paths: Sequence[str], catalog_records: DataFrame
) -> list[tuple[Column, DataFrame, RecordFormat]]:
    catalog_with_line_no = catalog_records.withColumn(
        "line_no", F.lit(1).cast("bigint")
    )
    return [
        (
            F.lit("events").alias("source"),
            event_records,
            build_event_format(event_paths),
        ),
        (F.lit("songs").alias("source"), catalog_with_line_no, CATALOG_FORMAT),
    ]
