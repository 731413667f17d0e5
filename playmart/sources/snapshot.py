"""Input tables for the named queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart.operators.sizing import repartition_if_small
from playmart.schemas import (
    BIGINT,
    DELIVERED_EVENTS_SCHEMA,
    STAGING_TABLES,
    STAGING_EVENTS,
    STRING,
    TableSpec,
    build_schema,
)
from playmart.sources.raw_files import parse_delivery_date
from playmart.storage.batch import read_folders
from playmart.storage.warehouse import Warehouse


class Snapshot:
    """Read-only access to a folder containing either a warehouse or a warehouse export.

    An export has one Parquet dataset per table: ``staging_events.parquet``,
    ``staging_songs.parquet``, and ``stored_<table>.parquet`` for the fact and dimension tables.
    Either layout may also include an archived raw delivery: ``event_lines.parquet``,
    ``event_paths.parquet`` and ``song_files.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._source = Warehouse(spark, folder)

    def read(self, spec: TableSpec) -> DataFrame:
        return read_folders(self.spark, spec.schema, self._folders(spec))

    def sandbox(self, *specs: TableSpec) -> Warehouse:
        """Create a temporary warehouse with the given tables seeded from the snapshot.

        No data is copied, and writes to the sandbox never affect the snapshot.
        """
        warehouse = Warehouse(self.spark)
        for spec in specs:
            warehouse[spec].adopt(self._folders(spec))
        return warehouse

    @cached_property
    def delivered_events(self) -> DataFrame:
        """Staged events with their delivery date in ``log_date``.

        Exports include the column. For a warehouse, it is parsed from the ``YYYY/MM/DD`` folder in
        the raw file's path.
        """
        table = self._source[STAGING_EVENTS]
        if not table.exists():
            return self._dataset(STAGING_EVENTS.name, DELIVERED_EVENTS_SCHEMA)
        events_df = table.read(with_source=True)
        return events_df.withColumn("log_date", parse_delivery_date()).drop("file_path")

    @cached_property
    def archived_lines(self) -> DataFrame:
        """The archived event log as stored: ``file_path``, ``line_no`` and ``raw_text``."""
        schema = build_schema(file_path=STRING, line_no=BIGINT, line=STRING)
        return self._dataset("event_lines", schema).withColumnRenamed(
            "line", "raw_text"
        )

    @cached_property
    def archived_documents(self) -> DataFrame:
        """The archived song catalog as stored: ``file_path`` and ``raw_text``."""
        schema = build_schema(file_path=STRING, body=STRING)
        return self._dataset("song_files", schema).withColumnRenamed("body", "raw_text")

    @cached_property
    def event_records(self) -> DataFrame:
        """The archived event log, repartitioned if needed for parallel parsing."""
        return repartition_if_small(self.archived_lines, "file_path", "line_no")

    @cached_property
    def catalog_records(self) -> DataFrame:
        """The archived song catalog, repartitioned if needed for parallel parsing."""
        return repartition_if_small(self.archived_documents, "file_path")

    @cached_property
    def event_paths(self) -> list[str]:
        """The event log's JSONPath expressions, one per staging column."""
        paths_df = self._dataset(
            "event_paths", build_schema(path_no=BIGINT, json_path=STRING)
        )
        return [path for _, path in sorted(paths_df.collect())]

    def _folders(self, spec: TableSpec) -> list[str]:
        if self._source[spec].exists():
            return self._source[spec].data_folders()
        return [
            self._path(spec.name if spec in STAGING_TABLES else f"stored_{spec.name}")
        ]

    def _dataset(self, name: str, schema: StructType) -> DataFrame:
        return read_folders(self.spark, schema, [self._path(name)])

    def _path(self, name: str) -> str:
        return f"{self._source.location.uri}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return Snapshot(spark, folder).read(spec)


def read_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    snapshot = Snapshot(spark, folder)
    return [snapshot.read(spec) for spec in specs]
