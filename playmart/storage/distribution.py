"""Catalog tables bucketed by a key, so that joins on that key avoid a shuffle."""

from __future__ import annotations

import json
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import to_sql_literal
from playmart.operators.sizing import get_shuffle_partitions
from playmart.storage.buckets import HOT_KEY_COLUMN, BucketedRows, BucketSpec
from playmart.storage.files import Location

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table in the session catalog.

    Spark reads each bucket in a single task, so a bucket with a hot key would be a straggler.
    Hot keys are stored in a separate partition, which lets a job read non-skewed rows by bucket
    and hot-key rows by file.
    """

    spark: SparkSession
    name: str
    path: str

    def rows(self) -> DataFrame:
        """Return all rows, bucketed by the key."""
        return self.spark.table(self.name).drop(HOT_KEY_COLUMN)

    def balanced_rows(self) -> DataFrame:
        """Return the rows with non-skewed keys, bucketed by the key."""
        return (
            self.spark.table(self.name)
            .filter(~F.col(HOT_KEY_COLUMN))
            .drop(HOT_KEY_COLUMN)
        )

    def hot_rows(self) -> DataFrame:
        """Return the rows with hot keys, spread evenly across partitions."""
        schema = self.spark.table(self.name).schema
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(F.col(HOT_KEY_COLUMN))
            .drop(HOT_KEY_COLUMN)
        )

    def join(self, other: BucketedTable, key: str) -> DataFrame:
        """Inner join on the bucket key. Only rows with hot keys are redistributed."""
        return self._divided().join(other._divided(), key)

    def _divided(self) -> BucketedRows:
        return BucketedRows(self.rows(), self.balanced_rows(), self.hot_rows())


def write_distributed(
    rows: DataFrame, path: str, key: str, sort_key: str, buckets: int | None = None
) -> BucketedTable:
    """Write rows to a new folder, bucketed by ``key``, with each file sorted by ``sort_key``.

    Tables that will be joined need the same number of ``buckets``, which defaults to the session's
    shuffle partition count. Each bucket has one file, plus extra files for each of its hot keys.
    """
    spark = rows.sparkSession
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    table = _table_for_folder(folder)
    buckets = buckets or get_shuffle_partitions(spark)
    writer = (
        BucketSpec(key, sort_key, buckets)
        .arrange(rows)
        .write.format("parquet")
        .partitionBy(HOT_KEY_COLUMN)
    )
    writer.bucketBy(buckets, key).sortBy(sort_key).saveAsTable(
        table.name, path=table.path
    )
    schema_ddl = rows.schema.toNullable().toDDL()
    layout = {
        "columns": schema_ddl,
        "key": key,
        "sort_key": sort_key,
        "buckets": buckets,
    }
    (folder / _LAYOUT_FILE).write_new_text(json.dumps(layout))
    return table


def open_bucketed_table(spark: SparkSession, path: str) -> BucketedTable:
    """Register a table previously written by ``write_distributed`` in the session catalog."""
    folder = Location(spark, path)
    layout = json.loads((folder / _LAYOUT_FILE).read_text())
    table = _table_for_folder(folder)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.name} ({layout['columns']}, {HOT_KEY_COLUMN} BOOLEAN) "
        f"USING parquet PARTITIONED BY ({HOT_KEY_COLUMN}) "
        f"CLUSTERED BY (`{layout['key']}`) SORTED BY (`{layout['sort_key']}`) "
        f"INTO {layout['buckets']} BUCKETS LOCATION {to_sql_literal(table.path)}"
    )
    spark.catalog.recoverPartitions(table.name)
    return table


def _table_for_folder(folder: Location) -> BucketedTable:
    path = folder.absolute()
    table_name = f"distributed_{sha256(path.encode()).hexdigest()[:16]}"
    return BucketedTable(folder.spark, table_name, path)
