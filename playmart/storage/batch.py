"""Batch writes, which stay invisible to readers until the table commits them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.dates import day_of
from playmart.operators.constraints import (
    cast_to_schema,
    fail_on_reject,
    flag_missing_values,
    with_identity_column,
)
from playmart.operators.sizing import gathered_by
from playmart.schemas import STRING, TableSpec, build_schema
from playmart.storage.buckets import HOT_KEY_COLUMN, BucketSpec
from playmart.storage.files import OwnedFolder
from playmart.storage.scratch import IterationCheckpointer

# Reject reason for empty records, which are skipped rather than loaded or quarantined.
BLANK = "blank"
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
# Spark can use Parquet statistics for data skipping on a date but not on a timestamp_ntz, so
# tables that are queried by day store this extra column.
DAY_COLUMN = "_day"
DELIVERY_COLUMN = "_delivery"
_VERDICT_COLUMN = "_verdict"
_REJECT_DETAIL_COLUMNS = ("reason", "column_name")


@dataclass(frozen=True)
class Batch:
    """The output of a single write, including every column that the writer supplied.

    Attributes:
        parts: Maps each validation status to its partition folders, and each folder to its date
            (``None`` if it is not a date partition).
    """

    folder: OwnedFolder
    schema: StructType
    parts: dict[str, dict[str, str | None]]

    def rows(self, status: str = ACCEPTED) -> DataFrame:
        detail_fields = (
            {} if status == ACCEPTED else dict.fromkeys(_REJECT_DETAIL_COLUMNS, STRING)
        )
        schema = build_schema(self.schema, **detail_fields)
        return read_folders(self.folder.spark, schema, self.paths(status))

    def paths(self, status: str) -> list[str]:
        return [
            f"{self.folder.uri}/{partition}" for partition in self.parts.get(status, {})
        ]

    def folders(self, status: str) -> dict[str, str | None]:
        """Return the partitions for a validation status, keyed by table-relative path."""
        partitions = self.parts.get(status, {})
        return {
            f"{self.folder.name}/{partition}": day
            for partition, day in partitions.items()
        }


def read_folders(
    spark: SparkSession, schema: StructType, paths: Collection[str]
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # Unlike an empty list, an Arrow table lets the optimizer detect that the relation is empty.
    return spark.createDataFrame(
        pa.table(dict.fromkeys(schema.fieldNames(), [])), schema
    )


def write_batch(
    rows: DataFrame,
    spec: TableSpec,
    folder: OwnedFolder,
    first_id: int,
    strict: bool,
    buckets: BucketSpec | None = None,
    gathered: bool = False,
) -> Batch:
    """Write accepted and rejected rows to separate partitions in a single pass over ``rows``."""
    missing_cols = [name for name in spec.value_columns if name not in rows.columns]
    if missing_cols:
        raise ValueError(f"rows for {spec.name} lack the columns {missing_cols}")
    rows = flag_missing_values(cast_to_schema(rows, spec.schema), spec.required)

    partition_cols = []
    if spec.required or (spec.takes_records and "reason" in rows.columns):
        status = F.when(F.isnull("reason"), ACCEPTED).when(
            F.col("reason") == BLANK, SKIPPED
        )
        rows = fail_on_reject(rows, harmless=[BLANK]) if strict else rows
        rows = rows.withColumn(_VERDICT_COLUMN, status.otherwise(REJECTED))
        partition_cols.append(_VERDICT_COLUMN)
    if spec.day_of:
        rows = rows.withColumn(DAY_COLUMN, day_of(spec.day_of))

    if buckets:
        partition_cols.append(HOT_KEY_COLUMN)
        with IterationCheckpointer() as checkpointer:
            rows = _sort_for_write(
                buckets.arrange(checkpointer.advance(rows)),
                spec,
                partition_cols,
                first_id,
            )
            buckets.save(rows.write.partitionBy(*partition_cols), folder)
    else:
        if spec.by_delivery:
            rows = rows.withColumn(DELIVERY_COLUMN, F.col("log_date"))
            partition_cols.append(DELIVERY_COLUMN)
        elif spec.folder_per_day:
            partition_cols.append(DAY_COLUMN)
        rows = _sort_for_write(
            _divided(rows, spec, partition_cols, gathered),
            spec,
            partition_cols,
            first_id,
        )
        rows.write.mode("append").partitionBy(*partition_cols).parquet(folder.uri)
    internal_cols = [
        DAY_COLUMN,
        *partition_cols,
        *(_REJECT_DETAIL_COLUMNS if _VERDICT_COLUMN in partition_cols else ()),
    ]
    schema = StructType(
        [field for field in rows.schema if field.name not in internal_cols]
    )
    return Batch(folder, schema.toNullable(), _list_partitions(folder, partition_cols))


def range_partition(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition rows evenly by ``key``. Rows with equal keys may span adjacent partitions."""
    return rows.repartitionByRange(key, F.xxhash64(*rows.columns))


def _divided(
    rows: DataFrame, spec: TableSpec, partition_cols: list[str], gathered: bool
) -> DataFrame:
    if spec.sort_across_files:
        return range_partition(rows, spec.sort_key)
    return (
        gathered_by(rows, partition_cols[-1])
        if spec.folder_per_day and not gathered
        else rows
    )


def _sort_for_write(
    rows: DataFrame, spec: TableSpec, partition_cols: list[str], first_id: int
) -> DataFrame:
    sort_cols = [*partition_cols, spec.sort_key] if spec.sort_key else partition_cols
    if spec.identity and spec.identity not in rows.columns:
        return with_identity_column(rows, spec.identity, seed=first_id, order=sort_cols)
    return rows.sortWithinPartitions(*sort_cols) if sort_cols else rows


def _list_partitions(
    folder: OwnedFolder, partition_cols: list[str]
) -> dict[str, dict[str, str | None]]:
    def list_values(subfolder: str, column: str) -> list[str]:
        names = (folder / subfolder).names()
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{column}=")
        ]

    roots = {ACCEPTED: ""}
    if _VERDICT_COLUMN in partition_cols:
        roots = {
            status: f"{_VERDICT_COLUMN}={status}/"
            for status in list_values("", _VERDICT_COLUMN)
        }
    column = next((name for name in partition_cols if name != _VERDICT_COLUMN), None)
    if not column:
        return {status: {root: None} for status, root in roots.items()}
    return {
        status: {
            f"{root}{column}={v}": None if column == HOT_KEY_COLUMN else v
            for v in list_values(root, column)
        }
        for status, root in roots.items()
    }
