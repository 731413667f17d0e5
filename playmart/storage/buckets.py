"""Parquet folders bucketed by a key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata only in its catalog. This module registers external tables there
just long enough to plan each read or write.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.text import to_sql_literal
from playmart.operators.joins import (
    find_frequent_keys,
    join_lookup,
    join_many_to_many,
    salt_rows,
)
from playmart.storage.files import Location
from playmart.storage.scratch import materialize

# Spark reads each bucket in a single task, so hot keys go in a separate partition to avoid skew.
HOT_KEY_COLUMN = "hot_key"


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``key``, with each file sorted by ``sort_key``."""

    key: str
    sort_key: str
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket, salting hot keys, and add ``HOT_KEY_COLUMN``."""
        hot_keys = find_frequent_keys(df, [self.key])
        salted_df = salt_rows(df, [self.key], hot_keys, "_salt")
        flagged_df = salted_df.withColumn(
            HOT_KEY_COLUMN, F.xxhash64(self.key).isin(list(hot_keys))
        )
        # Spark's hash ignores nulls, so an unsalted row's partition ID equals its bucket ID.
        salt = F.when(F.col(HOT_KEY_COLUMN), F.col("_salt"))
        return flagged_df.repartition(self.count, self.key, salt).drop("_salt")

    def save(self, writer: DataFrameWriter, folder: Location) -> None:
        """Write bucketed data to an empty folder. Each task writes one file per bucket it holds."""
        with _temporary_table(folder.spark) as table_name:
            bucketed_writer = (
                writer.format("parquet")
                .bucketBy(self.count, self.key)
                .sortBy(self.sort_key)
            )
            bucketed_writer.saveAsTable(table_name, path=folder.absolute())

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        """Read a folder saved with this layout, preserving its bucketing."""
        with _temporary_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.sort_key}`) "
                f"INTO {self.count} BUCKETS LOCATION {to_sql_literal(folder.absolute())}"
            )
            return folder.spark.table(table_name)

    def read_parts(
        self, root: Location, subfolders: Collection[str], schema: StructType
    ) -> DataFrame:
        """Read one or more subfolders in a single scan that groups their files by bucket ID."""
        return self.read(root / f"{{{','.join(subfolders)}}}", schema)


@dataclass(frozen=True)
class BucketedRows:
    """All ``rows`` of a bucketed table, plus its non-skewed (``balanced``) and ``hot`` subsets."""

    rows: DataFrame
    balanced: DataFrame
    hot: DataFrame

    def without(self, *columns: str) -> BucketedRows:
        return BucketedRows(
            *[df.drop(*columns) for df in (self.rows, self.balanced, self.hot)]
        )

    def join(self, other: BucketedRows, key: str) -> DataFrame:
        """Inner join on the bucket key. Only rows with hot keys are redistributed."""
        colocated_df = self.balanced.join(other.balanced, key)
        left_hot_df = self._join_hot(other.rows, key)
        right_hot_df = other._join_hot(self.balanced, key)
        return colocated_df.unionByName(left_hot_df).unionByName(right_hot_df)

    def _join_hot(self, df: DataFrame, key: str) -> DataFrame:
        hot_keys_df = materialize(self.hot.select(key).distinct())
        matched_df = materialize(
            join_lookup(df, hot_keys_df, [key], "left_semi", skew_of=hot_keys_df)
        )
        return join_many_to_many(self.hot, matched_df, [key])


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"playmart_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
