"""A warehouse folder containing the seven core tables and any derived tables that jobs publish."""

from __future__ import annotations

from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.merging import union_by_name
from playmart.schemas import ALL_TABLES, TableSpec, build_schema
from playmart.storage.files import Location
from playmart.storage.scratch import create_scratch_folder
from playmart.storage.table import Table

_NAME_BINDING_LOCK = Lock()


class Warehouse:
    """The tables under one location. All state is kept in storage, so no metastore is needed.

    If no location is given, a temporary warehouse is created in scratch space and deleted on
    application exit.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = Location(
            spark, location or create_scratch_folder(spark, "warehouse")
        )
        self._tables: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._tables or self._tables[spec.name].spec != spec:
            self._tables[spec.name] = Table(self.location / spec.name, spec)
        return self._tables[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        return self[spec].read()

    def create_tables(self) -> None:
        """Create any missing core tables. Existing tables keep their data."""
        for spec in ALL_TABLES:
            self[spec].create()

    def drop_tables(self) -> None:
        """Drop the core tables if they exist. Other tables are not affected."""
        for spec in ALL_TABLES:
            self[spec].drop()

    def reset(self) -> None:
        """Drop the core tables and recreate them empty with their declared schemas."""
        self.drop_tables()
        self.create_tables()

    def unused_folders(self) -> list[str]:
        """List the core tables' unreferenced folders. A run only deletes folders that it wrote."""
        return [folder for spec in ALL_TABLES for folder in self[spec].unused_folders()]

    def publish(self, name: str, df: DataFrame, **spec_options: Any) -> DataFrame:
        """Create or replace a derived table and return its stored rows.

        ``spec_options`` are passed through to ``TableSpec``.
        """
        table = self[TableSpec(name, df.schema.toNullable(), **spec_options)]
        table.replace(df)
        return table.read()

    def named(self, name: str) -> Table:
        """Look up any table by name, for reading with its stored schema."""
        return Table(self.location / name, TableSpec(name, build_schema()))

    def describe(self) -> DataFrame:
        """Return one row per column of each existing core table, with the table's row count."""
        tables = [self[spec] for spec in ALL_TABLES]
        return union_by_name(
            _describe_table(table) for table in tables if table.exists()
        )

    def sizes(self) -> DataFrame:
        """Return the ``row_count`` of each existing core table."""
        return self.describe().filter("column_no = 1").select("table_name", "row_count")

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, including ``EXPLAIN`` or ``DESCRIBE``, against the core tables.

        Tables are registered as temp views only while the query is analysed, so several warehouses
        can share a session. File listing is skipped for tables whose names are not in the query.
        """
        tables = {s.name: self.read(s) for s in ALL_TABLES if s.name in query.lower()}
        catalog = self.spark.catalog
        with _NAME_BINDING_LOCK:
            shadowed_views = {
                name: self.spark.table(name)
                for name in tables
                if catalog.tableExists(name) and catalog.getTable(name).isTemporary
            }
            try:
                for name, df in tables.items():
                    df.createOrReplaceTempView(name)
                return self.spark.sql(query)
            finally:
                for name in tables:
                    catalog.dropTempView(name)
                for name, df in shadowed_views.items():
                    df.createTempView(name)


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    names, types = zip(*df.dtypes)
    column_types = F.map_from_arrays(F.lit(list(names)), F.lit(list(types)))
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(
            F.posexplode(column_types).alias("position", "column_name", "data_type"),
            "row_count",
        )
        .select(
            F.lit(table.spec.name).alias("table_name"),
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            "data_type",
            "row_count",
        )
    )
