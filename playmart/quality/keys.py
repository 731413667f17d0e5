"""Audits of the primary and foreign keys, which the warehouse declares but never enforces."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_fingerprint
from playmart.functions.text import as_text
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookups, anti_join
from playmart.operators.merging import union_by_name
from playmart.schemas import DIMENSION_TABLES, SONGPLAYS, STAR_TABLES, TableSpec


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null key values with their total and distinct (``versions``) row counts."""
    version_counts = df.groupBy(key, row_fingerprint(df.columns)).count()
    return (
        version_counts.groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter((F.col("row_count") > 1) | F.isnull(key))
    )


def find_orphan_rows(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return rows whose foreign key is missing from ``dimension``. Null keys are ignored."""
    return anti_join(filter_not_null(df, key), dimension, [key])


def find_primary_key_violations(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return duplicate or null primary keys in the five star schema tables, loaded via ``read``."""
    return union_by_name(
        find_duplicate_keys(read(spec), spec.key).select(
            F.lit(spec.name).alias("table_name"),
            as_text(spec.schema[spec.key]).alias("key_value"),
            "row_count",
            "versions",
        )
        for spec in STAR_TABLES
    )


def find_foreign_key_violations(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return one row per fact row and orphaned foreign key. Each check reads two fact columns."""
    songplays = read(SONGPLAYS)
    return union_by_name(
        find_orphan_rows(
            songplays.select("songplay_id", spec.key), read(spec), spec.key
        ).select(
            "songplay_id",
            F.lit(spec.key).alias("column_name"),
            as_text(spec.schema[spec.key]).alias("missing_value"),
        )
        for spec in DIMENSION_TABLES
    )


def with_dimension_counts(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return the fact table with the number of matching dimension rows for each foreign key.

    0 is a broken reference; more than 1 causes fan-out in any report that joins that dimension.
    """
    count_cols = [f"{spec.name.removesuffix('s')}_rows" for spec in DIMENSION_TABLES]
    counts_by_key = {
        spec.key: read(spec).groupBy(spec.key).agg(F.count("*").alias(count_col))
        for spec, count_col in zip(DIMENSION_TABLES, count_cols)
    }
    return join_lookups(read(SONGPLAYS), counts_by_key).fillna(0, count_cols)
