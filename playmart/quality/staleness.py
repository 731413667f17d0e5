"""Detect dimension updates that an insert-only load discards because the key already exists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import as_text
from playmart.operators.merging import union_by_name
from playmart.plans.star import build_candidate_rows
from playmart.schemas import INSERT_ONLY_DIMENSIONS, TableSpec


def find_discarded_values(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Return each column of an existing user, song or artist that has new values in staging.

    ``new_values`` counts the distinct new values; staged nulls do not count as updates.
    ``stored_value`` and ``new_value`` hold the minimum on each side, as strings.
    """
    return union_by_name(
        _compare_column_values(spec, read(spec), build_candidate_rows(spec, read))
        for spec in INSERT_ONLY_DIMENSIONS
    )


def _compare_column_values(
    spec: TableSpec, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    column_values = union_by_name(
        [
            _unpivot_columns(spec, stored).withColumn("is_stored", F.lit(True)),
            _unpivot_columns(spec, staged)
            .filter("value IS NOT NULL")
            .withColumn("is_stored", F.lit(False)),
        ]
    )
    return (
        column_values.groupBy("key_value", "column_name", "value")
        .agg(F.max("is_stored").alias("is_stored"))
        .groupBy(F.lit(spec.name).alias("table_name"), "key_value", "column_name")
        .agg(
            F.expr("min(value) FILTER (WHERE is_stored) AS stored_value"),
            F.expr("min(value) FILTER (WHERE NOT is_stored) AS new_value"),
            F.expr("count_if(NOT is_stored) AS new_values"),
            F.max("is_stored").alias("is_stored"),
        )
        .filter("is_stored AND new_values > 0")
        .drop("is_stored")
    )


def _unpivot_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    stringified = df.select(
        *[as_text(field).alias(field.name) for field in spec.schema]
    )
    unpivoted = stringified.unpivot(spec.key, None, "column_name", "value")
    return unpivoted.withColumnRenamed(spec.key, "key_value")
