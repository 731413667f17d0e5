"""Table constraints: schema enforcement, NOT NULL checks and identity columns.

A rejected row has a ``reason`` and, if a single column caused the rejection, a ``column_name``.
Both are null for valid rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns listed in ``schema`` to their declared types, as a SQL INSERT would.

    A value that cannot be cast fails the job, whether or not ANSI mode is enabled.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        if source_types.get(field.name, field.dataType) != field.dataType:
            cast_value = F.col(field.name).try_cast(field.dataType)
            error_prefix = (
                f"{field.name} does not fit {field.dataType.simpleString()}: "
            )
            error = F.raise_error(
                F.concat(F.lit(error_prefix), F.col(field.name).cast("string"))
            )
            cast_failed = cast_value.isNull() & F.isnotnull(field.name)
            casts[field.name] = F.when(cast_failed, error).otherwise(cast_value)
    return df.withColumns(casts) if casts else df


def flag_rejects(
    df: DataFrame, reason: str, reject_conditions: Mapping[str, Column]
) -> DataFrame:
    """Flag rows that match any column's reject condition, preserving any existing reason."""
    if not reject_conditions:
        return df
    failed_column = F.coalesce(
        *[F.when(condition, name) for name, condition in reject_conditions.items()]
    )
    flags = {
        "reason": F.when(failed_column.isNotNull(), reason),
        "column_name": failed_column,
    }
    if "reason" in df.columns:
        flags = {
            name: F.when(F.isnull("reason"), flag).otherwise(F.col(name))
            for name, flag in flags.items()
        }
    return df.withColumns(flags)


def flag_missing_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    return flag_rejects(
        df, "missing_value", {name: F.isnull(name) for name in required_cols}
    )


def fail_on_reject(df: DataFrame, harmless: Sequence[str] = ()) -> DataFrame:
    """Add a lazy check that fails the job on any row rejected for a reason not in ``harmless``."""
    detail_cols = [
        name for name in ("reason", "column_name", "file_path") if name in df.columns
    ]
    error = F.raise_error(F.concat_ws(" ", F.lit("rejected row:"), *detail_cols))
    is_allowed = F.isnull("reason") | F.col("reason").isin(list(harmless))
    return df.filter(F.when(is_allowed, True).otherwise(error.cast("boolean")))


def assert_not_null(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job if a required column contains a null."""
    return fail_on_reject(flag_missing_values(df, required_cols)).select(*df.columns)


def with_identity_column(
    df: DataFrame, id_col: str, seed: int = 0, step: int = 1, order: Sequence[str] = ()
) -> DataFrame:
    """Add unique ids of the form ``seed + n * step``, with gaps between partitions.

    Runs in a single pass without a shuffle. Each partition is sorted by ``order`` and then by
    all other columns, so a retried task assigns the same id to every row.
    """
    sorted_df = df.sortWithinPartitions(*dict.fromkeys([*order, *df.columns]))
    return sorted_df.select(
        (F.monotonically_increasing_id() * step + seed).alias(id_col), "*"
    )
