"""Top-N selection per group and sort order helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so no task emits more than
    ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def desc_nulls_last(*columns: str) -> list[Column]:
    """Return descending sort expressions for the columns, with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]
