"""Row filters."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    Unlike ``dropna``, this is pushed down to the Parquet scan, and it keeps NaN values.
    """
    return df.filter(reduce(and_, [F.isnotnull(name) for name in columns]))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions into it, so
    an expensive expression, such as a parse, would be re-evaluated for every reference.
    """
    return df.selectExpr("inline(array(struct(*)))")
