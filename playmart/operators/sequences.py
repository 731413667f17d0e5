"""Skew-resistant lead/lag, running totals and medians within groups.

A window partitioned by user or session sends all rows of a hot key to a single task. These
operators split each group into *chunks* instead (the ``_stretch`` column), such as the hours of a
session. Windows run within a chunk, and only one or two rows per chunk are shuffled together to
handle chunk boundaries. The ``chunk`` expression must be non-decreasing in the sort order; the
choice of expression does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import join_lookup


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Add ``next``: a struct of the following row's other columns, null for a group's last.

    ``order`` is ascending with nulls first, and must tell the rows of a group apart.
    """
    return _with_adjacent_row(
        df, keys, order_by, chunk, "next", towards=F.lead, away=F.lag
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's non-key columns. See ``with_next_row``."""
    return _with_adjacent_row(
        df, keys, order_by, chunk, "previous", towards=F.lag, away=F.lead
    )


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    output_col: str,
    towards: Callable[[Column], Column],
    away: Callable[[Column], Column],
) -> DataFrame:
    values = F.struct(*[column for column in df.columns if column not in keys])
    chunk_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    chunked = df.withColumn("_stretch", chunk).withColumns(
        {
            output_col: towards(values).over(chunk_window),
            "_behind": away(values).over(chunk_window),
        }
    )
    interior_rows = chunked.filter(F.isnotnull(output_col)).select(
        *df.columns, output_col
    )
    boundary_rows = (
        chunked.filter(F.isnull(output_col) | F.isnull("_behind"))
        .select(*df.columns, F.isnull(output_col).alias("_open"))
        .withColumn(output_col, towards(values).over(group_window))
        .filter("_open")
        .drop("_open")
    )
    return interior_rows.unionByName(boundary_rows)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive cumulative sum of ``column`` for each ``name: column`` in ``totals``.

    Each chunk is prefixed with a temporary offset row holding the sum of all preceding chunks.
    """
    chunked = df.withColumn("_stretch", chunk)
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        chunked.groupBy(*keys, "_stretch")
        .agg(*[F.sum(column).alias(column) for column in totals.values()])
        .withColumns(
            {column: F.sum(column).over(preceding_chunks) for column in totals.values()}
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_is_input", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunked.withColumn("_is_input", F.lit(True))
        .unionByName(
            offsets.withColumn("_is_input", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: F.sum(column).over(running_window)
                for name, column in totals.items()
            }
        )
        .filter("_is_input")
        .drop("_stretch", "_is_input")
    )


def with_rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, id_col: str, rank_col: str
) -> DataFrame:
    """Rank the rows of each group from 1 by descending ``count_col``, which must be positive.

    Ties are broken by a hash of ``id_col``, which also splits the long tail of equal counts
    into chunks.
    """
    tiebreaker = F.pmod(F.xxhash64(id_col), F.lit(2**20)) / 2**20
    scored = df.withColumns(
        {"_score": -(F.col(count_col) + tiebreaker), "_one": F.lit(1)}
    )
    chunk = F.floor(-256 * F.log(-F.col("_score")))
    ranked = with_running_totals(
        scored, keys, ["_score", id_col], chunk, {rank_col: "_one"}
    )
    return ranked.drop("_score", "_one")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, chunk: Column
) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values for an even count.

    Avoids Spark's built-in ``median``, which holds all of a group's distinct values in one task's
    memory. Keys must not be null.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    midpoints = counts.groupBy(*keys).agg((F.sum("_rows") / 2).alias("_half"))
    cumulative = with_running_totals(
        counts, keys, [value_col], chunk, {"_through": "_rows"}
    )
    spans_midpoint = F.col("_half").between(
        F.col("_through") - F.col("_rows"), F.col("_through")
    )
    middle_values = join_lookup(cumulative, midpoints, keys, skew_of=df).filter(
        spans_midpoint
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
