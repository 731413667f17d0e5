"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Return a composite key of id and text hash, since ids may be null or duplicated."""
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def indexes(count: Column) -> Column:
    """Return the array ``0 .. count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def span(start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans.

    Starts and ends are sorted separately; there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(pos > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def spans_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.array().cast(SPANS_TYPE))


def nest_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct and add ``columns``, avoiding name collisions."""
    return docs.select(
        F.struct("*").alias("row"), *[col.alias(name) for name, col in columns.items()]
    )


def unnest_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by ``nest_row``, adding or replacing ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    rows = nest_row(docs, added=struct)
    field_names = rows.schema["added"].dataType.fieldNames()
    return unnest_row(rows, **{name: F.col("added")[name] for name in field_names})
