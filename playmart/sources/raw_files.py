"""Read raw deliveries as *records*: DataFrames with a ``file_path`` and ``raw_text`` per record.

Files are read as text and parsed afterwards. Spark's JSON reader keeps the first of two objects
on a line and silently drops the other, and it cannot return the text of a record with a bad value.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.joins import join_lookup
from playmart.sources.listing import (
    list_files,
    may_have_hidden_files,
    read_file_lines,
    read_whole_files,
)
from playmart.storage.files import Location
from playmart.storage.scratch import materialize

# JSON treats a carriage return as whitespace, so only a line feed ends a record.
_LINE_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}


def read_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Recursively read every file under a folder or glob, with one record per line."""
    return _union_hidden_files(
        _to_raw_records(spark.read.text(prefix, **_LINE_OPTIONS)), prefix
    )


def stream_lines(
    spark: SparkSession, prefix: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_lines``, but return a stream that processes each new file once.

    Spark's file source skips a file whose name begins with ``_`` or ``.`` until it is renamed.
    ``streaming.hidden_files`` stages the files that keep such a name.
    """
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return _to_raw_records(
        spark.readStream.options(**rate_limit_options).text(prefix, **_LINE_OPTIONS)
    )


def read_numbered_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Like ``read_lines``, but add each line's 1-based ``line_no`` within its file.

    Large files are still read in parallel: lines are numbered within each split, then offset using
    the cumulative line count of the splits.
    """
    lines = spark.read.text(prefix, **_LINE_OPTIONS)
    position = F.monotonically_increasing_id().alias("position")
    split_start = F.col("_metadata.file_block_start").alias("split")
    lines = materialize(_to_raw_records(lines, split_start, position))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
        .select("file_path", "split", (cumulative_lines - F.col("last")).alias("shift"))
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    lines_with_offsets = join_lookup(lines, split_offsets, ["file_path", "split"])
    return _union_hidden_files(
        lines_with_offsets.select("file_path", line_no, "raw_text"), prefix
    )


def read_documents(spark: SparkSession, prefix: str) -> DataFrame:
    """Recursively read each file under a folder or glob as one record, including hidden files."""
    return read_whole_files(list_files(spark, prefix))


def list_hidden_files(spark: SparkSession, prefix: str) -> DataFrame:
    """List the files under a prefix that Spark's built-in readers skip as hidden."""
    return materialize(list_files(spark, prefix).filter("is_hidden"))


def _union_hidden_files(lines: DataFrame, prefix: str) -> DataFrame:
    if not may_have_hidden_files(lines.sparkSession, prefix):
        return lines
    hidden_files = list_hidden_files(lines.sparkSession, prefix)
    return (
        lines
        if hidden_files.isEmpty()
        else lines.union(read_file_lines(hidden_files).select(lines.columns))
    )


def parse_delivery_date(file_path: Column | str = "file_path") -> Column:
    """Parse the date from a raw file's ``YYYY/MM/DD`` folders, or return null if there are none."""
    date_path = F.regexp_extract(file_path, r"(?:.*/|\A)(\d{4}/\d\d/\d\d)/", 1)
    return F.translate(date_path, "/", "-").try_cast("date")


def read_jsonpaths(spark: SparkSession, uri: str) -> list[str]:
    """Read the paths from a file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    document = json.loads(Location(spark, uri).read_text())
    paths = document.get("jsonpaths") if isinstance(document, dict) else None
    if not isinstance(paths, list) or not all(isinstance(path, str) for path in paths):
        raise ValueError(
            f'{uri} must hold an object with a list of strings under "jsonpaths"'
        )
    return paths


def _to_raw_records(text_rows: DataFrame, *extra_columns: Column) -> DataFrame:
    # Spark reports the path as a URI, where a plus sign is literal and must not decode to a space.
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path = F.when(uri.contains("%"), decoded).otherwise(uri)
    return text_rows.select(
        path.alias("file_path"), F.col("value").alias("raw_text"), *extra_columns
    )
