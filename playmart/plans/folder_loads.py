"""All-or-nothing event log loads per delivery folder: a bad record fails only its own folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import anti_join
from playmart.sources.records import build_event_format
from playmart.storage.batch import BLANK
from playmart.storage.scratch import materialize
from playmart.storage.table import Table


def load_valid_folders(
    staging: Table, lines: DataFrame, paths: Sequence[str]
) -> DataFrame:
    """Append the folders that contain no bad records, and return a load report per folder.

    All folders are validated in a single pass that parses each line once.

    Args:
        lines: Records with a ``line_no``, as returned by ``read_numbered_lines``.
    """
    folder = F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    parsed = materialize(
        build_event_format(paths).parse(lines).withColumn("folder", folder)
    )
    is_bad = F.col("reason") != BLANK
    valid_rows = parsed.filter("reason IS NULL").select(
        *staging.spec.columns, "file_path", "folder"
    )
    loaded = staging.append(
        anti_join(valid_rows, parsed.filter(is_bad), ["folder"])
    ).rows()

    folder_stats = parsed.groupBy("folder").agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(F.isnull("reason") | is_bad).alias("records"),
        F.count_if(is_bad).alias("bad_records"),
        F.min(F.when(is_bad, F.struct("file_path", "line_no"))).alias("first_bad"),
    )
    return folder_stats.join(
        loaded.groupBy("folder").count(), "folder", "left"
    ).selectExpr(
        "folder",
        "files",
        "records",
        "bad_records",
        "first_bad.file_path AS first_bad_file",
        "first_bad.line_no AS first_bad_line",
        "if(bad_records = 0, 'loaded', 'failed') AS status",
        "coalesce(count, 0) AS rows_loaded",
    )
