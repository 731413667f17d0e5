"""Stage the hidden log files (names starting with ``_`` or ``.``) that a file stream ignores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from playmart.schemas import INT, STAGING_EVENTS, STRING, TableSpec, build_schema
from playmart.sources.listing import list_files, may_have_hidden_files, read_file_lines
from playmart.sources.records import build_event_format
from playmart.storage.scratch import IterationCheckpointer
from playmart.storage.warehouse import Warehouse

HIDDEN_LOG_FILES = TableSpec(
    "hidden_log_files", build_schema(file_path=STRING, sweep_no=INT)
)
_SWEEP_WRITER_ID = "hidden files sweep"


def stage_hidden_files(warehouse: Warehouse, prefix: str, paths: Sequence[str]) -> int:
    """Load each hidden log file into staging exactly once and return the number of new files.

    The files must be fully written and never renamed. The log stream must not be running, since
    the staging table supports only one writer. Each run first records its files in a tracking
    table, and those entries take effect only once staging has committed the run's ``sweep_no``.
    An interrupted run therefore neither loses nor duplicates a file, and all files are reloaded
    if the staging table is dropped.
    """
    if not may_have_hidden_files(warehouse.spark, prefix):
        return 0
    staging = warehouse[STAGING_EVENTS].create()
    tracking_table = warehouse[HIDDEN_LOG_FILES].create()
    sweep_no = (staging.mark(_SWEEP_WRITER_ID) or 0) + 1
    processed_files = tracking_table.read().filter(F.col("sweep_no") < sweep_no)
    hidden_files = list_files(warehouse.spark, prefix).filter("is_hidden")
    with IterationCheckpointer() as checkpointer:
        new_files = checkpointer.advance(
            hidden_files.join(processed_files, "file_path", "left_anti")
        )
        if new_file_count := new_files.count():
            tracking_table.replace(
                processed_files.union(new_files.select("file_path", F.lit(sweep_no)))
            )
            records = build_event_format(paths).parse(
                read_file_lines(new_files).drop("line_no")
            )
            staging.append(records, marks={_SWEEP_WRITER_ID: sweep_no})
    return new_file_count
