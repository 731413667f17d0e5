"""Incremental loading of catalog files, tracked in a ledger of processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.merging import union_by_name
from playmart.schemas import BIGINT, INT, STAGING_SONGS, STRING, TableSpec, build_schema
from playmart.sources.listing import list_files, read_whole_files
from playmart.sources.records import CATALOG_FORMAT
from playmart.storage.batch import ACCEPTED, REJECTED, SKIPPED, read_folders
from playmart.storage.table import Table
from playmart.storage.warehouse import Warehouse

_FILE_SCHEMA = build_schema(file_path=STRING, bytes=BIGINT, song_id=STRING)
CATALOG_LEDGER = TableSpec(
    "catalog_ledger", build_schema(_FILE_SCHEMA, run_no=INT, status=STRING)
)
_STATUS_BY_VERDICT = {ACCEPTED: "loaded", REJECTED: "rejected", SKIPPED: "skipped"}
_RUN_MARKER = "catalog run"


def load_new_files(warehouse: Warehouse, prefix: str) -> DataFrame:
    """Stage the files under ``prefix`` that are not yet in the ledger, and return the full ledger.

    The staging commit records the folders the run wrote, and the ledger is populated from those.
    If a run fails between the two commits, the next run updates the ledger before listing files.
    """
    staging = warehouse[STAGING_SONGS].create()
    ledger = warehouse[CATALOG_LEDGER].create()
    _record_last_run(staging, ledger)
    new_files = list_files(warehouse.spark, prefix).join(
        ledger.read(), "file_path", "left_anti"
    )
    records = read_whole_files(new_files).withColumn(
        "bytes", F.octet_length("raw_text").cast(BIGINT)
    )
    draft = staging.draft(CATALOG_FORMAT.parse(records))
    folders = {
        status: draft.batch.paths(verdict)
        for verdict, status in _STATUS_BY_VERDICT.items()
    }
    draft.commit(
        {
            _RUN_MARKER: {
                "number": (ledger.mark(_RUN_MARKER) or 0) + 1,
                "folders": folders,
            }
        }
    )
    _record_last_run(staging, ledger)
    return ledger.read()


def _record_last_run(staging: Table, ledger: Table) -> None:
    run = staging.mark(_RUN_MARKER)
    if not run or run["number"] == ledger.mark(_RUN_MARKER):
        return
    files = union_by_name(
        read_folders(staging.spark, _FILE_SCHEMA, paths).withColumn(
            "status", F.lit(status)
        )
        for status, paths in run["folders"].items()
    )
    song_id = F.when(F.col("status") == _STATUS_BY_VERDICT[ACCEPTED], F.col("song_id"))
    entries = files.withColumns({"song_id": song_id, "run_no": F.lit(run["number"])})
    ledger.append(entries, marks={_RUN_MARKER: run["number"]})
