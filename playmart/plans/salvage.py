"""Reprocess raw records that were quarantined during a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.sources.json_values import split_concatenated_json
from playmart.sources.records import RecordFormat
from playmart.storage.table import Table


def reprocess_quarantine(staging: Table, record_format: RecordFormat) -> DataFrame:
    """Reload a staging table's quarantined records, and return the recovered rows.

    Concatenated JSON objects are split, and ``record_format`` may supply corrected JSON paths.
    Records that still fail stay quarantined, so a rerun adds no rows.
    """
    records = split_concatenated_json(
        staging.quarantined().select("file_path", "raw_text")
    ).drop("was_glued")
    return (
        staging.readmit(record_format.parse(records))
        .rows()
        .select(staging.spec.columns)
    )
