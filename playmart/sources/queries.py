"""Named queries on the archived raw delivery in ``folder``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.json_values import extract_paths, split_concatenated_json
from playmart.sources.records import build_event_format
from playmart.sources.snapshot import Snapshot

# Fields logged by newer clients that are not in the staging schema, plus the raw user ID.
CLIENT_PATHS = {
    "user_ref": "$['userId']",
    "app_version": "$['client']['app']['version']",
    "offline": "$.client.offline",
    "first_experiment": "$['experiments'][0]",
    "third_experiment": "$.experiments[2]",
}


def extract_json_paths(
    spark: SparkSession, folder: str, paths: Mapping[str, str] = CLIENT_PATHS
) -> DataFrame:
    """Extract nested fields and array elements that staging drops from raw records, as strings."""
    return extract_paths(Snapshot(spark, folder).event_records, paths)


def salvage_glued_events(spark: SparkSession, folder: str) -> DataFrame:
    """Recover valid events from archived log lines rejected for containing concatenated objects."""
    snapshot = Snapshot(spark, folder)
    split_records = split_concatenated_json(snapshot.archived_lines).filter("was_glued")
    return build_event_format(snapshot.event_paths).accepted(split_records)
