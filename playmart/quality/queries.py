"""Named data quality checks. ``folder`` is the path to a warehouse or a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.merging import union_by_name
from playmart.quality import completeness, keys, raw_records
from playmart.quality.preflight import run_preflight_checks
from playmart.quality.profiles import profile_columns, profile_skew
from playmart.quality.staleness import find_discarded_values
from playmart.schemas import (
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.snapshot import Snapshot, read_table, read_tables
from playmart.storage.warehouse import Warehouse

# Candidate distribution keys for the large tables.
DISTRIBUTION_CANDIDATES = (
    (STAGING_EVENTS, ["page", "user_id", "session_id"]),
    (SONGPLAYS, ["song_id", "artist_id", "user_id", "session_id"]),
    (SONGS, ["song_id", "artist_id"]),
)


def load_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish every archived log line and catalog file that cannot be loaded, with the reason."""
    snapshot = Snapshot(spark, folder)
    errors = raw_records.find_rejected_records(
        snapshot.event_records, snapshot.event_paths, snapshot.catalog_records
    )
    return Warehouse(spark, target).publish("load_errors", errors)


def json_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown, miscased or inconsistently typed JSON keys in the archived delivery."""
    snapshot = Snapshot(spark, folder)
    return raw_records.detect_key_drift(
        snapshot.event_records, snapshot.event_paths, snapshot.catalog_records
    )


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, distinct counts and string lengths for every staging column."""
    snapshot = Snapshot(spark, folder)
    events_profile = profile_columns(snapshot.delivered_events, STAGING_EVENTS.name)
    return events_profile.unionByName(
        profile_columns(snapshot.read(STAGING_SONGS), STAGING_SONGS.name)
    )


def distribution_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the data skew of each candidate distribution key."""
    snapshot = Snapshot(spark, folder)
    return union_by_name(
        profile_skew(snapshot.read(spec).select(columns), spec.name)
        for spec, columns in DISTRIBUTION_CANDIDATES
    )


def discarded_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged updates to existing users, songs and artists that an insert-only load ignores."""
    return find_discarded_values(Snapshot(spark, folder).read)


def insert_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged rows that would fail a strict load, by table, column and rule."""
    return run_preflight_checks(Snapshot(spark, folder).read)


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null primary keys in the five star schema tables."""
    return keys.find_primary_key_violations(Snapshot(spark, folder).read)


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows whose time, user, song or artist key is missing from its dimension."""
    return keys.find_foreign_key_violations(Snapshot(spark, folder).read)


def reconcile_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily fact row counts with staged play counts, breaking down the differences."""
    return completeness.reconcile_play_counts(
        *read_tables(spark, folder, *STAGING_TABLES)
    )


def delivery_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure duplicate and late-arriving events in each daily delivery."""
    return completeness.measure_lateness(Snapshot(spark, folder).delivered_events)


def delivery_volume_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daily deliveries that are missing, or far smaller or larger than in the prior week."""
    return completeness.detect_volume_anomalies(
        Snapshot(spark, folder).delivered_events
    )


def session_item_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing log events from gaps in each session's request sequence numbers."""
    return completeness.find_request_gaps(read_table(spark, folder, STAGING_EVENTS))
