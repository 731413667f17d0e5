"""One named query per basic ETL operation, for inspecting a load step or as a usage example.

``folder`` is the path of a warehouse or a warehouse export, and is never modified.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.coercion import coerce
from playmart.functions.dates import calendar_parts, from_epoch_millis, weekday
from playmart.functions.events import is_play
from playmart.matching.exact import join_catalog
from playmart.operators.constraints import (
    cast_to_schema,
    assert_not_null,
    with_identity_column,
)
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup, join_many_to_many, not_in
from playmart.operators.ranking import first_per_key, desc_nulls_last, asc_nulls_last
from playmart.plans.merges import PLAY_RECENCY_COLUMNS
from playmart.plans.star import song_rows, user_rows, rename_artist_columns
from playmart.quality.keys import find_orphan_rows, find_duplicate_keys
from playmart.quality.preflight import flag_rule_violations
from playmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    BIGINT,
    INT,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    STRING,
    USERS,
    build_schema,
)
from playmart.sources.json_values import extract_paths
from playmart.sources.records import CATALOG_FORMAT, build_event_format
from playmart.sources.snapshot import Snapshot, read_table, read_tables
from playmart.storage import distribution
from playmart.storage.scratch import create_scratch_folder
from playmart.storage.warehouse import Warehouse


def load_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived log into typed rows, mapping columns by JSONPath."""
    snapshot = Snapshot(spark, folder)
    return build_event_format(snapshot.event_paths).accepted(snapshot.event_records)


def load_json_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived catalog into typed rows, mapping JSON keys to columns by name."""
    return CATALOG_FORMAT.accepted(Snapshot(spark, folder).catalog_records)


def json_path(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the song field of each archived log record as a string."""
    return extract_paths(Snapshot(spark, folder).event_records, {"song": "$.song"})


def load_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each archived log record's length and user id to integers, or null if invalid."""
    paths = {"length": "$.length", "user_id": "$.userId"}
    raw_values = extract_paths(Snapshot(spark, folder).event_records, paths)
    return raw_values.withColumns({name: coerce(name, BIGINT) for name in paths})


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the songplays fact table."""
    return read_table(spark, folder, SONGPLAYS)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the distinct staged (level, user_id) pairs into users and return the table."""
    snapshot = Snapshot(spark, folder)
    users = snapshot.sandbox(USERS)[USERS]
    staged_users = snapshot.read(STAGING_EVENTS).selectExpr(
        "level AS plan", "user_id AS account"
    )
    users.insert(["level", "user_id"], staged_users.distinct())
    return users.read()


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing staging tables next to a populated star schema and return table sizes."""
    warehouse = Snapshot(spark, folder).sandbox(*STAR_TABLES)
    warehouse.create_tables()
    return warehouse.sizes()


def drop_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the staging tables and return the sizes of the remaining tables."""
    warehouse = Snapshot(spark, folder).sandbox(*ALL_TABLES)
    for spec in STAGING_TABLES:
        warehouse[spec].drop()
    return warehouse.sizes()


def write_distributed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table bucketed by user id and read it back."""
    songplays = read_table(spark, folder, SONGPLAYS)
    path = create_scratch_folder(spark, "by-user")
    return distribution.write_distributed(
        songplays, path, "user_id", "start_time"
    ).rows()


def write_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Write the artists table range-partitioned by id and read it back."""
    artists = Warehouse(spark)[replace(ARTISTS, sort_across_files=True)]
    return artists.replace(read_table(spark, folder, ARTISTS)).rows()


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select the staged catalog's artist columns, renamed to match the artist dimension."""
    return rename_artist_columns(read_table(spark, folder, STAGING_SONGS)).select(
        ARTISTS.columns
    )


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Filter staged events to song plays."""
    return read_table(spark, folder, STAGING_EVENTS).filter(is_play())


def filter_and(spark: SparkSession, folder: str) -> DataFrame:
    """Filter staged events to song plays by paid users."""
    return read_table(spark, folder, STAGING_EVENTS).filter(
        is_play() & (F.col("level") == "paid")
    )


def assignment_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Cast valid fact rows to a schema with 32-bit ids and a string weekday."""
    flagged = flag_rule_violations(SONGPLAYS, read_table(spark, folder, SONGPLAYS))
    valid_rows = flagged.filter(F.isnull("reason")).select(
        "songplay_id", "user_id", "session_id", weekday("start_time").alias("weekday")
    )
    return cast_to_schema(
        valid_rows, build_schema(user_id=INT, session_id=INT, weekday=STRING)
    )


def require_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table, failing the job if a required column contains a null."""
    return assert_not_null(read_table(spark, folder, SONGPLAYS), SONGPLAYS.required)


def identity_column(spark: SparkSession, folder: str) -> DataFrame:
    """Add a generated ``version_id`` to each distinct staged song version."""
    return with_identity_column(
        song_rows(read_table(spark, folder, STAGING_SONGS)), "version_id"
    )


def join_natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join staged plays, including duplicates, to the catalog on artist name and title."""
    return join_catalog(*read_tables(spark, folder, *STAGING_TABLES))


def join_fact_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Join the fact table to the user dimension on user id (many-to-many)."""
    songplays, users = read_tables(spark, folder, SONGPLAYS, USERS)
    return join_many_to_many(
        songplays.select("user_id", "songplay_id"), users, ["user_id"]
    )


def join_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """Add the artist name to each fact row, using a broadcast join if the lookup is small."""
    songplays, artists = read_tables(spark, folder, SONGPLAYS, ARTISTS)
    names = first_per_key(
        artists.select("artist_id", "name"), ["artist_id"], asc_nulls_last("name")
    )
    return join_lookup(
        songplays.select("artist_id", "songplay_id"), names, ["artist_id"], "left"
    )


def anti_join_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged catalog records missing from the song dimension, with SQL NOT IN semantics."""
    return not_in(*read_tables(spark, folder, STAGING_SONGS, SONGS), "song_id")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user rows derived from staged events."""
    return user_rows(read_table(spark, folder, STAGING_EVENTS))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct user ids in the user dimension."""
    return read_table(spark, folder, USERS).select("user_id").distinct()


def one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user, taken from their latest staged play."""
    plays = filter_not_null(
        read_table(spark, folder, STAGING_EVENTS).filter(is_play()), "user_id"
    )
    return first_per_key(
        plays, ["user_id"], desc_nulls_last(*PLAY_RECENCY_COLUMNS)
    ).select(USERS.columns)


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count each song's plays that have a non-null start time."""
    songplays = read_table(spark, folder, SONGPLAYS)
    return songplays.groupBy("song_id").agg(F.count("start_time").alias("dated_plays"))


def order_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Sort songs by their count of plays with a non-null start time, descending."""
    return group_count(spark, folder).orderBy(F.desc("dated_plays"), "song_id")


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null song ids in the staged catalog."""
    return find_duplicate_keys(read_table(spark, folder, STAGING_SONGS), "song_id")


def audit_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find songs whose artist is missing from the artist dimension."""
    return find_orphan_rows(*read_tables(spark, folder, SONGS, ARTISTS), "artist_id")


def epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each staged user's registration time from epoch milliseconds to a timestamp."""
    signups = (
        read_table(spark, folder, STAGING_EVENTS)
        .select("user_id", "registration")
        .distinct()
    )
    return signups.withColumn("registered_at", from_epoch_millis("registration"))


def extract_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the hour (0-23) of each staged event."""
    return _calendar_part(spark, folder, "hour")


def extract_day(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the day of the month of each staged event."""
    return _calendar_part(spark, folder, "day")


def extract_week(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ISO week of each staged event."""
    return _calendar_part(spark, folder, "week")


def extract_month(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the month (1-12) of each staged event."""
    return _calendar_part(spark, folder, "month")


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the calendar year of each staged event."""
    return _calendar_part(spark, folder, "year")


def extract_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the day of the week (0 = Sunday) of each staged event."""
    return _calendar_part(spark, folder, "weekday")


def _calendar_part(spark: SparkSession, folder: str, part: str) -> DataFrame:
    events = read_table(spark, folder, STAGING_EVENTS)
    return events.select("ts", calendar_parts("ts")[part].alias(part))
