"""Idempotent loads, and cleanup of the duplicates left by rerunning append-only loads."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.events import is_play
from playmart.matching.exact import (
    JOIN_KEY,
    join_index,
    with_catalog_join_key,
    get_keyed_plays,
    build_song_index,
)
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.operators.merging import (
    collect_distinct_days,
    narrowed_to,
    new_rows_partitioned_by_day,
    union_by_name,
    upsert,
    with_upsert_action,
)
from playmart.operators.ranking import desc_nulls_last, asc_nulls_last
from playmart.plans.marts import select_canonical_artists
from playmart.plans.star import artist_rows, with_calendar_columns
from playmart.schemas import ARTISTS, SESSION_KEY, SONGPLAYS, SONGS, TIME, USERS
from playmart.storage.scratch import IterationCheckpointer
from playmart.storage.table import Table
from playmart.storage.warehouse import Warehouse

# Sort columns for finding a user's latest play; the user attributes are only tiebreakers.
PLAY_RECENCY_COLUMNS = (
    "ts",
    "item_session",
    "level",
    "first_name",
    "last_name",
    "gender",
)


def merge_dimensions(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Upsert the user, song and artist dimensions, keeping one current row per key."""
    run_concurrently(
        warehouse.spark,
        lambda: merge_users(warehouse[USERS], events),
        lambda: merge_songs(warehouse[SONGS], catalog),
        lambda: merge_artists(warehouse[ARTISTS], catalog),
    )


def merge_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Insert new rows into the fact and time tables, and return the new fact rows."""
    new_songplays, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_songplays(warehouse[SONGPLAYS], events, catalog),
        lambda: merge_times(warehouse[TIME], events),
    )
    return new_songplays


def merge_songplays(
    songplays: Table, events: DataFrame, catalog: DataFrame, **options: Any
) -> DataFrame:
    """Append the matched plays missing from the fact table and return them with their new ids.

    Only the day partitions covered by the events are read, so the cost scales with the delivery
    rather than the table's history. ``options`` are passed to ``Table.append``.
    """
    return merge_songplays_with_index(
        songplays, events, build_song_index(catalog), **options
    )


def merge_songplays_with_index(
    songplays: Table, events: DataFrame, index: DataFrame, **options: Any
) -> DataFrame:
    """Like ``merge_songplays``, but use a precomputed index from ``build_song_index``."""
    plays = events.filter(is_play()).selectExpr("ts AS start_time", *SESSION_KEY)
    existing = songplays.read(collect_distinct_days(plays, "start_time"))
    with IterationCheckpointer() as checkpointer:
        existing = narrowed_to(existing, plays, plays.columns, checkpointer)
        new_rows = new_rows_partitioned_by_day(
            join_index(events, index), existing, "start_time", plays
        )
        return songplays.append(new_rows, gathered=True, **options).rows()


def filter_matched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays that match at least one catalog record."""
    catalog_keys = with_catalog_join_key(catalog).select(*JOIN_KEY).distinct()
    return join_lookup(get_keyed_plays(events), catalog_keys, JOIN_KEY, "left_semi")


def merge_times(time: Table, events: DataFrame) -> DataFrame:
    """Append the event timestamps missing from the time table and return the new rows."""
    times = events.selectExpr("ts AS start_time")
    existing = time.read(collect_distinct_days(events, "ts")).select("start_time")
    new_times = new_rows_partitioned_by_day(
        times, existing, "start_time", times.unionByName(existing)
    )
    return time.append(with_calendar_columns(new_times), gathered=True).rows()


def merge_users(users: Table, events: DataFrame) -> DataFrame:
    """Upsert one row per user, taken from their latest play if they have one.

    Returns the updated table with the ``action`` taken for each user.
    """
    existing = users.read()
    plays = filter_not_null(events.filter(is_play()), "user_id").select(
        "user_id", *PLAY_RECENCY_COLUMNS
    )
    merged = upsert(
        existing, plays, ["user_id"], desc_nulls_last(*PLAY_RECENCY_COLUMNS)
    )
    return users.replace(with_upsert_action(merged, existing, "user_id")).rows()


def merge_songs(songs: Table, catalog: DataFrame) -> DataFrame:
    """Upsert one row per song, preferring incoming records and among those the latest year.

    Returns the updated table with the ``action`` taken for each song.
    """
    existing = songs.read()
    incoming = catalog.select(SONGS.columns)
    merged = upsert(
        existing,
        filter_not_null(incoming, *SONGS.required),
        ["song_id"],
        song_dedup_order(),
    )
    # Incomplete records are excluded from the upsert; the table quarantines them on write.
    incomplete = incoming.filter("song_id IS NULL OR artist_id IS NULL")
    return songs.replace(
        union_by_name([with_upsert_action(merged, existing, "song_id"), incomplete])
    ).rows()


def song_dedup_order() -> list[Column]:
    return [*desc_nulls_last("year"), *asc_nulls_last("title", "artist_id", "duration")]


def merge_artists(artists: Table, catalog: DataFrame) -> DataFrame:
    """Upsert one row per artist, preferring the incoming version that appears on the most songs.

    Returns the updated table with the ``action`` taken for each artist.
    """
    existing = artists.read()
    incoming = select_canonical_artists(catalog)
    merged = upsert(
        existing, incoming, ["artist_id"], asc_nulls_last(*ARTISTS.columns[1:])
    )
    incomplete = artist_rows(catalog.filter("artist_id IS NULL"))
    return artists.replace(
        union_by_name([with_upsert_action(merged, existing, "artist_id"), incomplete])
    ).rows()


def fill_times(warehouse: Warehouse) -> DataFrame:
    """Backfill the fact timestamps missing from the time table and return the new rows.

    Without these rows, an inner join to the time dimension silently drops those plays.
    """
    timestamped_plays = filter_not_null(warehouse[SONGPLAYS].read(), "start_time")
    return merge_times(
        warehouse[TIME], timestamped_plays.selectExpr("start_time AS ts")
    )


def deduplicate_songplays_and_time(warehouse: Warehouse) -> DataFrame:
    """Remove the duplicates that repeated loads left in the fact and time tables.

    Among fact rows that differ only by id, the one with the smallest id is kept. Returns the
    deduplicated fact table with ``copies_removed``. Each table is replaced atomically, so an
    interrupted run leaves it either unchanged or fully deduplicated.
    """
    songplays = warehouse[SONGPLAYS]
    time = warehouse[TIME]
    deduplicated = (
        songplays.read()
        .groupBy(SONGPLAYS.value_columns)
        .agg(
            F.min("songplay_id").alias("songplay_id"),
            F.expr("count(*) - 1 AS copies_removed"),
        )
        .select(*SONGPLAYS.columns, "copies_removed")
    )
    songplays_batch, _ = run_concurrently(
        warehouse.spark,
        lambda: songplays.replace(deduplicated),
        lambda: time.replace(time.read().distinct()),
    )
    return songplays_batch.rows()
