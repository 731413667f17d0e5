"""Transformations from staging to each table of the star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from playmart.functions.dates import calendar_parts
from playmart.functions.events import is_play
from playmart.matching.exact import match_plays
from playmart.operators.constraints import cast_to_schema
from playmart.operators.joins import anti_join
from playmart.schemas import (
    ARTISTS,
    INSERT_ONLY_DIMENSIONS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    TableSpec,
)


def user_rows(events: DataFrame) -> DataFrame:
    """Return distinct user rows from plays. A user with both free and paid plays has two rows."""
    return events.filter(is_play()).select(USERS.columns).distinct()


def song_rows(catalog: DataFrame) -> DataFrame:
    """Return distinct song rows, including unplayed songs. Values are not cleaned."""
    return catalog.select(SONGS.columns).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Return distinct artist rows. An artist with two names or locations has two rows."""
    return rename_artist_columns(catalog).select(ARTISTS.columns).distinct()


def rename_artist_columns(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist columns to match the artist dimension."""
    return catalog.withColumnsRenamed(
        {f"artist_{name}": name for name in ARTISTS.columns[1:]}
    )


def time_rows(events: DataFrame) -> DataFrame:
    """Return one time dimension row per distinct event timestamp, across all page types."""
    return with_calendar_columns(events.selectExpr("ts AS start_time").distinct())


def with_calendar_columns(times: DataFrame) -> DataFrame:
    """Derive calendar columns from ``start_time`` and cast to the time table's schema."""
    return cast_to_schema(times.withColumns(calendar_parts("start_time")), TIME.schema)


_BUILDERS = {
    SONGPLAYS.name: (match_plays, STAGING_TABLES),
    USERS.name: (user_rows, [STAGING_EVENTS]),
    SONGS.name: (song_rows, [STAGING_SONGS]),
    ARTISTS.name: (artist_rows, [STAGING_SONGS]),
    TIME.name: (time_rows, [STAGING_EVENTS]),
}


def build_candidate_rows(
    spec: TableSpec, read_staging: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Build the distinct rows for a star schema table, including those missing required values.

    ``read_staging`` reads a staging table, and is called only for the tables that are needed.
    """
    build, inputs = _BUILDERS[spec.name]
    return build(*map(read_staging, inputs))


def build_rows_to_insert(
    spec: TableSpec, read: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Return the candidate rows to append, excluding existing keys for insert-only dimensions."""
    candidates = build_candidate_rows(spec, read)
    if spec not in INSERT_ONLY_DIMENSIONS:
        return candidates
    if spec == USERS:
        # Deduplication leaves only a few rows per user, so the log need not be sampled for skew.
        return candidates.join(
            read(USERS).select("user_id").distinct(), "user_id", "left_anti"
        )
    return anti_join(candidates, read(spec), [spec.key], skew_of=read(STAGING_SONGS))
