"""The exact-match join between plays and the catalog, used to build the fact table.

The event log has no song or artist ids, only the names sent by the client. A play matches every
catalog record with the same artist name and title. Trimming trailing spaces is the only
normalization applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.hashing import row_fingerprint
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_many_to_many, anti_join
from playmart.schemas import SESSION_KEY, SONGPLAYS

JOIN_KEY = ("artist", "song")
# Fact table columns sourced from the play event and from the catalog, respectively.
PLAY_COLUMNS = ("ts", "user_id", "level", "session_id", "location", "user_agent")
CATALOG_COLUMNS = ("song_id", "artist_id")


def with_event_join_key(events: DataFrame) -> DataFrame:
    """Trim trailing spaces from the ``artist`` and ``song`` join key columns."""
    return events.withColumns({name: F.rtrim(name) for name in JOIN_KEY})


def get_keyed_plays(events: DataFrame) -> DataFrame:
    return with_event_join_key(events.filter(is_play()))


def with_catalog_join_key(catalog: DataFrame) -> DataFrame:
    """Add the ``artist`` and ``song`` join key columns, with trailing spaces trimmed."""
    return catalog.withColumns(
        {"artist": F.rtrim("artist_name"), "song": F.rtrim("title")}
    )


def build_song_index(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-null join keys with their song and artist ids."""
    songs = filter_not_null(with_catalog_join_key(catalog), *JOIN_KEY)
    return songs.select(*JOIN_KEY, *CATALOG_COLUMNS).distinct()


def join_catalog(
    events: DataFrame, catalog: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the fact value columns and ``keep`` event columns for each play and matching song."""
    return join_index(events, build_song_index(catalog), keep)


def join_index(
    events: DataFrame, song_index: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``join_catalog``, but take a precomputed index from ``build_song_index``."""
    return select_fact_columns(
        _join_plays_to_index(events, song_index, [*PLAY_COLUMNS, *keep]), keep
    )


def _join_plays_to_index(
    events: DataFrame, song_index: DataFrame, play_columns: Sequence[Column | str]
) -> DataFrame:
    plays = filter_not_null(get_keyed_plays(events), *JOIN_KEY).select(
        *JOIN_KEY, *play_columns
    )
    return join_many_to_many(plays, song_index, JOIN_KEY).drop(*JOIN_KEY)


def select_fact_columns(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return matches.withColumnRenamed("ts", "start_time").select(
        *SONGPLAYS.value_columns, *keep
    )


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return distinct fact rows without surrogate keys: one per match, none for unmatched plays."""
    return join_catalog(events, catalog).distinct()


def get_match_keys(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the timestamp and ids of each ``match_plays`` row, for jobs that only need counts.

    The play's long string columns are hashed into one fingerprint to reduce shuffle size.
    """
    fingerprint = row_fingerprint(["level", "location", "user_agent"]).alias("texts")
    return (
        _join_plays_to_index(
            events, build_song_index(catalog), ["ts", *SESSION_KEY, fingerprint]
        )
        .distinct()
        .drop("texts")
    )


def get_unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return keyed plays with no catalog match, including those with a null artist or song."""
    return anti_join(get_keyed_plays(events), with_catalog_join_key(catalog), JOIN_KEY)
