"""Diagnose plays that are missing from the fact table or duplicated in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.matching.exact import (
    JOIN_KEY,
    with_catalog_join_key,
    get_keyed_plays,
    get_unmatched_plays,
)
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup


def diagnose_unmatched_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each played artist and song with no catalog match, with play statistics and a reason.

    The reason is ``incomplete`` (null artist or song), ``unknown_artist`` or ``unknown_title``.
    """
    unmatched = (
        get_unmatched_plays(events.select("page", *JOIN_KEY, "user_id", "ts"), catalog)
        .groupBy(*JOIN_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.max("ts").alias("last_played"),
        )
    )
    artists = (
        with_catalog_join_key(catalog)
        .select("artist")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    reason = (
        F.when(F.isnull("artist") | F.isnull("song"), "incomplete")
        .when(F.isnull("known"), "unknown_artist")
        .otherwise("unknown_title")
    )
    joined = join_lookup(
        unmatched, artists, ["artist"], "left", skew_of=get_keyed_plays(events)
    )
    return joined.select(*unmatched.columns, reason.alias("reason"))


def find_ambiguous_titles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each artist name and title with multiple song ids, and its count of extra fact rows."""
    ambiguous_titles = (
        filter_not_null(with_catalog_join_key(catalog), *JOIN_KEY, "song_id")
        .groupBy(*JOIN_KEY)
        .agg(
            F.count_distinct("song_id").alias("songs"),
            F.count_distinct("artist_id").alias("artists"),
            F.min("song_id").alias("first_song_id"),
        )
        .filter("songs > 1")
    )
    play_counts = (
        get_keyed_plays(events).groupBy(*JOIN_KEY).agg(F.count("*").alias("plays"))
    )
    return (
        ambiguous_titles.join(play_counts, list(JOIN_KEY), "left")
        .fillna({"plays": 0})
        .withColumn("surplus_rows", F.expr("plays * (songs - 1)"))
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )
