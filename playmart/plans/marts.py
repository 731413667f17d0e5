"""Data marts: a denormalized fact table, deduplicated artists and subscription level history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import MINUTE, time_bucket_index
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookups
from playmart.operators.ranking import first_per_key, asc_nulls_last
from playmart.operators.sequences import with_previous_row, with_running_totals
from playmart.plans.star import rename_artist_columns
from playmart.schemas import ARTISTS
from playmart.storage.scratch import materialize


def wide_songplays(
    songplays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    time: DataFrame,
) -> DataFrame:
    """Enrich each fact row with its user, song, artist and time attributes.

    Dimensions are deduplicated to the first row per key in ascending attribute order, so the
    joins never fan out. Unmatched keys get null attributes.
    """
    dimensions = [
        users.select("user_id", "first_name", "last_name", "gender"),
        songs.selectExpr("song_id", "title", "year AS release_year", "duration"),
        artists.selectExpr(
            "artist_id", "name AS artist_name", "location AS artist_location"
        ),
        time.select("start_time", "hour", "week", "weekday"),
    ]
    lookups = {}
    for dimension in dimensions:
        key, *attributes = dimension.columns
        lookups[key] = first_per_key(dimension, [key], asc_nulls_last(*attributes))
    fact = songplays.select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id"
    )
    return join_lookups(fact, lookups)


def select_canonical_artists(catalog: DataFrame) -> DataFrame:
    """Return one row per artist, choosing the name and location that appear on the most songs."""
    versions = (
        filter_not_null(rename_artist_columns(catalog), "artist_id")
        .groupBy(ARTISTS.columns)
        .agg(F.count_distinct("song_id").alias("support"))
    )
    dedup_order = [F.desc("support"), *asc_nulls_last(*ARTISTS.columns[1:])]
    version_counts = versions.groupBy("artist_id").agg(F.count("*").alias("versions"))
    return first_per_key(versions, ["artist_id"], dedup_order).join(
        version_counts, "artist_id"
    )


def find_level_changes(events: DataFrame) -> DataFrame:
    """Return each user's initial level and later changes, with the prior one in ``level_before``.

    When a user's events share a timestamp, the one with the highest ``item_session`` is used.
    """
    levels = (
        filter_not_null(events, "user_id", "ts", "level")
        .groupBy("user_id", "ts")
        .agg(F.max(F.struct("item_session", "level"))["level"].alias("level"))
    )
    return (
        with_previous_row(levels, ["user_id"], ["ts"], time_bucket_index("ts"))
        .selectExpr("user_id", "ts", "level", "previous.level AS level_before")
        .filter("level IS DISTINCT FROM level_before")
    )


def build_level_periods(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's free and paid periods, numbered in time order.

    A period ends where the next begins, and the current period has a null ``valid_to``.
    """
    changes = find_level_changes(events).selectExpr(
        "user_id", "ts", "level", "1 AS change"
    )
    period_starts = with_running_totals(
        materialize(changes),
        ["user_id"],
        ["ts"],
        time_bucket_index("ts", MINUTE),
        {"opened": "change"},
    )
    # Each level change opens a new period and closes the previous one.
    return (
        period_starts.selectExpr(
            "*", "explode(array(int(opened), int(opened) - 1)) AS period_no"
        )
        .filter("period_no > 0")
        .groupBy("user_id", "period_no")
        .agg(
            F.min_by("level", "ts").alias("level"),
            F.min("ts").alias("valid_from"),
            F.expr("max(if(opened > period_no, ts, NULL)) AS valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
