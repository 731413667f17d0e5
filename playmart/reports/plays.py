"""Play counts by level, user, time and other attributes. Each fact row counts as one play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import month_start
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name


def by_user(songplays: DataFrame) -> DataFrame:
    """Return play counts per user, highest first."""
    return _count_plays_per_user(songplays).orderBy(F.desc("plays"), "user_id")


def count_plays_by_level(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Count plays by the subscription level in the user dimension.

    A play counts once per matching user row, so the total can exceed the number of plays;
    ``compute_level_overcount`` shows by how much. Both sides are pre-aggregated before the join.
    """
    user_level_counts = users.groupBy("user_id", "level").count()
    return (
        _count_plays_per_user(songplays)
        .join(user_level_counts, "user_id")
        .groupBy("level")
        .agg(F.expr("sum(plays * count) AS plays"))
        .select("plays", "level")
    )


def compute_level_overcount(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile ``count_plays_by_level`` with counts by the level users had at play time.

    ``reported = at_play_time - missed + surplus``
    """
    plays_and_users = union_by_name(
        [
            songplays.selectExpr("user_id", "level", "1 AS play"),
            users.selectExpr("user_id", "level", "1 AS version"),
        ]
    )
    return (
        plays_and_users.groupBy("user_id", "level")
        .agg(F.count("play").alias("plays"), F.count("version").alias("versions"))
        .withColumn("all_plays", F.sum("plays").over(Window.partitionBy("user_id")))
        .groupBy("level")
        .agg(
            F.expr("sum(plays) AS at_play_time"),
            F.expr("sum(all_plays * versions) AS reported"),
            F.expr("sum(if(versions = 0, plays, 0)) AS missed"),
            F.expr("sum(if(versions = 0, 0, all_plays * versions - plays)) AS surplus"),
        )
    )


def count_plays_by_weekday_and_hour(
    songplays: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Count plays and listeners by weekday, hour and level, with the share of the level's plays.

    Plays with no match in the time dimension are kept, with a null weekday and hour.
    """
    plays = songplays.select("start_time", "level", "user_id")
    time_lookup = time_dim.select("start_time", "weekday", "hour").distinct()
    plays_with_time = join_lookup(plays, time_lookup, ["start_time"], "left")
    share = F.col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    return aggregate_audience(plays_with_time, "weekday", "hour", "level").withColumn(
        "share", share
    )


def cube(songplays: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Cube play and exact listener counts over month, level, gender and release decade.

    ``rolled_up`` is a bitmask of the rolled-up attributes: 8, 4, 2 and 1 in that order. Plays are
    pre-aggregated per user, so the expansion into 16 grouping sets applies to far fewer rows.
    """
    cube_cols = ("month_start", "level", "gender", "decade")
    song_decades = (
        songs.filter("year > 0")
        .groupBy("song_id")
        .agg(F.expr("max(year - year % 10) AS decade"))
    )
    user_genders = users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    plays = songplays.select(
        month_start("start_time").alias("month_start"), "level", "user_id", "song_id"
    )
    user_play_counts = (
        join_lookup(plays, song_decades, ["song_id"], "left")
        .groupBy("user_id", "month_start", "level", "decade")
        .count()
    )
    return (
        user_play_counts.join(user_genders, "user_id", "left")
        .cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
        .select("rolled_up", *cube_cols, "plays", "listeners")
    )


def aggregate_audience(songplays: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``plays`` and exact distinct ``listeners`` per group."""
    return songplays.groupBy(*keys).agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def _count_plays_per_user(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("user_id").agg(F.count("*").alias("plays"))
