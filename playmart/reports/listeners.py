"""Active listener counts, cohort retention and listener profiles.

Per-user windows run over distinct days or weeks, so partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, week_start
from playmart.operators.filters import filter_not_null


def count_daily_active_listeners(songplays: DataFrame) -> DataFrame:
    """Return exact daily, 7-day, 28-day and new listener counts for each day with plays.

    Each active day is expanded to the dates before the user's next one, up to 28 days. A user then
    counts at most once per date, via their latest active day, avoiding a distinct count per period.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    spans = _active_days(songplays).select(
        "day",
        F.least(F.datediff(F.lead("day").over(user_window), "day"), F.lit(28)).alias(
            "span"
        ),
        F.isnull(F.lag("day").over(user_window)).alias("is_first"),
    )
    return (
        spans.groupBy("day", "span", "is_first")
        .count()
        .selectExpr("*", "explode(sequence(0, span - 1)) AS age")
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.expr("sum(if(age = 0, count, 0)) AS daily"),
            F.expr("sum(if(age < 7, count, 0)) AS last_7_days"),
            F.expr("sum(count) AS last_28_days"),
            F.expr("sum(if(age = 0 AND is_first, count, 0)) AS new_listeners"),
        )
        .filter("daily > 0")
        .withColumn("stickiness", F.expr("daily / last_28_days"))
    )


def retention(songplays: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new listeners that is active in each later week."""
    dated_plays = filter_not_null(songplays, "start_time")
    user_weeks = dated_plays.select(
        "user_id", week_start("start_time").alias("week")
    ).distinct()
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", "week")
        .count()
    )
    # Zero-fill inactive weeks up to the cohort's next active week, or through the last week of data.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    last_week = dated_plays.agg(week_start(F.max("start_time"))).scalar()
    return (
        cohort_activity.withColumn("cohort_size", F.first("count").over(cohort_window))
        .withColumn("until", F.date_sub(F.lead("week").over(cohort_window), 7))
        .withColumn("until", F.coalesce("until", last_week))
        .selectExpr("*", "explode(sequence(0, datediff(until, week) DIV 7)) AS later")
        .selectExpr(
            "cohort_week",
            "int(datediff(week, cohort_week) DIV 7 + later) AS week_no",
            "cohort_size",
            "if(later = 0, count, 0) AS active",
        )
        .withColumn("retention", F.expr("active / cohort_size"))
    )


def build_listener_profiles(songplays: DataFrame) -> DataFrame:
    """Summarize each listener's activity counts, top artist and longest daily streak."""
    artist_stats = (
        songplays.groupBy("user_id", "artist_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("plays"),
            F.count("*").alias("artists"),
            F.expr("min(struct(-count, artist_id)).artist_id AS top_artist_id"),
            F.max("count").alias("top_artist_plays"),
        )
    )
    distinct_counts = songplays.groupBy("user_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return (
        artist_stats.join(distinct_counts, "user_id")
        .join(_compute_streaks(songplays), "user_id", "left")
        .fillna(0, ["active_days", "longest_streak"])
        .select(
            "user_id",
            "plays",
            "songs",
            "artists",
            "sessions",
            "top_artist_id",
            "top_artist_plays",
            "active_days",
            "longest_streak",
            "streak_start",
        )
    )


def _compute_streaks(songplays: DataFrame) -> DataFrame:
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    return (
        _active_days(songplays)
        .withColumn("run", F.date_sub("day", row_num))
        .groupBy("user_id", "run")
        .agg(F.count("*").alias("days"), F.min("day").alias("start"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
            F.expr("min(struct(-days, start)).start AS streak_start"),
        )
    )


def _active_days(songplays: DataFrame) -> DataFrame:
    dated_plays = filter_not_null(songplays, "start_time")
    return dated_plays.select("user_id", day_of("start_time").alias("day")).distinct()
