"""Song and artist rankings, approval scores and listening time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import month_start, week_start
from playmart.functions.events import DISLIKE, LIKE, is_page
from playmart.matching.exact import JOIN_KEY, with_event_join_key
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.operators.ranking import desc_nulls_last, top_n_per_group
from playmart.reports.plays import aggregate_audience
from playmart.schemas import SESSION_KEY
from playmart.storage.scratch import materialize

# Metrics used to rank songs and artists. Ties are broken by ID.
_RANKING_COLUMNS = ("listeners", "plays")


def build_weekly_chart(
    songplays: DataFrame, songs: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each week's top songs by listeners, with their position in the previous week.

    The previous position may be outside the top N, but is computed without sorting a full week.
    """
    week = week_start("start_time").alias("week_start")
    weekly_counts = materialize(
        aggregate_audience(filter_not_null(songplays, "start_time"), week, "song_id")
    )
    order_by = [*desc_nulls_last(*_RANKING_COLUMNS), "song_id"]
    chart = materialize(
        top_n_per_group(
            weekly_counts, ["week_start"], order_by, top_n, "chart_position"
        )
    )
    previous_counts = weekly_counts.withColumn(
        "week_start", F.date_add("week_start", 7)
    )
    returning_songs = previous_counts.join(
        chart, ["week_start", "song_id"], "left_semi"
    )
    previous_positions = _compute_chart_positions(
        returning_songs, previous_counts
    ).withColumnRenamed("position", "previous_position")
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return (
        chart.join(previous_positions, ["week_start", "song_id"], "left")
        .join(titles, "song_id", "left")
        .selectExpr(
            "week_start",
            "bigint(chart_position) AS chart_position",
            "song_id",
            "title",
            "listeners",
            "plays",
            "previous_position",
        )
    )


def _compute_chart_positions(
    target_songs: DataFrame, weekly_counts: DataFrame
) -> DataFrame:
    """Compute the weekly ``position`` of ``target_songs``, a small subset of ``weekly_counts``.

    The position is the number of songs with better ranking metrics, taken from a histogram of
    those metrics, plus the number of tied songs with a lower or equal ID.
    """
    rank_keys = ["week_start", *_RANKING_COLUMNS]
    rank_window = Window.partitionBy("week_start").orderBy(
        *desc_nulls_last(*_RANKING_COLUMNS)
    )
    histogram = weekly_counts.groupBy(rank_keys).count()
    rank_offsets = histogram.withColumn(
        "ahead", F.sum("count").over(rank_window) - F.col("count")
    )
    return (
        join_lookup(
            weekly_counts.withColumnRenamed("song_id", "rival"), target_songs, rank_keys
        )
        .groupBy(*rank_keys, "song_id")
        .agg(F.expr("count_if(rival <= song_id) AS level"))
        .join(rank_offsets, rank_keys)
        .selectExpr("week_start", "song_id", "ahead + level AS position")
    )


def rank_artists_by_location(
    songplays: DataFrame, artists: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each location's top artists by listeners.

    ``lift`` is the artist's share of plays in that location divided by their share of all plays.
    """
    audience_counts = materialize(
        aggregate_audience(
            filter_not_null(songplays, "location"), "location", "artist_id"
        )
    )
    order_by = [*desc_nulls_last(*_RANKING_COLUMNS), "artist_id"]
    top_artists = top_n_per_group(
        audience_counts, ["location"], order_by, top_n, "artist_rank"
    )
    location_totals = audience_counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    artist_totals = (
        union_by_name(
            [
                audience_counts.select("artist_id", "plays"),
                artists.select("artist_id", "name"),
            ]
        )
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("artist_plays"), F.min("name").alias("name"))
    )
    overall_share = F.col("artist_plays") / audience_counts.agg(F.sum("plays")).scalar()
    lift = (F.expr("plays / location_plays") / overall_share).alias("lift")
    enriched = join_lookup(
        top_artists.join(location_totals, "location"), artist_totals, ["artist_id"]
    )
    return enriched.select(
        "location", "artist_rank", "artist_id", "name", "listeners", "plays", lift
    )


def approval(events: DataFrame, z: float = 1.96) -> DataFrame:
    """Count likes and dislikes per rated song, using only each user's latest rating.

    ``approval`` is the lower bound of the Wilson score interval for the share of likes at z-score
    ``z``, so a song with a single like does not outrank one with 90 likes out of 100.
    """
    ratings = with_event_join_key(events.filter(F.col("page").isin(LIKE, DISLIKE)))
    latest_ratings = (
        filter_not_null(ratings, "user_id", *JOIN_KEY)
        .groupBy(*JOIN_KEY, "user_id")
        .agg(F.max(F.struct("ts", "item_session", "page"))["page"].alias("page"))
    )
    likes = F.count_if(is_page(LIKE))
    dislikes = F.count_if(is_page(DISLIKE))
    votes = F.count("*")
    margin = z * F.sqrt(likes / votes * dislikes + z**2 / 4)
    lower_bound = F.when(
        likes > 0, (likes + z**2 / 2 - margin) / (votes + z**2)
    ).otherwise(0.0)
    return latest_ratings.groupBy(*JOIN_KEY).agg(
        likes.alias("likes"), dislikes.alias("dislikes"), lower_bound.alias("approval")
    )


def compute_listening_time(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's monthly listening time and share under two royalty models.

    ``pooled_share`` is the pro-rata share of all seconds played. ``listener_share`` is user-centric:
    every listener has equal weight, however much they listen. Duplicate plays count once.
    """
    durations = (
        songs.filter("duration > 0 AND duration < double('infinity')")
        .groupBy("song_id")
        .agg(F.max("duration").alias("duration"))
    )
    plays = filter_not_null(songplays, "start_time").select(
        *SESSION_KEY, "start_time", "song_id", "artist_id"
    )
    user_month_keys = ["month_start", "user_id"]
    user_artist_totals = materialize(
        join_lookup(plays, durations, ["song_id"])
        .distinct()
        .withColumn("month_start", month_start("start_time"))
        .groupBy(*user_month_keys, "artist_id")
        .agg(F.count("*").alias("plays"), F.sum("duration").alias("seconds"))
    )
    user_totals = user_artist_totals.groupBy(user_month_keys).agg(
        F.sum("seconds").alias("user_seconds")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("user_seconds").alias("month_seconds"), F.count("*").alias("users")
    )
    artist_totals = (
        join_lookup(user_artist_totals, user_totals, user_month_keys)
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
            F.expr("sum(seconds / user_seconds) AS fractions"),
        )
    )
    return join_lookup(
        artist_totals, monthly_totals, ["month_start"], skew_of=user_artist_totals
    ).selectExpr(
        "month_start",
        "artist_id",
        "plays",
        "seconds",
        "seconds / month_seconds AS pooled_share",
        "fractions / users AS listener_share",
    )
