"""Named reports. ``folder`` is the path to a warehouse or a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import charts, listeners, plays, service, sessions, subscriptions
from playmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
)
from playmart.sources.snapshot import Snapshot, read_table, read_tables

# Example ad hoc query that uses all seven tables.
WEEKEND_ARTISTS_SQL = """
    WITH heard AS (
        SELECT artist_id, user_id, count(*) AS plays
        FROM songplays
        WHERE start_time IN (SELECT start_time FROM time WHERE weekday IN ('0', '6'))
        GROUP BY 1, 2
    ),
    audience AS (
        SELECT artist_id, sum(plays) AS weekend_plays, count(*) AS subscribers
        FROM heard
        JOIN (SELECT user_id FROM users WHERE level = 'paid'
              UNION
              SELECT user_id FROM staging_events WHERE page = 'Subscribe') USING (user_id)
        GROUP BY 1
    ),
    names AS (SELECT artist_id, min(name) AS name FROM artists GROUP BY 1),
    repertoire AS (
        SELECT artist_id, count(DISTINCT song_id) AS songs
        FROM (SELECT artist_id, song_id FROM songs
              UNION ALL
              SELECT artist_id, song_id FROM staging_songs)
        GROUP BY 1
    )
    SELECT artist_id, name, coalesce(songs, 0) AS songs, weekend_plays, subscribers
    FROM audience LEFT JOIN names USING (artist_id) LEFT JOIN repertoire USING (artist_id)
    ORDER BY weekend_plays DESC, artist_id
"""


def plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays by subscription level (free or paid)."""
    return plays.count_plays_by_level(*read_tables(spark, folder, SONGPLAYS, USERS))


def plays_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return play counts per user, highest first."""
    return plays.by_user(read_table(spark, folder, SONGPLAYS))


def run_star_sql(
    spark: SparkSession, folder: str, query: str = WEEKEND_ARTISTS_SQL
) -> DataFrame:
    """Run a SQL query over the seven tables; defaults to subscribers' weekend plays by artist."""
    return Snapshot(spark, folder).sandbox(*ALL_TABLES).sql(query)


def level_report_overcount(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ``plays_by_level`` with counts by the level users had at play time."""
    return plays.compute_level_overcount(*read_tables(spark, folder, SONGPLAYS, USERS))


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners by weekday, hour and subscription level."""
    return plays.count_plays_by_weekday_and_hour(
        *read_tables(spark, folder, SONGPLAYS, TIME)
    )


def plays_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners by month, level, gender and release decade, with all subtotals."""
    return plays.cube(*read_tables(spark, folder, SONGPLAYS, USERS, SONGS))


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly top 100 songs, with their position in the previous week."""
    return charts.build_weekly_chart(*read_tables(spark, folder, SONGPLAYS, SONGS))


def song_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rated song's likes, dislikes and approval score (Wilson lower bound)."""
    return charts.approval(read_table(spark, folder, STAGING_EVENTS))


def top_artists_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's top five artists, with the lift over their overall share of plays."""
    return charts.rank_artists_by_location(
        *read_tables(spark, folder, SONGPLAYS, ARTISTS)
    )


def artist_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly share of listening time, both pro-rata and user-centric."""
    return charts.compute_listening_time(*read_tables(spark, folder, SONGPLAYS, SONGS))


def active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners, and new listeners."""
    return listeners.count_daily_active_listeners(read_table(spark, folder, SONGPLAYS))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each weekly listener cohort that is active in each later week."""
    return listeners.retention(read_table(spark, folder, SONGPLAYS))


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each listener's activity counts, top artist and longest daily streak."""
    return listeners.build_listener_profiles(read_table(spark, folder, SONGPLAYS))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each logged-in session: time span, plays, entry and exit pages, level changes."""
    return sessions.summarize_sessions(read_table(spark, folder, STAGING_EVENTS))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weekly conversion funnel of free sessions, from the plans page to subscription."""
    return subscriptions.build_upgrade_funnel(read_table(spark, folder, STAGING_EVENTS))


def subscriber_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Count users entering and leaving each level per day, with the resulting user total."""
    return subscriptions.compute_level_movements(
        read_table(spark, folder, STAGING_EVENTS)
    )


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count page-to-page transitions and session exits for each page."""
    return sessions.count_page_transitions(read_table(spark, folder, STAGING_EVENTS))


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each song is skipped within 30 seconds."""
    return sessions.compute_skip_rates(read_table(spark, folder, STAGING_EVENTS))


def shared_account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that overlap with the same user's sessions at another location."""
    return sessions.find_conflicting_sessions(read_table(spark, folder, STAGING_EVENTS))


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent plays in each hour."""
    return service.compute_hourly_peak_concurrency(
        read_table(spark, folder, STAGING_EVENTS)
    )


def usage_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize usage and failed requests by client product, version and device."""
    return service.summarize_client_usage(read_table(spark, folder, STAGING_EVENTS))
