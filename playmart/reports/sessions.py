"""Session-level reports on the activity log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import time_bucket_index
from playmart.functions.events import ADVERT, event_dedup_key, is_play, is_page
from playmart.matching.exact import JOIN_KEY, get_keyed_plays
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.operators.sequences import with_next_row, with_running_totals
from playmart.schemas import SESSION_KEY
from playmart.storage.scratch import materialize


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each logged-in session: time span, counts, entry and exit pages, level changes."""
    distinct_events = (
        filter_not_null(events, *SESSION_KEY, "ts")
        .select(
            *SESSION_KEY,
            "ts",
            "item_session",
            "page",
            "level",
            event_dedup_key().alias("event"),
        )
        .distinct()
    )
    sort_key = F.struct("ts", "item_session", "page")
    return distinct_events.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count("*").alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(is_page(ADVERT)).alias("adverts"),
        F.min(sort_key)["page"].alias("entry_page"),
        F.max(sort_key)["page"].alias("exit_page"),
        F.expr("min(level) IS DISTINCT FROM max(level) AS level_changed"),
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions. A null ``to_page`` marks the end of a session."""
    order_by = ["ts", "item_session", "page"]
    page_views = (
        filter_not_null(events, *SESSION_KEY, "ts", "page")
        .select(*SESSION_KEY, *order_by)
        .distinct()
    )
    transitions = with_next_row(
        page_views, SESSION_KEY, order_by, time_bucket_index("ts")
    ).selectExpr("user_id", "page AS from_page", "next.page AS to_page")
    probability = F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    return (
        transitions.groupBy("from_page", "to_page")
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
        .withColumn("probability", probability)
    )


def compute_skip_rates(
    events: DataFrame, skip_threshold: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Compute per song how often the session's next play starts in under ``skip_threshold``."""
    session_ts_keys = [*SESSION_KEY, "ts"]
    plays = filter_not_null(
        get_keyed_plays(events), *session_ts_keys, *JOIN_KEY
    ).select(*session_ts_keys, *JOIN_KEY)
    skip_flags = with_next_row(
        plays.select(session_ts_keys).distinct(),
        SESSION_KEY,
        ["ts"],
        time_bucket_index("ts"),
    ).select(
        *session_ts_keys,
        (F.col("next.ts") - F.col("ts") < F.lit(skip_threshold)).alias("is_skip"),
    )
    return (
        join_lookup(plays.distinct(), skip_flags, session_ts_keys, skew_of=plays)
        .groupBy(*JOIN_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count("is_skip").alias("followed"),
            F.count_if("is_skip").alias("skipped"),
        )
        .withColumn("skip_rate", F.try_divide("skipped", "followed"))
    )


def find_conflicting_sessions(events: DataFrame) -> DataFrame:
    """Find sessions that overlap in time with the same user's sessions at another location.

    Running totals avoid a pairwise self-join. A session's overlap count is the number of sessions
    started by its end, minus those that ended before its start. The count among the user's sessions
    at the same location is then subtracted from the count among all of their sessions.
    """
    sessions = materialize(
        filter_not_null(events, *SESSION_KEY, "ts", "location")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("location").alias("location"),
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
        )
    )
    scoped_sessions = sessions.selectExpr(
        "*", "stack(2, 1, '', -1, location) AS (sign, place)"
    )
    boundaries = scoped_sessions.selectExpr(
        "*", "stack(2, started, true, ended, false) AS (at, is_start)"
    )
    partition_keys = ["user_id", "sign", "place"]
    boundary_counts = boundaries.groupBy(*partition_keys, "at").agg(
        F.expr("count_if(is_start) AS starts"),
        F.expr("count_if(NOT is_start) AS stops"),
    )
    running_totals = with_running_totals(
        boundary_counts,
        partition_keys,
        ["at"],
        time_bucket_index("at"),
        {"begun": "starts", "stopped": "stops"},
    )
    return (
        join_lookup(boundaries, running_totals, [*partition_keys, "at"])
        .groupBy(sessions.columns)
        .agg(F.expr("sum(sign * if(is_start, stops - stopped, begun)) AS conflicts"))
        .filter("conflicts > 0")
    )
