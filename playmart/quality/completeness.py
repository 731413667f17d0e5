"""Checks for missing, duplicate and late-arriving events between the app and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of
from playmart.functions.events import (
    ALLOWED_DELAY_DAYS,
    arrival_delay_days,
    event_dedup_key,
)
from playmart.matching.exact import (
    JOIN_KEY,
    with_catalog_join_key,
    get_keyed_plays,
    get_match_keys,
)
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.operators.sequences import with_next_row
from playmart.schemas import SESSION_KEY, SONGPLAYS


def reconcile_play_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reconcile daily staged play counts with the resulting fact row counts.

    ``plays - unmatched + extra_matches - merged - incomplete = fact_rows``
    """
    plays = get_keyed_plays(events).select(day_of("ts").alias("play_date"), *JOIN_KEY)
    catalog_counts = (
        with_catalog_join_key(catalog)
        .groupBy(*JOIN_KEY)
        .agg(F.count("*").alias("matches"))
    )
    staged_counts = (
        join_lookup(plays, catalog_counts, JOIN_KEY, "left")
        .groupBy("play_date")
        .agg(
            F.count("*").alias("plays"),
            F.count("matches").alias("matched"),
            F.sum("matches").alias("matches"),
        )
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in SONGPLAYS.required)
    )
    fact_counts = (
        get_match_keys(events, catalog)
        .groupBy(day_of("ts").alias("play_date"))
        .agg(
            F.count("*").alias("candidates"), F.count_if(is_complete).alias("fact_rows")
        )
    )
    return _outer_join_counts(staged_counts, fact_counts, "play_date").selectExpr(
        "play_date",
        "plays",
        "plays - matched AS unmatched",
        "matches - matched AS extra_matches",
        "matches - candidates AS merged",
        "candidates - fact_rows AS incomplete",
        "fact_rows",
    )


def measure_lateness(events: DataFrame) -> DataFrame:
    """Count each delivery's duplicate events, and bucket its new events by arrival delay."""
    delivered = filter_not_null(events, "log_date")
    delays = (
        delivered.groupBy(event_dedup_key(), day_of("ts").alias("ts"))
        .agg(F.min("log_date").alias("log_date"))
        .select("log_date", arrival_delay_days().alias("delay"))
    )
    delay_buckets = {
        "undated": "delay IS NULL",
        "early": "delay < 0",
        "on_time": "delay = 0",
        "late": f"delay BETWEEN 1 AND {ALLOWED_DELAY_DAYS}",
        "very_late": f"delay > {ALLOWED_DELAY_DAYS}",
    }
    new_event_counts = delays.groupBy("log_date").agg(
        F.count("*").alias("events"),
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in delay_buckets.items()
        ],
        F.max("delay").alias("max_delay"),
    )
    return (
        delivered.groupBy("log_date")
        .agg(F.count("*").alias("delivered"))
        .join(new_event_counts, "log_date", "left")
        .fillna(0, ["events", *delay_buckets])
        .selectExpr(
            "log_date",
            "delivered",
            "delivered - events AS repeats",
            *delay_buckets,
            "max_delay",
        )
    )


def detect_volume_anomalies(
    events: DataFrame, days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compare each day's row count with ``usual``, the median over the preceding ``days`` days.

    ``status`` is ``low`` or ``high`` if they differ by more than ``factor``, ``missing`` for a day
    without a delivery, ``no_history`` if the lookback window has no deliveries, and otherwise
    ``normal``. Days with neither a delivery nor history, or after the last delivery, are omitted.
    """
    daily_counts = filter_not_null(events, "log_date").groupBy("log_date").count()
    delivered = F.col("delivered")
    baseline = F.col("usual")
    status = (
        F.when(delivered == 0, "missing")
        .when(baseline.isNull(), "no_history")
        .when(delivered * factor < baseline, "low")
        .when(delivered > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        daily_counts.selectExpr("*", f"explode(sequence(0, {days})) AS later")
        .groupBy(F.date_add("log_date", "later").alias("log_date"))
        .agg(
            F.expr("sum(if(later = 0, count, 0)) AS delivered"),
            F.expr("median(if(later > 0, count, NULL)) AS usual"),
        )
        .filter(F.col("log_date") <= daily_counts.agg(F.max("log_date")).scalar())
        .withColumn("status", status)
    )


def find_request_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's request sequence, with the timestamps before and after each."""
    requests = (
        filter_not_null(events, *SESSION_KEY, "item_session")
        .groupBy(*SESSION_KEY, "item_session")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return (
        with_next_row(
            requests, SESSION_KEY, ["item_session"], F.shiftright("item_session", 16)
        )
        .filter("next.item_session - 1 > item_session")
        .selectExpr(
            *SESSION_KEY,
            "item_session + 1 AS first_missing",
            "next.item_session - 1 AS last_missing",
            "last_ts AS last_seen",
            "next.first_ts AS next_seen",
        )
    )


def _outer_join_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Combine two sets of counts as a null-safe full outer join, filling missing counts with 0."""
    combined = union_by_name([left, right])
    count_columns = [name for name in combined.columns if name != key]
    return (
        combined.groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .fillna(0, count_columns)
    )
