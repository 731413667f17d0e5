"""Subscription reports: the upgrade funnel and user counts per subscription level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, micros_between, week_start
from playmart.functions.events import CHECKOUT, PLANS, SUBSCRIBE, is_page
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.operators.sequences import exact_median
from playmart.plans.marts import find_level_changes
from playmart.schemas import SESSION_KEY
from playmart.storage.scratch import materialize


def build_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per week in which a free user views plans, checks out and subscribes.

    The steps must occur in that order. ``median_seconds`` is the exact median time from the first
    step to the last.
    """
    is_entry = is_page(PLANS) & (F.col("level") == "free")
    funnel_events = materialize(
        filter_not_null(events, *SESSION_KEY, "ts")
        .filter(is_entry | F.col("page").isin(CHECKOUT, SUBSCRIBE))
        .select(*SESSION_KEY, "page", "ts")
    )
    entered = (
        funnel_events.filter(is_page(PLANS))
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("entry"))
    )
    entered = entered.withColumn("reached", F.col("entry"))
    checked_out = _advance_funnel_step(entered, funnel_events.filter(is_page(CHECKOUT)))
    subscribed = _advance_funnel_step(
        checked_out, funnel_events.filter(is_page(SUBSCRIBE))
    )

    week = week_start("entry").alias("week_start")
    stages = {"entered": entered, "checked_out": checked_out, "subscribed": subscribed}
    counts = (
        union_by_name(
            sessions.select(week, F.lit(1).alias(name))
            for name, sessions in stages.items()
        )
        .groupBy("week_start")
        .agg(*[F.count(name).alias(name) for name in stages])
    )
    conversion_times = subscribed.select(
        week, micros_between("entry", "reached").alias("micros")
    )
    medians = exact_median(
        conversion_times, ["week_start"], "micros", F.expr("micros DIV 1000000")
    )
    return counts.join(medians, "week_start", "left").selectExpr(
        "week_start", *stages, "median / 1e6 AS median_seconds"
    )


def _advance_funnel_step(sessions: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return the sessions that continue to one of ``page_views``, with the earliest such time."""
    later_views = join_lookup(page_views, sessions, SESSION_KEY).filter("ts >= reached")
    return materialize(
        later_views.groupBy(*SESSION_KEY, "entry").agg(F.min("ts").alias("reached"))
    )


def compute_level_movements(events: DataFrame) -> DataFrame:
    """Count user inflows, outflows and end-of-day ``users`` per day and subscription level.

    Only days on which a level gains or loses a user are included. A user's level carries forward
    until an event shows a different one.
    """
    movements = find_level_changes(events).select(
        day_of("ts").alias("day"),
        F.expr(
            "stack(2, level, if(level_before IS NULL, 'first_seen', 'moved_in'),"
            " level_before, 'moved_out') AS (level, movement)"
        ),
    )
    movement_types = ("first_seen", "moved_in", "moved_out")
    cumulative_window = Window.partitionBy("level").orderBy("day")
    return (
        filter_not_null(movements, "level")
        .groupBy("day", "level")
        .agg(
            *[
                F.count_if(F.col("movement") == name).alias(name)
                for name in movement_types
            ]
        )
        .withColumn(
            "users",
            F.expr("sum(first_seen + moved_in - moved_out)").over(cumulative_window),
        )
    )
