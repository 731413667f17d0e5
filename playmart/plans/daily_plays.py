"""Incrementally maintained summary of plays per day and level that handles late-arriving data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, is_on_dates
from playmart.functions.events import event_dedup_key, is_play
from playmart.operators.filters import filter_not_null
from playmart.operators.merging import collect_distinct_days
from playmart.plans.cycles import all_plays
from playmart.schemas import BIGINT, DATE, STRING, TableSpec, build_schema
from playmart.storage.warehouse import Warehouse

DAILY_PLAYS = TableSpec(
    "daily_plays",
    build_schema(play_date=DATE, level=STRING, plays=BIGINT, listeners=BIGINT),
    day_of="play_date",
    folder_per_day=True,
)


def summarize_plays(events: DataFrame) -> DataFrame:
    """Count plays and listeners per day and level, deduplicating redelivered events."""
    plays = _filter_dated_plays(events).select(
        day_of("ts").alias("play_date"),
        "level",
        "user_id",
        event_dedup_key().alias("event"),
    )
    return (
        plays.distinct()
        .groupBy("play_date", "level")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
    )


def build_summary(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the summary table from all events, overwriting its contents."""
    warehouse[DAILY_PLAYS].replace(summarize_plays(events))


def apply_delivery(
    warehouse: Warehouse, events: DataFrame, log_date: date | None
) -> DataFrame:
    """Update the summary for one of the deliveries in ``events``.

    Distinct counts are not additive, so every day with a play in the delivery is recomputed.
    Other partitions are left untouched. Returns the summary with a ``plays_before`` column.
    """
    return _recompute_affected_days(
        warehouse, events, log_date, lambda days: events.filter(is_on_dates("ts", days))
    )


def apply_warehouse_delivery(warehouse: Warehouse, log_date: date) -> DataFrame:
    """Like ``apply_delivery``, but using the warehouse's staged and archived plays.

    Only the affected days are read in full.
    """
    return _recompute_affected_days(
        warehouse, all_plays(warehouse), log_date, partial(all_plays, warehouse)
    )


def _recompute_affected_days(
    warehouse: Warehouse,
    events: DataFrame,
    log_date: date | None,
    read_events: Callable[[set[date]], DataFrame],
) -> DataFrame:
    table = warehouse[DAILY_PLAYS].create()
    previous_counts = table.read().select(
        _group_key(), F.col("plays").alias("plays_before")
    )
    affected_days = collect_distinct_days(
        _filter_dated_plays(events).filter(is_on_dates("log_date", [log_date])), "ts"
    )
    table.replace_days(affected_days, summarize_plays(read_events(affected_days)))
    comparison = (
        table.read().select("*", _group_key()).join(previous_counts, "group", "left")
    )
    return comparison.drop("group").fillna({"plays_before": 0})


def _group_key() -> Column:
    # Wrapping the join key in a struct makes the join null-safe for a null level.
    return F.struct("play_date", "level").alias("group")


def _filter_dated_plays(events: DataFrame) -> DataFrame:
    return filter_not_null(events.filter(is_play()), "ts", "log_date")
