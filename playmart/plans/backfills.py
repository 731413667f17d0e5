"""Bulk backfills of past deliveries, and recovery of plays with late-arriving catalog records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.concurrency import run_concurrently
from playmart.functions.dates import calendar_parts, is_on_dates
from playmart.functions.events import is_play
from playmart.matching.exact import (
    PLAY_COLUMNS,
    JOIN_KEY,
    join_catalog,
    get_unmatched_plays,
)
from playmart.operators.joins import join_lookup, anti_join
from playmart.operators.merging import collect_distinct_days, narrowed_to, union_by_name
from playmart.plans.merges import merge_songplays
from playmart.schemas import (
    BIGINT,
    DATE,
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    USERS,
    TableSpec,
    build_schema,
)
from playmart.storage.warehouse import Warehouse


def _partition_by_delivery(spec: TableSpec) -> TableSpec:
    return replace(spec, by_delivery=True, folder_per_day=True)


# The same warehouse tables, with the delivery date of each backfilled row exposed.
DAILY_SONGPLAYS, DAILY_USERS, DAILY_TIME = map(
    _partition_by_delivery, (SONGPLAYS, USERS, TIME)
)

_COUNT_COLUMNS = ("events", "songplays_added", "users_added", "times_added")
FINISHED_DELIVERIES = TableSpec(
    "finished_deliveries",
    build_schema(log_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)),
)

PENDING_PLAYS = TableSpec(
    "pending_plays",
    StructType(
        [STAGING_EVENTS.schema[name] for name in ("page", *JOIN_KEY, *PLAY_COLUMNS)]
    ),
)


def backfill_deliveries(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    first: date = date.min,
    last: date = date.max,
    *,
    reload: bool = False,
    dates_per_commit: int = 92,
) -> DataFrame:
    """Backfill the fact, users and time tables as if each delivery had been merged on its own day.

    Deliveries are loaded in batches. Each row is attributed to the earliest delivery containing
    it, which a single aggregation determines for many dates at once. Dates are marked as finished
    after their rows are committed, so a restart resumes from the first unfinished date. Later
    dates that are already stored are reloaded, since their rows may now belong to an earlier
    delivery; ranges can therefore be loaded in any order.

    Regular loads and merges can run afterwards. Their rows have no delivery date, and a later
    backfill neither duplicates nor overwrites them. ``Table.compact`` converts backfilled rows
    into such rows, partitioned by event date.

    Args:
        events: Staged events with their ``log_date``.
        first, last: Inclusive range of delivery dates.
        reload: Also reload finished dates, overwriting their rows.

    Returns:
        One row per delivery in the range, with its event count and the rows added to each table.
    """
    ledger = warehouse[FINISHED_DELIVERIES].create()
    available = collect_distinct_days(events, "log_date") - {None}
    finished = collect_distinct_days(ledger.read(), "log_date")
    requested = {day for day in available if first <= day <= last}
    warehouse.create_tables()
    daily_tables = [
        warehouse[spec] for spec in (DAILY_SONGPLAYS, DAILY_USERS, DAILY_TIME)
    ]
    incomplete = {day for table in daily_tables for day in table.days()} - finished
    to_load = (requested if reload else requested - finished) | incomplete
    pending = sorted(
        to_load | {day for day in finished if day > min(to_load, default=date.max)}
    )
    if missing := sorted(set(pending) - available):
        raise ValueError(
            f"these deliveries must be loaded again but have no events: {missing}"
        )
    if finished & set(pending):
        ledger.replace(ledger.read().filter(~is_on_dates("log_date", pending)))
    for start in range(0, len(pending), dates_per_commit):
        dates = pending[start : start + dates_per_commit]
        ledger.append(_backfill_dates(warehouse, events, catalog, dates))
    return ledger.read().filter(is_on_dates("log_date", requested))


def _backfill_dates(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame, dates: Sequence[date]
) -> DataFrame:
    events = events.filter(is_on_dates("log_date", dates))
    matches = join_catalog(events, catalog, keep=["log_date"])

    def load_table(
        spec: TableSpec, build_new_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = warehouse[spec]
        existing = table.read([None, *(day for day in table.days() if day < dates[0])])
        return table.replace_days(dates, build_new_rows(existing)).rows()

    dfs_to_count = [events] + run_concurrently(
        warehouse.spark,
        lambda: load_table(
            DAILY_SONGPLAYS,
            lambda existing: _new_rows_with_first_delivery(matches, existing, events),
        ),
        lambda: load_table(
            DAILY_USERS, lambda existing: _build_new_users(events, existing)
        ),
        lambda: load_table(
            DAILY_TIME, lambda existing: _build_new_times(events, existing)
        ),
    )
    indicators = union_by_name(
        df.select("log_date", F.lit(1).alias(name))
        for name, df in zip(_COUNT_COLUMNS, dfs_to_count)
    )
    return indicators.groupBy("log_date").agg(
        *[F.count(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _build_new_times(events: DataFrame, existing: DataFrame) -> DataFrame:
    times = _new_rows_with_first_delivery(
        events.selectExpr("ts AS start_time", "log_date"), existing, events
    )
    return times.withColumns(calendar_parts("start_time"))


def _build_new_users(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each new user's distinct records from the first delivery in which they have a play."""
    plays = events.filter(is_play())
    versions = plays.groupBy(USERS.columns).agg(F.min("log_date").alias("log_date"))
    first_dates = plays.groupBy("user_id").agg(F.min("log_date").alias("debut"))
    joined = join_lookup(versions, first_dates, ["user_id"], "left", skew_of=plays)
    first_seen = joined.filter("log_date = debut OR user_id IS NULL").drop("debut")
    return anti_join(first_seen, existing, ["user_id"], skew_of=plays)


def _new_rows_with_first_delivery(
    df: DataFrame, existing: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the distinct rows not in ``existing``, each with its earliest ``log_date``."""
    value_cols = [name for name in df.columns if name != "log_date"]
    existing = narrowed_to(
        existing, events.selectExpr("ts AS start_time"), ["start_time"]
    )
    return (
        union_by_name([df, existing.select(*value_cols, F.lit(True).alias("held"))])
        .groupBy(value_cols)
        .agg(F.min("log_date").alias("log_date"), F.max("held").alias("held"))
        .filter("held IS NULL")
        .drop("held")
    )


def save_unmatched_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> None:
    """Save plays with no match in the current catalog so that a later delivery can recover them."""
    unmatched = get_unmatched_plays(events.select(PENDING_PLAYS.columns), catalog)
    warehouse[PENDING_PLAYS].create().append(unmatched)


def recover_pending_plays(warehouse: Warehouse, new_catalog: DataFrame) -> DataFrame:
    """Move pending plays that match ``new_catalog`` into the fact table and return their fact rows.

    The merge commits before the plays leave the pending table, so a failure in between loses no
    data and a retry creates no duplicates.
    """
    pending = warehouse[PENDING_PLAYS].create()
    recovered = merge_songplays(warehouse[SONGPLAYS], pending.read(), new_catalog)
    pending.replace(get_unmatched_plays(pending.read(), new_catalog))
    return recovered
