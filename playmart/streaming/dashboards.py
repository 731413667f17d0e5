"""Incrementally updated windowed aggregations: hourly activity and trending songs.

A window is emitted on its first event and updated as late events arrive. Distinct counts are
exact, and a micro-batch overwrites only the day partitions whose windows it can affect.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.dates import day_of, epoch_micros, is_on_dates, hour_start
from playmart.functions.events import event_dedup_key, is_failure, is_play
from playmart.matching.exact import JOIN_KEY, get_keyed_plays
from playmart.operators.filters import filter_not_null
from playmart.operators.merging import collect_distinct_days, upsert
from playmart.operators.ranking import top_n_per_group
from playmart.schemas import (
    BIGINT,
    DELIVERED_EVENTS_SCHEMA,
    INT,
    STRING,
    TIMESTAMP,
    TableSpec,
    build_schema,
)
from playmart.storage.table import CommitMarkers, Table
from playmart.streaming.events import (
    filter_on_time_events,
    filter_late_events,
    event_time_to_ts,
    with_event_time_watermark,
)
from playmart.streaming.runner import StreamRunner

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    build_schema(
        hour_start=TIMESTAMP,
        level=STRING,
        events=BIGINT,
        plays=BIGINT,
        failures=BIGINT,
        users=BIGINT,
    ),
    day_of="hour_start",
    folder_per_day=True,
)
UNTIMELY_EVENTS = TableSpec("untimely_events", DELIVERED_EVENTS_SCHEMA)
TRENDING_SONGS = TableSpec(
    "trending_songs",
    build_schema(
        window_start=TIMESTAMP,
        song_rank=INT,
        artist=STRING,
        song=STRING,
        listeners=BIGINT,
    ),
    day_of="window_start",
    folder_per_day=True,
)
TRENDING_PLAYS = TableSpec(
    "trending_plays",
    build_schema(hour_start=TIMESTAMP, artist=STRING, song=STRING, user_id=BIGINT),
    day_of="hour_start",
    folder_per_day=True,
)


def start_untimely_events(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Write the side output of all windowed jobs: events that arrived too early or too late."""

    def append_late_events(
        table: Table, batch_df: DataFrame, marks: CommitMarkers
    ) -> None:
        prev_max_micros = table.mark("newest event")
        max_micros = (
            filter_on_time_events(batch_df)
            .agg(F.greatest(F.max(epoch_micros("ts")), F.lit(prev_max_micros)))
            .first()[0]
        )
        table.append(
            filter_late_events(batch_df, prev_max_micros),
            marks={**marks, "newest event": max_micros},
        )

    return runner.start(events, UNTIMELY_EVENTS, append_late_events)


def start_hourly_activity(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Count events, plays, failures and users per hour and level, using on-time events only."""
    # Unpivot each row into an event row and a user row so one dropDuplicates deduplicates both.
    unpivoted = (
        filter_on_time_events(events)
        .select(
            hour_start("ts").alias("ts"),
            "level",
            "user_id",
            event_dedup_key().alias("event"),
            is_play().alias("is_play"),
            is_failure().alias("is_failure"),
        )
        .selectExpr(
            "ts",
            "level",
            "stack(2, NULL, event.high, event.low, is_play, is_failure,"
            " user_id, NULL, NULL, NULL, NULL) AS (user_id, high, low, is_play, is_failure)",
        )
    )
    hourly_counts = (
        with_event_time_watermark(unpivoted)
        .dropDuplicates()
        .groupBy(F.window("event_time", "1 hour").alias("hour"), "level")
        .agg(
            F.count("high").alias("events"),
            F.count_if("is_play").alias("plays"),
            F.count_if("is_failure").alias("failures"),
            F.count("user_id").alias("users"),
        )
        .withColumn("hour_start", event_time_to_ts("hour.start"))
        .drop("hour")
    )
    return runner.start(
        hourly_counts, HOURLY_ACTIVITY, _upsert_hourly_rows, mode="update"
    )


def _upsert_hourly_rows(table: Table, changed: DataFrame, marks: CommitMarkers) -> None:
    days = collect_distinct_days(changed, "hour_start")
    merged = upsert(table.read(days), changed, ["hour_start", "level"])
    table.replace_days(days, merged, marks=marks)


def start_trending_songs(
    runner: StreamRunner, events: DataFrame, size: int = 10
) -> StreamingQuery:
    """Maintain the top songs by distinct listeners over 24-hour windows sliding every six hours.

    The user-song pairs are nearly as large as the log, so they are stored in a table partitioned
    by day rather than in streaming state. A batch replayed after a restart only appends
    duplicates, which do not affect the distinct counts.
    """
    plays_table = runner.warehouse[TRENDING_PLAYS]
    if not runner.warehouse[TRENDING_SONGS].exists():
        plays_table.drop()
    plays_table.create()

    def update_rankings(
        table: Table, batch_df: DataFrame, marks: CommitMarkers
    ) -> None:
        days = collect_distinct_days(
            _explode_by_window_day(plays_table.append(batch_df).rows()), "day"
        )
        if days:
            counts = _count_window_listeners(
                plays_table.read({*days, *(day + timedelta(1) for day in days)}), days
            )
            order_by = [F.desc("listeners"), *JOIN_KEY]
            top_songs = top_n_per_group(
                counts, ["window_start"], order_by, size, "song_rank"
            )
            table.replace_days(
                days, top_songs.select(TRENDING_SONGS.columns), marks=marks
            )

    plays = filter_not_null(
        get_keyed_plays(filter_on_time_events(events)), "user_id", *JOIN_KEY
    )
    plays = plays.select(hour_start("ts").alias("hour_start"), *JOIN_KEY, "user_id")
    return runner.start(plays, TRENDING_SONGS, update_rankings, cache=False)


def _explode_by_window_day(plays: DataFrame) -> DataFrame:
    """Explode each play into one row per ``day`` on which a window containing it starts.

    ``windows`` is a bitmask of which of that day's four windows contain the play.
    """
    return (
        plays.withColumn("played", day_of("hour_start"))
        .withColumn("begun", F.expr("shiftleft(2, int(hour(hour_start) DIV 6)) - 1"))
        .selectExpr(
            *JOIN_KEY,
            "user_id",
            "stack(2, played, begun, date_sub(played, 1), 15 - begun) AS (day, windows)",
        )
        .filter("windows > 0")
    )


def _count_window_listeners(plays: DataFrame, days: Collection[date]) -> DataFrame:
    """Count distinct listeners per song for each window that starts on one of ``days``."""
    counts = F.array(
        *[F.sum(F.getbit("windows", F.lit(quarter))) for quarter in range(4)]
    )
    window_start_expr = (
        "CAST(day AS timestamp_ntz) + make_dt_interval(0, 6 * quarter) AS window_start"
    )
    return (
        _explode_by_window_day(plays)
        .filter(is_on_dates("day", days))
        .groupBy("day", *JOIN_KEY, "user_id")
        .agg(F.bit_or("windows").alias("windows"))
        .groupBy("day", *JOIN_KEY)
        .agg(counts.alias("counts"))
        .select("day", *JOIN_KEY, F.posexplode("counts").alias("quarter", "listeners"))
        .filter("listeners > 0")
        .selectExpr(window_start_expr, *JOIN_KEY, "listeners")
    )
