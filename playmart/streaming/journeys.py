"""User journey streams: listening sessions and advert-to-subscription attribution.

Spark's session windows and outer joins emit a row only once the watermark has passed it, which
here would add four days of latency. These jobs emit immediately instead, and overwrite the
affected day partitions when a late event changes the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.dates import day_of, time_bucket_index
from playmart.functions.events import ADVERT, SUBSCRIBE, is_play, is_page
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import anti_join
from playmart.operators.merging import collect_distinct_days
from playmart.schemas import BIGINT, SESSION_KEY, TIMESTAMP, TableSpec, build_schema
from playmart.storage.table import CommitMarkers, Table
from playmart.streaming.events import filter_on_time_events, with_event_time_watermark
from playmart.streaming.runner import StreamRunner

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(minutes=30)

LISTENING_SESSIONS = TableSpec(
    "listening_spells",
    build_schema(user_id=BIGINT, started=TIMESTAMP, ended=TIMESTAMP, plays=BIGINT),
    day_of="ended",
    folder_per_day=True,
)
ADVERT_CONVERSIONS = TableSpec(
    "advert_conversions",
    build_schema(user_id=BIGINT, subscribed_at=TIMESTAMP, advert_at=TIMESTAMP),
    day_of="subscribed_at",
    folder_per_day=True,
)


def start_listening_spells(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Sessionize each user's on-time plays with a 30-minute inactivity gap."""
    plays = filter_not_null(filter_on_time_events(events).filter(is_play()), "user_id")
    deduped_plays = with_event_time_watermark(
        plays.select(*SESSION_KEY, "ts")
    ).dropDuplicates()
    return runner.start(
        deduped_plays.select("user_id", "ts"), LISTENING_SESSIONS, _merge_sessions
    )


def _merge_sessions(table: Table, plays: DataFrame, marks: CommitMarkers) -> None:
    # Plays in the same gap-sized bucket share a session, so pre-aggregate to <= 48 rows a user-day.
    partial_sessions = plays.groupBy(
        "user_id", time_bucket_index("ts", SESSION_GAP)
    ).agg(
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.count("*").alias("plays"),
    )
    first_affected_day = plays.agg(day_of(F.min("ts") - F.lit(SESSION_GAP))).first()[0]
    affected_days = [day for day in table.days() if day >= first_affected_day]
    combined = table.read(affected_days).unionByName(
        partial_sessions.select(LISTENING_SESSIONS.columns)
    )
    table.replace_days(affected_days, _sessionize(combined), marks=marks)


def _sessionize(partial_sessions: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("started") - prev_max_end > F.lit(SESSION_GAP)
        )
        .withColumn("spell", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("plays").alias("plays"),
        )
        .drop("spell")
    )


def start_advert_conversions(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Attribute each subscription to the adverts its user heard in the preceding 30 minutes.

    The events may arrive in either order. An unattributed subscription has a null ``advert_at``.
    """
    user_events = filter_not_null(filter_on_time_events(events), "user_id")

    def get_page_events(page: str, time_col: str) -> DataFrame:
        deduped = with_event_time_watermark(
            user_events.filter(is_page(page)).select("user_id", "ts")
        ).dropDuplicates()
        return deduped.toDF("user_id", time_col, f"{time_col}_time")

    # Add a 30-minute time bucket to the join key to spread a skewed user across many tasks.
    subscriptions = get_page_events(SUBSCRIBE, "subscribed_at")
    subscriptions = subscriptions.withColumn(
        "slot", time_bucket_index("subscribed_at", ATTRIBUTION_WINDOW)
    )
    bucket = time_bucket_index("advert_at", ATTRIBUTION_WINDOW)
    adverts = get_page_events(ADVERT, "advert_at").withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    )
    attribution_interval = f"INTERVAL {ATTRIBUTION_WINDOW.seconds} SECONDS"
    attributed = subscriptions.join(adverts, ["user_id", "slot"]).filter(
        f"subscribed_at_time >= advert_at_time AND subscribed_at_time <= advert_at_time + {attribution_interval}"
    )
    all_subscriptions = user_events.filter(is_page(SUBSCRIBE)).selectExpr(
        "user_id", "ts AS subscribed_at"
    )
    conversions = attributed.select(ADVERT_CONVERSIONS.columns).unionByName(
        all_subscriptions, allowMissingColumns=True
    )
    return runner.start(conversions, ADVERT_CONVERSIONS, _merge_conversions)


def _merge_conversions(table: Table, new_rows: DataFrame, marks: CommitMarkers) -> None:
    days = collect_distinct_days(new_rows, "subscribed_at")
    combined = table.read(days).unionByName(new_rows)
    attributed = filter_not_null(combined, "advert_at")
    null_advert_rows = combined.filter("advert_at IS NULL").distinct()
    unattributed = anti_join(null_advert_rows, attributed, ["user_id", "subscribed_at"])
    table.replace_days(days, attributed.unionByName(unattributed), marks=marks)
