"""Streaming loads for the staging, fact and current users tables, with no lateness limit.

These jobs keep no streaming state, since it would grow without bound. Instead, each micro-batch
is merged into the target table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import is_play
from playmart.matching.exact import PLAY_COLUMNS, JOIN_KEY, get_keyed_plays
from playmart.operators.filters import filter_not_null
from playmart.operators.merging import collect_distinct_days, narrowed_to, union_by_name
from playmart.operators.sizing import fits_broadcast, estimate_input_bytes
from playmart.plans.cycles import CatalogIndex
from playmart.plans.merges import merge_songplays_with_index
from playmart.schemas import (
    BIGINT,
    SONGPLAYS,
    STAGING_EVENTS,
    TIMESTAMP,
    USERS,
    TableSpec,
    build_schema,
)
from playmart.sources.records import build_event_format
from playmart.storage.scratch import IterationCheckpointer
from playmart.storage.table import CommitMarkers, Table
from playmart.streaming.runner import StreamRunner

# last_item stores the last request number as a tiebreaker for late events with the same timestamp.
CURRENT_USERS = TableSpec(
    "current_users",
    build_schema(
        USERS.schema, first_played=TIMESTAMP, last_played=TIMESTAMP, last_item=BIGINT
    ),
    key="user_id",
    day_of="last_played",
    folder_per_day=True,
)


def start_log_load(
    runner: StreamRunner, lines: DataFrame, paths: Sequence[str]
) -> StreamingQuery:
    """Stage each log file exactly once as it arrives, and quarantine invalid lines."""
    return runner.append(build_event_format(paths).parse(lines), STAGING_EVENTS)


def build_file_report(staged: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return loaded and rejected line counts, play count and timestamp range per log file."""
    lines = union_by_name(
        [
            staged.selectExpr("file_path", "page", "ts", "true AS is_loaded"),
            quarantined.selectExpr("file_path", "false AS is_loaded"),
        ]
    )
    return lines.groupBy("file_path").agg(
        F.expr("count_if(is_loaded) AS loaded"),
        F.expr("count_if(NOT is_loaded) AS rejected"),
        F.count_if(is_play()).alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def start_songplays(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Merge matched plays into the fact table, dropping duplicates however late they arrive.

    Each batch is matched against the warehouse's full catalog as of that batch. The catalog index
    is built once per catalog version. If it is too large to broadcast and larger than the batch,
    it is first filtered to the batch's songs to reduce the shuffle.
    """
    catalog = CatalogIndex(runner.warehouse)

    def merge_batch(table: Table, plays: DataFrame, marks: CommitMarkers) -> None:
        index = catalog.current()
        with IterationCheckpointer() as checkpointer:
            if not fits_broadcast(index) and estimate_input_bytes(
                plays
            ) < estimate_input_bytes(index):
                index = narrowed_to(
                    index, get_keyed_plays(plays), JOIN_KEY, checkpointer
                )
            merge_songplays_with_index(table, plays, index, marks=marks)

    plays = events.filter(is_play()).select("page", *JOIN_KEY, *PLAY_COLUMNS)
    return runner.start(plays, SONGPLAYS, merge_batch)


def start_current_users(runner: StreamRunner, events: DataFrame) -> StreamingQuery:
    """Upsert one row per user from their latest play; older events never overwrite newer ones."""
    plays = filter_not_null(events.filter(is_play()), "user_id").selectExpr(
        *USERS.columns,
        "ts AS first_played",
        "ts AS last_played",
        "item_session AS last_item",
    )
    return runner.start(plays, CURRENT_USERS, _merge_users)


def _merge_users(table: Table, plays: DataFrame, marks: CommitMarkers) -> None:
    """Upsert users, rewriting only the partitions of their stored and incoming ``last_played``."""
    existing_users = narrowed_to(
        table.read().select("user_id", "last_played"), plays, ["user_id"]
    )
    days = collect_distinct_days(union_by_name([existing_users, plays]), "last_played")
    recency_struct = F.struct(
        "last_played", "last_item", "level", "first_name", "last_name", "gender"
    )
    merged = (
        table.read(days)
        .unionByName(plays)
        .groupBy("user_id")
        .agg(
            F.max(recency_struct).alias("latest"),
            F.min("first_played").alias("first_played"),
        )
    )
    table.replace_days(
        days, merged.select("user_id", "first_played", "latest.*"), marks=marks
    )
