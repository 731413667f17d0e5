"""Read-optimized layouts of the fact table: bucketed by song or sorted by time."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.schemas import SONGPLAYS, SONGS
from playmart.storage.distribution import BucketedTable, write_distributed
from playmart.storage.table import Table
from playmart.storage.warehouse import Warehouse

SORTED_SONGPLAYS = replace(
    SONGPLAYS, name="songplays_by_time", sort_across_files=True, folder_per_day=True
)


def write_bucketed_by_song(
    songplays: DataFrame, songs: DataFrame, location: str, buckets: int | None = None
) -> list[BucketedTable]:
    """Write the fact and songs tables with matching buckets, so joining them needs no shuffle."""
    write = partial(write_distributed, key="song_id", buckets=buckets)
    return run_concurrently(
        songs.sparkSession,
        lambda: write(songplays, f"{location}/songplays", sort_key="start_time"),
        lambda: write(songs, f"{location}/songs", sort_key="song_id"),
    )


def bucket_star_by_song(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Bucket the warehouse's fact and songs tables by ``song_id``. Later loads keep this layout."""
    tables = [warehouse[SONGPLAYS], warehouse[SONGS]]
    run_concurrently(
        warehouse.spark, *[partial(t.distribute, "song_id", buckets) for t in tables]
    )


def join_plays_with_songs(warehouse: Warehouse) -> DataFrame:
    """Join fact rows to their song rows. Requires ``bucket_star_by_song`` to have been run.

    Rows from all loads are joined within their buckets; hot keys are spread across all tasks.
    """
    songs = warehouse[SONGS].read_buckets().without("artist_id")
    return warehouse[SONGPLAYS].read_buckets().join(songs, "song_id")


def compute_song_audiences(songplays: BucketedTable, songs: BucketedTable) -> DataFrame:
    """Return every song row with its play count, listener count and last play time.

    Most songs are aggregated and joined within their buckets, without a shuffle. Hot keys, which
    are bounded in number, are aggregated across all tasks and broadcast.
    """
    regular_stats = _aggregate_audience(songplays.balanced_rows(), "ordinary")
    hot_key_stats = _aggregate_audience(songplays.hot_rows(), "hit")
    return (
        songs.rows()
        .join(regular_stats, "song_id", "left")
        .join(F.broadcast(hot_key_stats), "song_id", "left")
        .withColumn("audience", F.coalesce("ordinary", "hit"))
        .select(*SONGS.columns, "audience.*")
        .fillna({"plays": 0, "listeners": 0})
    )


def _aggregate_audience(songplays: DataFrame, output_col: str) -> DataFrame:
    metrics = F.struct(
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.max("start_time").alias("last_played"),
    )
    return songplays.groupBy("song_id").agg(metrics.alias(output_col))


def write_sorted_by_time(warehouse: Warehouse, songplays: DataFrame) -> Table:
    """Write the fact table partitioned by day, in files with disjoint ``start_time`` ranges."""
    table = warehouse[SORTED_SONGPLAYS]
    table.replace(songplays)
    return table


def read_last_days(table: Table, num_days: int) -> DataFrame:
    """Read the ``num_days`` calendar days ending on the table's latest day, pruning other files."""
    days = table.days()
    return table.read([day for day in days if (days[-1] - day).days < num_days])
