"""Operators for combining DataFrames: unions, set differences and upserts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of
from playmart.operators.joins import find_hot_keys, join_lookup
from playmart.operators.ranking import first_per_key
from playmart.operators.sizing import gathered_by, is_small_input
from playmart.storage.scratch import IterationCheckpointer, materialize

# Number of rows that one task deduplicates and then sorts for writing, all in memory.
_ROWS_PER_TASK = 250_000
# Maximum 64-bit words in the bitmap broadcast in place of a hash set. Must be a power of two.
_BITMAP_WORDS = 2**20
IN_PLACE_SETTINGS = {
    # Each task sorts its input rows, which take over ten times their on-disk size in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Constraint propagation over very wide rows can exhaust the optimizer's memory.
    "spark.sql.constraintPropagation.enabled": "false",
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_distinct_days(rows: DataFrame, time_col: str) -> set[date | None]:
    """Collect the distinct dates in ``time_col``, to identify the affected partitions of a table.

    The result size is bounded by the date range. ``None`` represents null timestamps.
    """
    return {day for (day,) in rows.select(day_of(time_col)).distinct().collect()}


def narrowed_to(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    checkpointer: IterationCheckpointer | None = None,
) -> DataFrame:
    """Return the existing rows whose key hash matches an incoming row's, including null keys.

    This prunes a large table before a full-row comparison. For a large incoming batch, the hashes
    of both sides are intersected first, so that few non-matching existing rows are shuffled.

    Args:
        checkpointer: Stores the shared hashes. Pass one to release them before the application
            ends.
    """
    key_hash = F.xxhash64(*keys).alias("_keys")
    hashes_df = incoming_df.select(key_hash).distinct()
    if not is_small_input(incoming_df):
        grouped_hashes = _union_with_stored_flag(
            existing_df.select(key_hash), incoming_df.select(key_hash)
        ).groupBy("_keys")
        shared_df = grouped_hashes.agg(
            F.expr("min(_stored) < max(_stored) AS _shared")
        ).filter("_shared")
        hashes_df = (checkpointer or IterationCheckpointer()).advance(
            shared_df.select("_keys")
        )
        existing_df, _ = _split_by_key_hash(existing_df, key_hash, hashes_df)
    return join_lookup(
        existing_df.select("*", key_hash), hashes_df, ["_keys"], "left_semi"
    ).drop("_keys")


def _split_by_key_hash(
    rows: DataFrame, key: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of ``key`` in ``hashes_df``.

    Uses a broadcast bitmap of the ``_keys`` column as a Bloom filter, so false positives can occur.
    """
    word_index = F.shiftright("_keys", 6).bitwiseAND(_BITMAP_WORDS - 1).alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(_keys & 63))")
    bitmap_df = hashes_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined_df = (
        rows.select("*", key)
        .select("*", word_index)
        .join(F.broadcast(bitmap_df), "_word", "left")
    )
    is_set = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    return joined_df.filter(is_set).select(rows.columns), joined_df.filter(
        ~is_set
    ).select(rows.columns)


def distinct_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing_df``, treating nulls as equal.

    A single aggregation replaces a distinct and an anti join, and partial aggregation
    deduplicates both sides before the shuffle.
    """
    return (
        _union_with_stored_flag(existing_df.select(*incoming_df.columns), incoming_df)
        .groupBy(*incoming_df.columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


def new_rows_partitioned_by_day(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    time_col: str,
    distribution_df: DataFrame,
    rows_per_task: int = _ROWS_PER_TASK,
) -> DataFrame:
    """Like ``distinct_new_rows``, with balanced, size-bounded partitions that each span few days.

    Rows are range-partitioned using cumulative daily row counts, and a row's hash determines its
    offset within its day. One shuffle then serves both deduplication and a date-partitioned write.

    Args:
        distribution_df: A cheap DataFrame with ``time_col`` and optionally other input columns,
            with the same distribution as the input. It affects only partitioning, never which
            rows are returned.
    """
    spark = incoming_df.sparkSession
    columns = incoming_df.columns
    daily_counts = distribution_df.groupBy(day_of(time_col).alias("_date")).agg(
        F.count("*").alias("_rows")
    )
    daily_counts = daily_counts.toArrow().sort_by("_date")
    total_rows = pc.sum(daily_counts["_rows"]).as_py() or 1
    num_partitions = max(
        math.ceil(total_rows / rows_per_task),
        min(total_rows, spark.sparkContext.defaultParallelism),
    )
    daily_counts = spark.createDataFrame(
        daily_counts.append_column("_end", pc.cumulative_sum(daily_counts["_rows"]))
    )

    combined_df = _union_with_stored_flag(existing_df.select(*columns), incoming_df)
    # Duplicates hash to the same partition, so deduplicate hot keys first to avoid skew.
    if hot_keys := find_hot_keys(distribution_df, distribution_df.columns):
        is_hot = F.xxhash64(*distribution_df.columns).isin(list(hot_keys))
        combined_df = combined_df.filter(~is_hot).unionByName(
            combined_df.filter(is_hot).distinct()
        )
    row_offset = F.col("_end") - 1 - F.pmod(F.xxhash64(*columns), F.col("_rows"))
    partition_id = F.coalesce(
        (row_offset * num_partitions / total_rows).cast("int"), F.lit(0)
    )
    return (
        combined_df.join(
            F.broadcast(daily_counts),
            day_of(time_col).eqNullSafe(F.col("_date")),
            "left",
        )
        .select(*combined_df.columns, partition_id.alias("_task"))
        .repartitionById(num_partitions, "_task")
        .groupBy("_task", *columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .select(*columns)
    )


def new_rows_preserving_partitions(
    incoming_df: DataFrame, existing_df: DataFrame, time_col: str
) -> DataFrame:
    """Like ``new_rows_partitioned_by_day``, for wide, cheap-to-read rows already clustered by day.

    An incoming row with a unique hash must be new, so it stays in its partition. Only possible
    duplicates are shuffled and compared in full. Execute the result with ``IN_PLACE_SETTINGS``.
    """
    existing_df = existing_df.select(*incoming_df.columns)
    row_hash = F.xxhash64(*incoming_df.columns).alias("_keys")
    hash_counts_df = incoming_df.unionByName(existing_df).groupBy(row_hash).count()
    duplicate_hashes_df = materialize(
        hash_counts_df.filter("count > 1").select("_keys")
    )
    incoming_candidates_df, unique_df = _split_by_key_hash(
        incoming_df, row_hash, duplicate_hashes_df
    )
    existing_candidates_df, _ = _split_by_key_hash(
        existing_df, row_hash, duplicate_hashes_df
    )
    deduplicated_df = distinct_new_rows(
        incoming_candidates_df, existing_candidates_df
    ).withColumn("_date", day_of(time_col))
    return unique_df.unionByName(gathered_by(deduplicated_df, "_date").drop("_date"))


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key: the first incoming row by ``order``, else the first existing row."""
    merged_df = first_per_key(
        _union_with_stored_flag(existing_df, incoming_df), keys, ["_stored", *order]
    )
    return merged_df.select(*existing_df.columns)


def with_upsert_action(
    merged_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Add ``action`` to the result of an upsert: ``inserted``, ``updated`` or ``unchanged``.

    A key with multiple existing rows counts as updated, since the upsert deduplicates them.
    """
    row_struct = F.struct(*existing_df.columns)
    before_df = existing_df.groupBy(key).agg(
        F.count("*").alias("_rows"), F.min(row_struct).alias("_before")
    )
    action = (
        F.when(F.isnull("_rows"), "inserted")
        .when(
            (F.col("_rows") == 1) & row_struct.eqNullSafe(F.col("_before")), "unchanged"
        )
        .otherwise("updated")
    )
    return merged_df.join(before_df, key, "left").select(
        *merged_df.columns, action.alias("action")
    )


def _union_with_stored_flag(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return union_by_name(
        [
            existing_df.withColumn("_stored", F.lit(True)),
            incoming_df.withColumn("_stored", F.lit(False)),
        ]
    )
