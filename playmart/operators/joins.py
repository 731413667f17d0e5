"""Equi-joins that are robust to key skew.

A side is broadcast only after a size check. Otherwise hot keys are salted: their rows are spread
across several tasks, and only the matching rows on the other side are replicated. Adaptive query
execution (AQE) cannot be relied on for this, since it skips skew join optimization when one side
is an aggregate on the join key, which is true of nearly every lookup in this project.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.sizing import (
    fits_broadcast,
    is_small_input,
    get_shuffle_partitions,
    tasks_per_iteration,
)

# Hot keys are detected from a sample, which affects only partitioning and never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets. Small inputs are skipped.

    Each bucket is a quarter of the average partition size, so two buckets landing in the same
    partition is harmless. A key is hot if it exceeds half the average partition size, so there
    are fewer hot keys than twice the number of shuffle partitions.
    """
    return {} if is_small_input(rows) else find_frequent_keys(rows, keys)


def find_frequent_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Like ``find_hot_keys`` with no size check, for small batches that accumulate in storage."""
    return _sample_hot_keys(rows, [F.xxhash64(*keys)])[0]


def _sample_hot_keys(
    rows: DataFrame, key_hashes: Sequence[Column]
) -> list[dict[int, int]]:
    """Find the hot values of each hashed key column using a single sample."""
    # The extra null appears once per sampled row, so its count gives the sample size.
    exploded_hashes = F.posexplode(F.array(*key_hashes, F.lit(None))).alias(
        "key_no", "key_hash"
    )
    counts_df = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(exploded_hashes)
        .groupBy("key_no", "key_hash")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    top_counts = counts_df.orderBy(F.desc("count")).take(
        2 * num_partitions * len(key_hashes) + 1
    )
    bucket_size = max((count for *_, count in top_counts), default=0) / (
        4 * num_partitions
    )
    hot_keys: list[dict[int, int]] = [{} for _ in key_hashes]
    for key_index, key_hash, count in top_counts:
        if key_hash is not None and count > 2 * bucket_size:
            hot_keys[key_index][key_hash] = math.ceil(count / bucket_size)
    return hot_keys


def salt_rows(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int], salt_col: str
) -> DataFrame:
    """Add a salt column that assigns each row of a hot key to one of the key's salt buckets.

    The salt is a hash of the row and its partition id, independent of randomness and row order.
    It is therefore stable across task retries, and duplicate rows are still spread out.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
    return _with_salt_count(rows, keys, hot_keys, salt_col).withColumn(
        salt_col, F.pmod(row_hash, F.col(salt_col))
    )


def replicate_per_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int], salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt value that ``salt_rows`` can assign to it."""
    salt_values = F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    return _with_salt_count(rows, keys, hot_keys, salt_col).withColumn(
        salt_col, salt_values
    )


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: dict[int, int], count_col: str
) -> DataFrame:
    if not hot_keys:
        return rows.withColumn(count_col, F.lit(1))
    salt_counts_df = rows.sparkSession.createDataFrame(
        pa.table({"_key_hash": list(hot_keys), count_col: list(hot_keys.values())})
    )
    joined_df = rows.join(
        F.broadcast(salt_counts_df), F.xxhash64(*keys) == F.col("_key_hash"), "left"
    )
    return joined_df.drop("_key_hash").fillna({count_col: 1})


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` of any size that has few rows per key.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skew_of: A cheaper DataFrame to sample for hot keys. It should have the same key
            distribution as ``rows``, for example their source table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_keys = find_hot_keys(rows if skew_of is None else skew_of, keys)
    return _salted_join(rows, lookup, keys, how, hot_keys)


def join_lookups(rows: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join one lookup per key column, as ``join_lookup`` does, sampling ``rows`` only once."""
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    hot_keys_by_col: dict[str, dict[int, int]] = {key: {} for key in shuffle_keys}
    if shuffle_keys and not is_small_input(rows):
        hot_keys_by_col.update(
            zip(
                shuffle_keys,
                _sample_hot_keys(rows, [F.xxhash64(key) for key in shuffle_keys]),
            )
        )
    for key, lookup in lookups.items():
        if key in shuffle_keys:
            joined_df = _salted_join(rows, lookup, [key], "left", hot_keys_by_col[key])
        else:
            joined_df = rows.join(F.broadcast(lookup), key, "left")
        rows = joined_df.select(*dict.fromkeys([*rows.columns, *lookup.columns]))
    return rows


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    salted_df = salt_rows(rows, keys, hot_keys, "_salt")
    replicated_df = replicate_per_salt(lookup, keys, hot_keys, "_salt")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both have hot keys. ``right`` should be the smaller."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(right, keys)
    salt_cols = []
    if left_hot_keys:
        left = salt_rows(left, keys, left_hot_keys, "_left_salt")
        right = replicate_per_salt(right, keys, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right = salt_rows(right, keys, right_hot_keys, "_right_salt")
        left = replicate_per_salt(left, keys, right_hot_keys, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


@contextmanager
def repeated_lookups(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a given lookup, for use in iterative jobs.

    The rows are salted, repartitioned and cached once, so each join shuffles only the lookup.
    """
    hot_keys = find_hot_keys(rows, keys)
    join_keys = [*keys, "_salt"] if hot_keys else list(keys)
    salted_df = salt_rows(rows, keys, hot_keys, "_salt") if hot_keys else rows
    num_partitions = tasks_per_iteration(rows)
    cached_df = salted_df.repartition(num_partitions, *join_keys).persist()

    def join_cached(lookup: DataFrame) -> DataFrame:
        replicated_df = (
            replicate_per_salt(lookup, keys, hot_keys, "_salt") if hot_keys else lookup
        )
        # If the lookup had more partitions, Spark would reshuffle the cached rows to match.
        if hot_keys or num_partitions < get_shuffle_partitions(rows.sparkSession):
            replicated_df = replicated_df.repartition(num_partitions, *join_keys)
        return cached_df.join(replicated_df.hint("shuffle_hash"), join_keys).drop(
            "_salt"
        )

    try:
        yield join_cached
    finally:
        cached_df.unpersist()


def anti_join(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Return rows whose key is not in ``target``. Null keys never match, so those rows are kept."""
    target_keys_df = target.select(*keys).distinct()
    return join_lookup(rows, target_keys_df, keys, "left_anti", skew_of=skew_of).select(
        *rows.columns
    )


def not_in(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Apply SQL's ``key NOT IN (SELECT key FROM target)`` for a target too large to broadcast.

    If the target is empty, all rows are returned. Otherwise rows with a null key are dropped, and
    a null key in the target makes the result empty.
    """
    row_count, non_null_count = target.agg(F.count("*"), F.count(key)).first()
    if row_count == 0:
        return rows
    if non_null_count < row_count:
        return rows.filter(F.lit(False))
    return anti_join(rows.filter(F.isnotnull(key)), target, [key])
