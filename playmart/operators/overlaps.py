"""Pairwise co-occurrence counts of members across groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import join_lookup
from playmart.operators.sizing import repartition_for_compute

BLOCK_SIZE = 128


def count_overlaps(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Return the number of ``shared`` groups for each pair of members (``low``, ``high``).

    This multiplies the sparse membership matrix by its transpose. Each group is split into blocks
    of about ``BLOCK_SIZE`` members. A task processes two blocks at a time and pre-aggregates its
    counts before the shuffle, so no task has to hold a whole large group. Total work is still
    quadratic in group size, so callers should keep groups small.

    Args:
        memberships: Distinct (group, member) rows.
    """
    group_sizes = memberships.groupBy(*group_cols).count().filter("count > 1")
    blocks = (
        join_lookup(
            memberships.select(*group_cols, member_col), group_sizes, group_cols
        )
        .withColumn("blocks", F.ceil(F.col("count") / BLOCK_SIZE))
        .groupBy(
            *group_cols,
            "blocks",
            F.pmod(F.xxhash64(member_col), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list(member_col).alias("members"))
    )
    diagonal_tiles = blocks.selectExpr(
        "members AS these", "members AS those", "true AS is_diagonal"
    )
    replicated = blocks.filter("blocks > 1").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    )
    tile_keys = [*group_cols, "block", "other"]
    left = replicated.filter("block < other").selectExpr(*tile_keys, "members AS these")
    right = replicated.filter("block > other").selectExpr(
        *group_cols, "other AS block", "block AS other", "members AS those"
    )
    off_diagonal_tiles = repartition_for_compute(left, *tile_keys).join(
        right.hint("shuffle_hash"), tile_keys
    )
    return (
        diagonal_tiles.unionByName(
            off_diagonal_tiles.selectExpr("these", "those", "false AS is_diagonal")
        )
        .selectExpr("explode(these) AS one", "those", "is_diagonal")
        .selectExpr("one", "explode(those) AS another", "is_diagonal")
        .filter("one < another OR NOT is_diagonal")
        .groupBy(
            F.expr("least(one, another) AS low"),
            F.expr("greatest(one, another) AS high"),
        )
        .agg(F.count("*").alias("shared"))
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each (``low``, ``high``) pair in both directions, as ``left_col`` and ``right_col``."""
    other_cols = [name for name in pairs.columns if name not in ("low", "high")]
    return pairs.selectExpr(
        f"stack(2, low, high, high, low) AS ({left_col}, {right_col})", *other_cols
    )
