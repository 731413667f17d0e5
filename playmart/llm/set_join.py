"""A prefix-filtered containment join of word windows, using only built-in Spark SQL functions.

A window is a multiset of shingles, sorted by ascending frequency. If two windows of n shingles have
an overlap of o, they share at least one among the first n - o + 1 of each. Only those *prefix*
shingles are joined, which keeps frequent shingles out of the join. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.columns import bind, indexes
from playmart.operators.joins import join_lookup, join_many_to_many
from playmart.storage.scratch import materialize

# Floating-point tolerance, so a product such as 0.7 * 10 is not rounded up to the next integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class ContainmentRule:
    """A window contains an equal-length probe if it has at least ``share`` of the probe's shingles."""

    shingle_words: int = 3
    share: float = 1.0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not _EPSILON < self.share <= 1:
            raise ValueError(
                "shingles need a word, and the share must be above 0 and at most 1"
            )

    def needed(self, n_shingles: int) -> int:
        return math.ceil(self.share * n_shingles - _EPSILON)


def word_windows(words: Column, width: Column | int) -> Column:
    """Return space-joined sliding windows of ``width`` words; shorter non-empty input is one window."""

    def build_windows(bound_words: Column) -> Column:
        count = F.greatest(
            F.size(bound_words) - width + 1, F.least(F.size(bound_words), F.lit(1))
        )
        starts = indexes(count)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(bound_words, start + 1, width), " "),
        )

    return bind(words, build_windows)


def containment_join(
    windows: DataFrame, probes: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the distinct (``window``, ``probe``) pairs where the window contains the probe.

    Both DataFrames need a ``window`` column of space-joined words, which may contain duplicates.
    """
    all_windows = windows.select("window", F.lit(False).alias("is_probe")).unionByName(
        probes.select("window", F.lit(True).alias("is_probe"))
    )
    prefixes = materialize(
        _explode_prefix_shingles(materialize(all_windows.distinct()), rule)
    )
    left = prefixes.filter(~F.col("is_probe"))
    right = prefixes.filter("is_probe").selectExpr(
        "window AS probe", "rank AS probe_rank", "shingle", "n_words"
    )
    candidates = (
        # Length filter: the word count is part of the join key.
        join_many_to_many(left, right, ["shingle", "n_words"])
        .groupBy("window", "probe", "size", "needed")
        .agg(
            F.count("*").alias("met"),
            F.max(F.greatest("rank", "probe_rank")).alias("reached"),
        )
        # Positional filter: any other shared shingle ranks after the last match in both windows.
        .filter(F.col("met") + F.col("size") - F.col("reached") >= F.col("needed"))
    )
    shared_shingles = F.array_intersect(
        _shingles("window", rule), _shingles("probe", rule)
    )
    return candidates.filter(F.size(shared_shingles) >= F.col("needed")).select(
        "window", "probe"
    )


def _explode_prefix_shingles(windows: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return a row per prefix ``shingle`` of each window, with its 1-based ``rank``, rarest first."""
    n_words = F.size(F.split("window", " "))
    n_shingles = F.greatest(n_words - rule.shingle_words + 1, F.lit(1))
    shingles = windows.select(
        "*",
        n_words.alias("n_words"),
        n_shingles.alias("size"),
        F.ceil(n_shingles * rule.share - _EPSILON).alias("needed"),
    ).withColumn("shingle", F.explode(_shingles("window", rule)))
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    rarest_first = Window.partitionBy("window", "is_probe").orderBy("uses", "shingle")
    return (
        join_lookup(shingles, frequencies, ["shingle"])
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= F.col("size") - F.col("needed") + 1)
    )


def _shingles(window_col: str, rule: ContainmentRule) -> Column:
    """Return a window's shingles, each with an occurrence index to turn the multiset into a set."""

    def number_occurrences(shingles: Column) -> Column:
        def append_occurrence_index(shingle: Column, position: Column) -> Column:
            prior_occurrences = F.filter(
                F.slice(shingles, 1, position), lambda other: other == shingle
            )
            return F.concat_ws(" ", shingle, F.size(prior_occurrences).cast("string"))

        return F.transform(shingles, append_occurrence_index)

    return bind(
        word_windows(F.split(window_col, " "), rule.shingle_words), number_occurrences
    )
