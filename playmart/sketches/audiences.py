"""Approximate distinct listeners for any period, from a HyperLogLog sketch per artist and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, week_start
from playmart.operators.filters import filter_not_null

# 2^14 registers give a standard error of 0.8% in at most 16 kB; small audiences take far less.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(songplays: DataFrame) -> DataFrame:
    """Compute the exact play count and an HLL sketch of listeners per artist and day."""
    return (
        filter_not_null(songplays, "start_time")
        .groupBy("artist_id", day_of("start_time").alias("play_date"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("audience"),
        )
    )


def estimate_weekly_audiences(sketches: DataFrame) -> DataFrame:
    """Sum plays and estimate listeners per artist and week; a null week is the all-time total."""
    periods = F.array(week_start("play_date"), F.lit(None))
    return (
        sketches.withColumn("week_start", F.explode(periods))
        .groupBy("artist_id", "week_start")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("listeners"),
        )
    )
