"""Approximate event distributions: session length quantiles and heavy-hitter songs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, micros_between
from playmart.matching.exact import JOIN_KEY, get_keyed_plays
from playmart.operators.filters import filter_not_null
from playmart.schemas import SESSION_KEY

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# Each scan task produces a sketch. These are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_session_length_quantiles(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p90 and p99 session length per session start date.

    Each quantile is an observed session length, with a relative rank error within ``rank_error``.
    """
    sessions = (
        filter_not_null(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"))
        .withColumn("micros", micros_between("started", "ended"))
    )
    quantiles = F.percentile_approx(
        F.expr("micros DIV 1000"), list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return sessions.groupBy(day_of("started").alias("start_date")).agg(
        F.count("*").alias("sessions"),
        *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the songs with at least ``min_share`` of all plays, without shuffling the plays.

    The frequent-items sketch overestimates by at most ``min_share / 8``. There are no false
    negatives, and any false positives are within that margin of the threshold.
    """
    max_items_tracked = math.ceil(21 / min_share)
    plays = filter_not_null(get_keyed_plays(events), *JOIN_KEY).select(
        F.to_json(F.struct(*JOIN_KEY)).alias("item"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    sketches = plays.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        F.count("*").alias("plays"),
    )
    # Spark fails when combining zero sketches. With a constant key, empty input yields no group.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("plays").alias("total_plays"),
    )
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return (
        merged.selectExpr(f"inline({top_k_sql})", "total_plays")
        .filter(F.col("count") / F.col("total_plays") >= min_share)
        .withColumn("pair", F.from_json("item", "artist string, song string"))
        .selectExpr("pair.*", "count AS plays", "total_plays")
    )
