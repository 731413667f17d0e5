"""Named approximate queries. ``folder`` is the path to a warehouse or a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.sketches.audiences import build_daily_sketches, estimate_weekly_audiences
from playmart.sketches.distributions import (
    find_heavy_hitter_songs,
    estimate_session_length_quantiles,
)
from playmart.sketches.lookalikes import find_lookalike_accounts
from playmart.sources.snapshot import read_table
from playmart.storage.warehouse import Warehouse


def approx_artist_listeners(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish daily audience sketches, and estimate weekly and all-time listeners from them."""
    sketches = build_daily_sketches(read_table(spark, folder, SONGPLAYS))
    warehouse = Warehouse(spark, target)
    return estimate_weekly_audiences(
        warehouse.publish("daily_audiences", sketches, sort_key="play_date")
    )


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session length for each day."""
    return estimate_session_length_quantiles(read_table(spark, folder, STAGING_EVENTS))


def approx_heavy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Find songs with at least 0.2% of all plays, which are the hot keys in the catalog join."""
    return find_heavy_hitter_songs(read_table(spark, folder, STAGING_EVENTS))


def approx_lookalike_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs with near-identical song sets, a sign of duplicates or inflated counts."""
    return find_lookalike_accounts(read_table(spark, folder, SONGPLAYS))
