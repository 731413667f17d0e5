"""Named queries for catalog matching. ``path`` points to a warehouse or a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching.closest_release import match_closest_release
from playmart.matching.diagnosis import find_ambiguous_titles, diagnose_unmatched_songs
from playmart.matching.suggestions import suggest_matches
from playmart.schemas import STAGING_TABLES
from playmart.sources.snapshot import read_tables


def unmatched_plays(spark: SparkSession, path: str) -> DataFrame:
    """Return played songs missing from the fact table, with play counts and the reason."""
    return diagnose_unmatched_songs(*read_tables(spark, path, *STAGING_TABLES))


def ambiguous_catalog_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return artist names and titles with multiple song ids, which fan out in the fact table."""
    return find_ambiguous_titles(*read_tables(spark, path, *STAGING_TABLES))


def resolve_one_song_per_play(spark: SparkSession, path: str) -> DataFrame:
    """Return fact rows matching each play to the single release closest to the played length."""
    return match_closest_release(*read_tables(spark, path, *STAGING_TABLES))


def suggest_catalog_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return the most likely catalog song for each misspelled play."""
    return suggest_matches(*read_tables(spark, path, *STAGING_TABLES))
