"""Named graph queries. ``data_dir`` is the path to a warehouse or a warehouse export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.graphs.communities import detect_artist_communities
from playmart.graphs.components import group_artist_ids
from playmart.graphs.flow import rank_artists_by_pagerank
from playmart.graphs.moves import get_top_next_songs
from playmart.graphs.similarity import most_similar_artists
from playmart.schemas import ARTISTS, SONGPLAYS, STAGING_SONGS
from playmart.sources.snapshot import read_table, read_tables


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten artists by session co-occurrence, normalized for popularity."""
    return most_similar_artists(read_table(spark, data_dir, SONGPLAYS))


def next_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played directly after each song."""
    return get_top_next_songs(read_table(spark, data_dir, SONGPLAYS))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are connected by shared names and so are ambiguous in a name match."""
    return group_artist_ids(*read_tables(spark, data_dir, STAGING_SONGS, ARTISTS))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over the transitions within sessions."""
    return rank_artists_by_pagerank(read_table(spark, data_dir, SONGPLAYS))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists played together, as a proxy for the genres the catalog lacks."""
    return detect_artist_communities(read_table(spark, data_dir, SONGPLAYS))
