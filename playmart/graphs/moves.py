"""Transitions between consecutive songs or artists within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import time_bucket_index
from playmart.operators.filters import filter_not_null
from playmart.operators.ranking import top_n_per_group
from playmart.operators.sequences import with_next_row
from playmart.schemas import SESSION_KEY


def count_transitions(songplays: DataFrame, item_col: str) -> DataFrame:
    """Count how often each ``source`` is directly followed by a different ``target``.

    Plays that end a session or are followed by the same item are counted under a null target, so
    every played item appears as a source. Rows with the same session and timestamp are deduplicated
    to the smallest item, so duplicate rows and multiple matches count as one play.

    Args:
        item_col: ``song_id`` or ``artist_id``.
    """
    plays = (
        filter_not_null(songplays, "start_time")
        .groupBy(*SESSION_KEY, "start_time")
        .agg(F.min(item_col).alias("source"))
    )
    return (
        with_next_row(
            plays, SESSION_KEY, ["start_time"], time_bucket_index("start_time")
        )
        .groupBy("source", F.expr("nullif(next.source, source) AS target"))
        .agg(F.count("*").alias("moves"))
    )


def to_undirected_edges(transitions: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the combined transition count as its ``weight``.

    An item with no transitions gets a self-loop of weight 0, so that it stays in the graph.
    """
    return (
        transitions.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)",
            "if(target IS NULL, 0, moves) AS weight",
        )
        .filter("source IS NOT NULL")
        .groupBy("source", F.coalesce("target", "source").alias("target"))
        .agg(F.sum("weight").alias("weight"))
    )


def get_top_next_songs(songplays: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent next songs for each song, with their share of its transitions."""
    transitions = filter_not_null(
        count_transitions(songplays, "song_id"), "source", "target"
    )
    totals = transitions.groupBy("source").agg(F.sum("moves").alias("total"))
    return (
        top_n_per_group(
            transitions, ["source"], [F.desc("moves"), "target"], top_n, "next_rank"
        )
        .join(totals, "source")
        .selectExpr(
            "source AS song_id",
            "next_rank",
            "target AS next_song_id",
            "moves",
            "moves / total AS share",
        )
    )
