"""PageRank over the artist transition graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.graphs.moves import count_transitions
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup, repeated_lookups
from playmart.storage.scratch import materialize

# Number of iterations between checkpoints. Convergence is tested at each checkpoint.
_STEPS_PER_CHECK = 9


def rank_artists_by_pagerank(
    songplays: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each artist's incoming and outgoing transition counts and PageRank score.

    The random walk follows one of the current artist's transitions with probability ``damping``,
    and otherwise teleports to a random artist. The L1 error of the scores is below ``tolerance``.
    """
    transitions = materialize(count_transitions(songplays, "artist_id"))
    artists = materialize(
        transitions.selectExpr(
            "stack(2, source, 0L, if(target IS NULL, 0L, moves), target, moves, 0L)"
            " AS (source, moves_in, moves_out)"
        )
        .filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    edges = join_lookup(
        filter_not_null(transitions, "target"), artists, ["source"]
    ).selectExpr("source", "target", "moves / moves_out AS chance")
    scores = page_rank(artists.select("source"), edges, damping, tolerance)
    return artists.join(scores, "source").withColumnRenamed("source", "artist_id")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the ``score`` of each node (``source``) from edge probabilities in ``chance``.

    One random walk starts at each node and ends at its first teleport; scores are proportional to
    the expected visit counts. Teleports therefore need no global sum per iteration. Once the
    distribution of the remaining probability mass (``wave``) stabilizes, it decays geometrically,
    so the rest of the series is added in closed form. This takes about a third as many iterations
    as plain power iteration.
    """
    damped_edges = edges.select(
        "source", "target", (F.col("chance") * damping).alias("flow")
    )
    # Self-loops carry each node's accumulated visits into the next iteration.
    self_loops = nodes.selectExpr("source", "source AS target", "0D AS flow")
    all_edges = damped_edges.withColumn("stays", F.lit(0)).unionByName(
        self_loops.withColumn("stays", F.lit(1))
    )
    state = nodes.selectExpr("source", "1D AS wave", "1D AS visits")
    error = math.inf
    with repeated_lookups(materialize(all_edges), ["source"]) as join_edges:
        while error > tolerance:
            for _ in range(_STEPS_PER_CHECK):
                state = _propagate_scores(join_edges(state))
            state = materialize(state)
            tail_factor, total, error = _extrapolate(state, damping)
    return state.select(
        "source",
        ((F.col("visits") + F.col("wave") * tail_factor) / total).alias("score"),
    )


def _propagate_scores(edges_with_state: DataFrame) -> DataFrame:
    return (
        edges_with_state.groupBy("target")
        .agg(
            F.expr("sum(wave * flow) AS wave"),
            F.expr("sum(wave * stays) AS last_wave"),
            F.expr("sum(wave * flow + visits * stays) AS visits"),
        )
        .withColumnRenamed("target", "source")
    )


def _extrapolate(state: DataFrame, damping: float) -> tuple[float, float, float]:
    """Return the series tail as a multiple of ``wave``, the projected total visits, and an error bound."""
    mass, prev_mass, visits = state.agg(
        *map(F.sum, ("wave", "last_wave", "visits"))
    ).first()
    if not mass:
        return 0.0, visits or 1.0, 0.0
    ratio = mass / prev_mass
    residual = state.agg(
        F.sum(F.abs(F.col("wave") - F.col("last_wave") * ratio))
    ).first()[0]
    tail_factor = ratio / (1 - ratio)
    total = visits + mass * tail_factor
    return (
        tail_factor,
        total,
        2 * damping * residual / ((1 - ratio) * (1 - damping) * total),
    )
