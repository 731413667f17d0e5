"""Community detection: groups of artists with more listener transitions than expected by chance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.graphs.moves import count_transitions, to_undirected_edges
from playmart.operators.joins import join_lookup, repeated_lookups
from playmart.operators.merging import union_by_name
from playmart.storage.scratch import IterationCheckpointer, materialize

log = logging.getLogger(__name__)


def detect_artist_communities(songplays: DataFrame) -> DataFrame:
    """Assign each played artist to a community, whose ``scene_id`` is its highest-degree artist.

    ``moves`` counts the transitions to and from the artist, and ``loyalty`` is the fraction of
    them that stay within the community. An artist with no transitions is a singleton community.
    """
    undated_nodes = songplays.filter("start_time IS NULL").selectExpr(
        "artist_id AS source"
    )
    edges = materialize(
        to_undirected_edges(
            union_by_name([count_transitions(songplays, "artist_id"), undated_nodes])
        )
    )
    assignments = find_communities(edges)
    communities = assignments.groupBy("community").agg(
        F.expr("min(struct(-degree, source)).source AS scene_id"),
        F.count("*").alias("scene_size"),
    )
    community_weights = (
        join_lookup(edges, assignments.select("source", "community"), ["source"])
        .groupBy(F.col("target").alias("source"), "community")
        .agg(F.sum("weight").alias("inside"))
    )
    return (
        join_lookup(assignments, communities, ["community"])
        .join(community_weights, ["source", "community"], "left")
        .selectExpr(
            "source AS artist_id",
            "scene_id",
            "scene_size",
            "degree AS moves",
            "try_divide(coalesce(inside, 0), degree) AS loyalty",
        )
    )


def find_communities(
    edges: DataFrame, max_iterations: int = 200, tolerance: float = 0.03
) -> DataFrame:
    """Return each node (``source``) of an undirected graph with its ``degree`` and ``community``.

    Each node starts in its own community and repeatedly moves to the neighboring community with
    the highest modularity gain (Barber and Clark, "Detecting network communities by propagating
    labels under constraints", 2009). Unlike plain label propagation, this prevents hubs from
    collapsing the graph into one community. It converges when the fraction of nodes that prefer
    another community is at most ``tolerance``, and raises ``RuntimeError`` if that takes more than
    ``max_iterations``.
    """
    degrees = edges.groupBy("source").agg(F.sum("weight").alias("degree"))
    assignments = materialize(degrees.withColumn("community", F.col("source")))
    node_count, total_degree = assignments.agg(F.count("*"), F.sum("degree")).first()
    if not total_degree:
        return assignments
    checkpointer = IterationCheckpointer()
    with repeated_lookups(
        materialize(_add_self_loops(edges, assignments)), ["source"]
    ) as join_edges:
        for iteration in range(max_iterations):
            volumes = assignments.groupBy("community").agg(
                F.sum("degree").alias("volume")
            )
            with_volumes = join_lookup(
                assignments.drop("degree"), volumes, ["community"]
            )
            updated = checkpointer.advance(
                _choose(join_edges(with_volumes), total_degree, iteration)
            )
            assignments = updated.drop("is_restless")
            unstable_count = updated.filter("is_restless").count()
            log.info(
                "pass %d: %d of %d nodes prefer another community",
                iteration,
                unstable_count,
                node_count,
            )
            if unstable_count <= tolerance * node_count:
                return assignments
    raise RuntimeError(f"the communities did not settle in {max_iterations} passes")


def _add_self_loops(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the target's ``degree`` to each edge, plus self-loops so nodes can keep their label."""
    target_degrees = assignments.selectExpr("source AS target", "degree")
    weighted_edges = join_lookup(edges.filter("weight > 0"), target_degrees, ["target"])
    self_loops = target_degrees.selectExpr(
        "*", "target AS source", "0L AS weight", "true AS is_own"
    )
    return weighted_edges.withColumn("is_own", F.lit(False)).unionByName(self_loops)


def _choose(messages: DataFrame, total_degree: int, iteration: int) -> DataFrame:
    candidates = messages.groupBy(
        F.col("target").alias("source"), "degree", "community", "volume"
    ).agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
    # Updates are synchronous, so two nodes could swap labels indefinitely. To prevent oscillation,
    # nodes only move to larger communities in the first iteration, and each later iteration
    # freezes a different pseudo-random 20% of them.
    if iteration == 0:
        candidates = candidates.filter("(volume, community) >= (degree, source)")
    is_frozen = f"{iteration} > 0 AND pmod(xxhash64(source, {iteration}), 5) = 0"
    expected_weight = f"degree / {total_degree} * (volume - if(is_own, degree, 0))"
    return (
        candidates.groupBy("source", "degree")
        .agg(
            F.expr(
                f"max(struct(weight - {expected_weight}, is_own, community)).community AS best"
            ),
            F.expr("max(if(is_own, community, NULL)) AS own"),
        )
        .selectExpr(
            "source",
            "degree",
            f"if({is_frozen}, own, best) AS community",
            "best <> own AS is_restless",
        )
    )
