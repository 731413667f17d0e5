"""Listener segmentation by hourly listening profile.

Runs k-means with fixed initial centroids for night, morning, afternoon and evening. MLlib's random
initialization often wastes a cluster on a few single-play users. Fixed centroids keep the segments
comparable between runs, and can only improve on grouping users by their busiest part of the day.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playmart.operators.filters import filter_not_null
from playmart.storage.scratch import materialize

_HOURS = range(24)
_NUM_SEGMENTS = 4
# Distances below this are floating-point error between identical profiles.
_DISTANCE_TOLERANCE = 1e-10

Centroids = list[list[float]]


@dataclass(frozen=True)
class Segmentation:
    """Per-user ``segment`` and centroid ``distance``, and per-segment size and mean profile."""

    members: DataFrame
    segments: DataFrame


def segment_listeners(
    songplays: DataFrame, max_iter: int = 500, tolerance: float = 0.01
) -> Segmentation:
    """Cluster listeners into four segments, or fewer if there are fewer distinct profiles.

    A profile is the fraction of a user's plays in each of the 24 hours. The algorithm converges
    when the fraction of users that would be reassigned is at most ``tolerance``, and raises
    ``RuntimeError`` if that takes more than ``max_iter`` iterations.
    """
    profiles_df = materialize(_build_hourly_profiles(songplays))
    span_hours = len(_HOURS) // _NUM_SEGMENTS
    centroids = [
        [(hour // span_hours == daypart) / span_hours for hour in _HOURS]
        for daypart in range(_NUM_SEGMENTS)
    ]
    clusters = _update_centroids(profiles_df, centroids, centroids)
    for _ in range(max_iter if clusters else 0):
        means = [cluster.mean for cluster in clusters]
        new_centroids = means + _reseed_empty_cluster(profiles_df, means)
        new_clusters = _update_centroids(profiles_df, new_centroids, centroids)
        num_users, num_reassigned = (
            sum(cluster[name] for cluster in new_clusters)
            for name in ("users", "movers")
        )
        if (
            len(centroids) == len(clusters) == len(new_centroids)
            and num_reassigned <= tolerance * num_users
        ):
            break
        centroids, clusters = new_centroids, new_clusters
    else:
        if clusters:
            raise RuntimeError(f"the segments did not settle in {max_iter} passes")

    means_by_segment = {cluster.segment: cluster.mean for cluster in clusters}
    means = [
        means_by_segment.get(segment, centroid)
        for segment, centroid in enumerate(centroids)
    ]
    assigned_df = profiles_df.withColumn("segment", _nearest_centroid(centroids))
    segment_aggs = [F.count("*").alias("users"), _mean_profile().alias("mean_profile")]
    return Segmentation(
        assigned_df.select(
            "user_id",
            "plays",
            "segment",
            _distance_to_assigned_centroid(means).alias("distance"),
        ),
        assigned_df.groupBy("segment").agg(*segment_aggs),
    )


def _build_hourly_profiles(songplays: DataFrame) -> DataFrame:
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    return (
        filter_not_null(songplays, "start_time")
        .select("user_id", F.hour("start_time").alias("hour"))
        .groupBy("user_id")
        .agg(F.count("*").alias("plays"), F.expr(f"array({shares_sql}) AS profile"))
    )


def _update_centroids(
    profiles_df: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Return each non-empty cluster's size, reassignment count and mean, in centroid order."""
    clusters_df = (
        profiles_df.withColumns(
            {
                "segment": _nearest_centroid(centroids),
                "former": _nearest_centroid(previous_centroids),
            }
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("users"),
            F.expr("count_if(segment <> former) AS movers"),
            _mean_profile().alias("mean"),
        )
    )
    return sorted(clusters_df.collect())


def _reseed_empty_cluster(profiles_df: DataFrame, centroids: Centroids) -> Centroids:
    """If a cluster is empty, return the profile farthest from its centroid as a new centroid."""
    if len(centroids) == _NUM_SEGMENTS:
        return []
    distance_and_profile = F.struct(
        _distance_to_assigned_centroid(centroids), "profile"
    )
    assigned_df = profiles_df.withColumn("segment", _nearest_centroid(centroids))
    distance, profile = assigned_df.agg(F.max(distance_and_profile)).first()[0]
    return [profile] if distance > _DISTANCE_TOLERANCE else []


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = F.transform(_centroids_literal(centroids), _euclidean_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _distance_to_assigned_centroid(centroids: Centroids) -> Column:
    return _euclidean_distance(_centroids_literal(centroids)[F.col("segment")])


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _centroids_literal(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")


def _mean_profile() -> Column:
    return F.expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")
