"""Artist recommendations based on the scenes (artist communities) in a listener's sessions.

The probability that a user plays an artist is modelled as the probability that they play the
artist's scene, times the artist's share of the scene's audience. Within a scene, and across all
scenes that a user has never played, this ranks artists by popularity alone. The exact top-k can
therefore be found from the top of a few popularity rankings, without scoring every artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import day_of
from playmart.graphs.communities import find_communities
from playmart.graphs.moves import count_transitions, to_undirected_edges
from playmart.models.evaluation import ModelOutput, get_holdout_start
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.operators.ranking import top_n_per_group
from playmart.operators.sequences import with_running_totals
from playmart.storage.scratch import materialize

HOLDOUT_DAYS = 14
# Pseudo-count for smoothing each user's scene preferences towards the global average.
_PRIOR_WEIGHT = 3
# Rank positions are generated in pages so that a very active user is spread across partitions.
_PAGE_SIZE = 1024
_RANKING_KEY = ("is_overall", "list")


def build_artist_recommendations(songplays: DataFrame, k: int = 10) -> ModelOutput:
    """Recommend ``k`` unplayed artists per listener, holding out the last two weeks.

    The evaluation metric is the number of recommendations played in the holdout period, compared
    with a baseline that recommends the most popular artists to everyone.
    """
    is_held_out = day_of("start_time") >= get_holdout_start(
        songplays, "start_time", HOLDOUT_DAYS
    )
    train_df = songplays.filter(~is_held_out)
    interactions_df = materialize(
        train_df.groupBy("user_id", "artist_id").agg(
            F.count_distinct("session_id").alias("visits")
        )
    )
    candidates_df = _score_candidates(
        interactions_df, _get_artist_features(train_df, interactions_df), k
    )

    def get_top_k(score_col: str) -> DataFrame:
        order = [F.desc(score_col), "artist_id"]
        return top_n_per_group(candidates_df, ["user_id"], order, k, "pick_no")

    def count_hits(recommendations_df: DataFrame) -> DataFrame:
        holdout_df = songplays.filter(is_held_out).selectExpr(
            "user_id", "artist_id", "true AS is_hit"
        )
        dfs_by_method = {
            "scenes": recommendations_df,
            "popularity": get_top_k("popularity"),
        }
        return (
            union_by_name(
                df.withColumn("method", F.lit(method))
                for method, df in dfs_by_method.items()
            )
            .join(holdout_df.distinct(), ["user_id", "artist_id"], "left")
            .groupBy("method")
            .agg(F.count("*").alias("picks"), F.count("is_hit").alias("hits"))
        )

    recommendations_df = get_top_k("score").select(
        "user_id", "pick_no", "artist_id", "score"
    )
    return ModelOutput(recommendations_df, count_hits)


def _get_artist_features(songplays: DataFrame, interactions_df: DataFrame) -> DataFrame:
    """Return each artist's ``scene``, ``listeners`` and ``popularity`` (share of interactions)."""
    scenes_df = find_communities(
        materialize(to_undirected_edges(count_transitions(songplays, "artist_id")))
    )
    return materialize(
        interactions_df.groupBy("artist_id")
        .agg(F.count("*").alias("listeners"))
        .join(
            scenes_df.selectExpr("source AS artist_id", "community"),
            "artist_id",
            "left",
        )
        .select(
            "artist_id",
            F.coalesce("community", "artist_id").alias("scene"),
            "listeners",
            (F.col("listeners") / interactions_df.agg(F.count("*")).scalar()).alias(
                "popularity"
            ),
        )
    )


def _score_candidates(
    interactions_df: DataFrame, artists_df: DataFrame, k: int
) -> DataFrame:
    preferences_df = materialize(
        join_lookup(
            interactions_df, artists_df.select("artist_id", "scene"), ["artist_id"]
        )
        .select("user_id", "visits", _explode_ranking_keys())
        .groupBy("user_id", *_RANKING_KEY)
        .agg(F.sum("visits").alias("visits"), F.count("*").alias("known"))
    )
    candidates_df = _get_top_candidates(preferences_df, artists_df, k)
    unplayed_df = materialize(
        candidates_df.join(interactions_df, ["user_id", "artist_id"], "left_anti")
    )
    scene_popularity_df = artists_df.groupBy("scene").agg(
        F.sum("popularity").alias("scene_popularity")
    )
    scene_visits_df = preferences_df.filter("NOT is_overall").selectExpr(
        "user_id", "list AS scene", "visits"
    )
    total_visits_df = preferences_df.filter("is_overall").selectExpr(
        "user_id", "visits AS all_visits"
    )

    scored_df = join_lookup(unplayed_df, scene_visits_df, ["user_id", "scene"], "left")
    scored_df = join_lookup(
        scored_df, total_visits_df, ["user_id"], skew_of=unplayed_df
    )
    scored_df = join_lookup(
        scored_df, scene_popularity_df, ["scene"], skew_of=unplayed_df
    )
    lift_sql = f"coalesce(visits, 0) / scene_popularity + {_PRIOR_WEIGHT}"
    score_sql = f"popularity * ({lift_sql}) / (all_visits + {_PRIOR_WEIGHT}) AS score"
    return scored_df.selectExpr("user_id", "artist_id", "popularity", score_sql)


def _get_top_candidates(
    preferences_df: DataFrame, artists_df: DataFrame, k: int
) -> DataFrame:
    """Take enough top artists from each of a user's rankings to include ``k`` unplayed ones."""
    entries_df = artists_df.select(
        "artist_id", "scene", "listeners", "popularity", _explode_ranking_keys()
    )
    entries_df = entries_df.withColumns(
        {"rarity": -F.col("listeners"), "one": F.lit(1)}
    )
    bucket = F.struct("rarity", F.substring("artist_id", 1, 4))
    ranked_df = with_running_totals(
        entries_df, _RANKING_KEY, ["rarity", "artist_id"], bucket, {"place": "one"}
    )
    required_ranks_df = (
        preferences_df.withColumn("depth", F.col("known") + k)
        .withColumn("start", F.expr(f"explode(sequence(1, depth, {_PAGE_SIZE}))"))
        .repartition("user_id", "start")
        .withColumn("stop", F.expr(f"least(depth, start + {_PAGE_SIZE - 1})"))
        .selectExpr("user_id", *_RANKING_KEY, "explode(sequence(start, stop)) AS place")
    )
    candidates_df = join_lookup(required_ranks_df, ranked_df, [*_RANKING_KEY, "place"])
    return candidates_df.select(
        "user_id", "artist_id", "scene", "popularity"
    ).distinct()


def _explode_ranking_keys() -> Column:
    """Expand each row into two: one for its scene's ranking and one for the overall ranking."""
    return F.expr("stack(2, false, scene, true, '')").alias(*_RANKING_KEY)
