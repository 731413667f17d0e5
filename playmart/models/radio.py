"""Song embeddings learned from play sequences, and nearest-neighbour search for song radio."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.graphs.moves import count_transitions, to_undirected_edges
from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup, anti_join
from playmart.operators.neighbours import find_nearest_neighbours
from playmart.operators.sequences import with_rank_by_count
from playmart.storage.scratch import materialize

# ALS shuffles factors between every pair of blocks, so avoid very small blocks.
_SONGS_PER_BLOCK = 2000
# For the same reason, cap the block count unless that would make the blocks too large.
_FEW_BLOCKS, _MOST_SONGS_PER_BLOCK = 6, 1_000_000


def song_vectors(
    songplays: DataFrame, dimensions: int = 16, max_iter: int = 6
) -> DataFrame:
    """Return a unit-length ``vector`` per played song, or no rows if there are no transitions.

    Songs played next to the same songs get similar vectors. The vectors come from factorizing the
    transition matrix with implicit-feedback ALS, which keeps the model distributed; Spark's
    Word2Vec would hold the vectors of the whole catalog on one machine. For a song with no
    transitions, the vector is imputed from the other songs of its listeners and its artist.
    """
    edges_df = materialize(
        to_undirected_edges(count_transitions(songplays, "song_id")).filter(
            "weight > 0"
        )
    )
    # ALS requires 32-bit ids, so use each song's rank as its id.
    degrees_df = edges_df.groupBy("source").agg(F.sum("weight").alias("degree"))
    ranked_df = with_rank_by_count(degrees_df, [], "degree", "source", "id")
    song_index_df = materialize(
        ranked_df.selectExpr("source AS song_id", "int(id) AS id")
    )
    num_songs = song_index_df.count()
    if not num_songs:
        return song_index_df.select(
            "song_id", F.lit(None).cast("array<double>").alias("vector")
        )

    ratings_df = join_lookup(edges_df, song_index_df.toDF("source", "user"), ["source"])
    ratings_df = join_lookup(
        ratings_df, song_index_df.toDF("target", "item"), ["target"], skew_of=edges_df
    )
    num_blocks = min(_FEW_BLOCKS, 2 + num_songs // _SONGS_PER_BLOCK)
    num_blocks = max(num_blocks, 1 + num_songs // _MOST_SONGS_PER_BLOCK)
    als = ALS(
        rank=dimensions,
        maxIter=max_iter,
        regParam=0.1,
        alpha=10.0,
        implicitPrefs=True,
        seed=0,
    )
    model = als.setNumBlocks(num_blocks).fit(
        ratings_df.withColumn("rating", F.log1p("weight"))
    )
    factors_df = model.userFactors.join(song_index_df, "id").selectExpr(
        "song_id", "features AS vector"
    )
    vectors_df = materialize(_normalize_vectors(factors_df))
    return vectors_df.unionByName(
        _normalize_vectors(_impute_missing_vectors(songplays, vectors_df, dimensions))
    )


def _impute_missing_vectors(
    songplays: DataFrame, vectors_df: DataFrame, dimensions: int
) -> DataFrame:
    """Impute each missing song vector by averaging the mean vectors of its listeners and artists.

    Falls back to the global mean if none of them has a song with a learned vector.
    """
    mean_exprs = [F.avg(F.col("vector")[dim]) for dim in range(dimensions)]
    entity_key = F.explode(
        F.array(F.xxhash64("user_id"), F.xxhash64("artist_id"))
    ).alias("owner")
    song_entities_df = materialize(
        filter_not_null(songplays, "song_id").select("song_id", entity_key).distinct()
    )
    missing_df = materialize(anti_join(song_entities_df, vectors_df, ["song_id"]))
    related_songs_df = join_lookup(
        song_entities_df, missing_df.select("owner").distinct(), ["owner"], "left_semi"
    )
    related_vectors_df = join_lookup(
        related_songs_df, vectors_df, ["song_id"], skew_of=song_entities_df
    )
    entity_means_df = related_vectors_df.groupBy("owner").agg(
        F.array(*mean_exprs).alias("vector")
    )
    global_mean = vectors_df.agg(*mean_exprs).first()
    imputed_vector = F.array(
        *[
            F.coalesce(mean, F.lit(fallback))
            for mean, fallback in zip(mean_exprs, global_mean)
        ]
    )
    return (
        join_lookup(
            missing_df, entity_means_df, ["owner"], "left", skew_of=song_entities_df
        )
        .groupBy("song_id")
        .agg(imputed_vector.alias("vector"))
    )


def _normalize_vectors(vectors_df: DataFrame) -> DataFrame:
    l2_norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return (
        vectors_df.withColumn("length", F.expr(l2_norm_sql))
        .filter("length > 0")
        .selectExpr("song_id", "transform(vector, x -> x / length) AS vector")
    )


def radio_neighbours(vectors_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each song's ``k`` approximate nearest neighbours by cosine similarity."""
    return find_nearest_neighbours(
        vectors_df.selectExpr("song_id AS id", "vector"), k
    ).selectExpr(
        "id AS song_id",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_song_id",
        "similarity",
    )
