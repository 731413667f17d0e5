"""Find accounts with near-identical song sets using MinHash LSH and exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import join_lookup, join_many_to_many, anti_join
from playmart.operators.overlaps import BLOCK_SIZE, count_overlaps
from playmart.operators.sequences import with_rank_by_count
from playmart.operators.sizing import repartition_for_compute
from playmart.storage.scratch import materialize

# Hash each user's songs in chunks of about this size, so very large accounts do not skew tasks.
_SONGS_PER_CHUNK = 1024
DEFAULT_PLANNED_USERS = 30_000


def find_lookalike_accounts(
    songplays: DataFrame,
    threshold: float = 0.6,
    min_songs: int = 10,
    false_negative_rate: float = 0.005,
    planned_users: int = DEFAULT_PLANNED_USERS,
) -> DataFrame:
    """Find pairs of users whose song sets have a Jaccard similarity of at least ``threshold``.

    All returned values are exact. A pair exactly at the threshold is missed with probability
    ``false_negative_rate``, and more similar pairs far less often.

    Args:
        planned_users: The user count passed to ``choose_lsh_bands``. It is not derived from the
            data, so whether a pair is found does not depend on other users.
    """
    user_songs = materialize(songplays.select("user_id", "song_id").distinct())
    candidates = materialize(
        generate_candidate_pairs(
            user_songs, threshold, min_songs, false_negative_rate, planned_users
        )
    )
    return (
        join_many_to_many(user_songs, candidates, ["user_id"])
        .join(
            user_songs.toDF("other_user_id", "song_id"),
            ["other_user_id", "song_id"],
            "left_semi",
        )
        .groupBy("user_id", "other_user_id", "both")
        .agg(F.count("*").alias("shared_songs"))
        .withColumn(
            "similarity",
            F.col("shared_songs") / (F.col("both") - F.col("shared_songs")),
        )
        .filter(F.col("similarity") >= threshold)
        .drop("both")
    )


def generate_candidate_pairs(
    user_songs: DataFrame,
    threshold: float,
    min_songs: int,
    false_negative_rate: float,
    planned_users: int = DEFAULT_PLANNED_USERS,
) -> DataFrame:
    """Generate candidate user pairs, with the sum of their set sizes in ``both``.

    Args:
        user_songs: Distinct ``(user_id, song_id)`` rows.
    """
    set_sizes = user_songs.groupBy("user_id").agg(F.count("*").alias("songs"))
    set_sizes = materialize(set_sizes.filter(F.col("songs") >= min_songs))
    num_bands, band_size = choose_lsh_bands(
        planned_users, threshold, false_negative_rate
    )
    buckets = materialize(
        _compute_lsh_buckets(
            join_lookup(user_songs, set_sizes, ["user_id"]), num_bands, band_size
        )
    )
    hot_buckets = materialize(
        buckets.groupBy("bucket").count().filter(F.col("count") > BLOCK_SIZE)
    )
    pairs = count_overlaps(
        anti_join(buckets, hot_buckets, ["bucket"]), ["bucket"], "account"
    )
    if not hot_buckets.isEmpty():
        hot_bucket_accounts = (
            join_lookup(buckets, hot_buckets, ["bucket"], "left_semi")
            .select("account")
            .distinct()
        )
        pairs = (
            pairs.drop("shared")
            .union(_prefix_filter_pairs(hot_bucket_accounts, user_songs, threshold))
            .distinct()
        )
    size_ratio = F.expr(
        "least(low.songs, high.songs) / greatest(low.songs, high.songs)"
    )
    return pairs.filter(size_ratio >= threshold).selectExpr(
        "low.user_id", "high.user_id AS other_user_id", "low.songs + high.songs AS both"
    )


def choose_lsh_bands(
    users: int, threshold: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Popular songs alone give unrelated users a similarity of up to 0.1. Adding one hash per band for
    each tenfold increase in users therefore keeps random collisions per user constant, and the
    number of bands is chosen to restore recall.
    """
    band_size = max(3, round(math.log10(max(users, 1))))
    collision_prob = threshold**band_size
    num_bands = (
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    return num_bands, band_size


def _compute_lsh_buckets(
    user_songs: DataFrame, num_bands: int, band_size: int
) -> DataFrame:
    chunk_id = F.pmod(F.xxhash64("song_id"), F.ceil(F.col("songs") / _SONGS_PER_CHUNK))
    minhash_sql = "array_min(transform(hashes, song -> xxhash64(song, band, n)))"
    signature_sql = f"transform(sequence(1, {num_bands}), band -> transform(slots, n -> {minhash_sql}))"
    band_minhashes = [F.min(F.col("lowest")[i]) for i in range(band_size)]
    return (
        repartition_for_compute(
            user_songs.withColumn("chunk", chunk_id), "user_id", "chunk"
        )
        .groupBy("user_id", "songs", "chunk")
        .agg(F.collect_list(F.xxhash64("song_id")).alias("hashes"))
        .withColumn("slots", F.lit(list(range(band_size))))
        .selectExpr(
            "user_id", "songs", f"posexplode({signature_sql}) AS (band, lowest)"
        )
        .groupBy("user_id", "songs", "band")
        .agg(F.xxhash64(*band_minhashes).alias("bucket"))
        .select("bucket", F.struct("user_id", "songs").alias("account"))
    )


def _prefix_filter_pairs(
    accounts: DataFrame, user_songs: DataFrame, threshold: float
) -> DataFrame:
    """Use prefix filtering to pair accounts that fall into hot buckets because of popular songs.

    Two accounts are paired only if they share a song that is among the rarest of each. This has no
    false negatives (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
    Detection", 2008): with each set ranked from its most frequent song, the rank (``place``) of the
    rarest shared song is an upper bound on the size of the intersection.
    """
    account_songs = materialize(
        join_lookup(
            user_songs, accounts.select("account.user_id", "account"), ["user_id"]
        )
    )
    with_frequency = join_lookup(
        account_songs, account_songs.groupBy("song_id").count(), ["song_id"]
    )
    ranked = with_rank_by_count(
        with_frequency, ["user_id"], "count", "song_id", "place"
    )
    # Upper bounds on similarity at each rank: against any set, then against one at least as large.
    probe_prefix = materialize(
        ranked.filter(F.expr("place / account.songs") >= threshold)
    )
    index_prefix = probe_prefix.filter(
        F.expr("place / (2 * account.songs - place)") >= threshold
    )
    return (
        join_many_to_many(
            probe_prefix.selectExpr("song_id", "account AS larger"),
            index_prefix.selectExpr("song_id", "account AS smaller"),
            ["song_id"],
        )
        .filter("(smaller.songs, smaller.user_id) < (larger.songs, larger.user_id)")
        .selectExpr(
            "least(smaller, larger) AS low", "greatest(smaller, larger) AS high"
        )
    )
