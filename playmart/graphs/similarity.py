"""Artist similarity based on session co-occurrence.

Results are exact for any session length, but artist pairs are not enumerated for *wide* sessions,
such as those of a bot or a shared account. Instead, artists that appear in exactly the same wide
sessions form a group (the ``circle`` column), and only groups are paired. Within a group, the
artists with the fewest sessions score highest, so only those few can reach another artist's top N
through wide sessions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_fingerprint
from playmart.operators.joins import join_lookup, join_many_to_many
from playmart.operators.overlaps import BLOCK_SIZE, count_overlaps, symmetrize_pairs
from playmart.operators.ranking import top_n_per_group
from playmart.schemas import SESSION_KEY
from playmart.storage.scratch import materialize

MIN_SHARED_SESSIONS = 2


def most_similar_artists(
    songplays: DataFrame, top_n: int = 10, wide: int = BLOCK_SIZE
) -> DataFrame:
    """Return each artist's nearest neighbours by the cosine similarity of their session sets.

    Args:
        wide: Sessions with more artists than this are treated as wide. Affects performance only.
    """
    session_artists = materialize(
        songplays.select(*SESSION_KEY, "artist_id").distinct()
    )
    session_counts = session_artists.groupBy("artist_id").agg(
        F.count("*").alias("sessions")
    )
    session_counts = materialize(
        session_counts.filter(F.col("sessions") >= MIN_SHARED_SESSIONS)
    )
    wide_session_sizes = (
        session_artists.groupBy(*SESSION_KEY).count().filter(F.col("count") > wide)
    )
    wide_sessions = materialize(wide_session_sizes.drop("count"))
    eligible = join_lookup(session_artists, session_counts, ["artist_id"], "left_semi")

    if not wide_sessions.isEmpty():
        pairs = _get_pairs_with_wide_sessions(
            materialize(eligible), wide_sessions, session_counts, top_n
        )
    else:
        pairs = _filter_frequent_pairs(
            count_overlaps(eligible, SESSION_KEY, "artist_id")
        )

    partner_counts = session_counts.toDF("partner", "partner_sessions")
    candidates = join_lookup(materialize(pairs), partner_counts, ["partner"])
    return (
        top_n_per_group(
            candidates, ["artist_id"], _similarity_sort_order(), top_n, "similar_rank"
        )
        .join(session_counts, "artist_id")
        .selectExpr(
            "artist_id",
            "similar_rank",
            "partner AS similar_artist_id",
            "shared",
            "shared / sqrt(double(sessions) * partner_sessions) AS similarity",
        )
    )


def _similarity_sort_order() -> list[Column | str]:
    return [F.expr("double(shared) * shared / partner_sessions").desc(), "partner"]


def _filter_frequent_pairs(overlaps: DataFrame) -> DataFrame:
    return symmetrize_pairs(
        overlaps.filter(F.col("shared") >= MIN_SHARED_SESSIONS), "artist_id", "partner"
    )


def _get_pairs_with_wide_sessions(
    session_artists: DataFrame,
    wide_sessions: DataFrame,
    session_counts: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return pairs that share a non-wide session, with full counts, plus the top wide-only pairs."""
    wide_rows = join_lookup(session_artists, wide_sessions, SESSION_KEY)
    session_hash = row_fingerprint(SESSION_KEY)
    group_key = F.concat_ws(
        " ", F.bit_xor(session_hash["high"]), F.bit_xor(session_hash["low"])
    )
    artist_groups = materialize(
        wide_rows.groupBy("artist_id").agg(group_key.alias("circle"))
    )
    group_overlaps = materialize(
        _count_group_overlaps(join_lookup(wide_rows, artist_groups, ["artist_id"]))
    )

    narrow_rows = join_lookup(session_artists, wide_sessions, SESSION_KEY, "left_anti")
    with_groups = join_lookup(narrow_rows, artist_groups, ["artist_id"], "left")
    with_groups = with_groups.withColumn("member", F.struct("artist_id", "circle"))
    pairs = count_overlaps(with_groups, SESSION_KEY, "member").selectExpr(
        "low.artist_id AS low",
        "high.artist_id AS high",
        "low.circle",
        "high.circle AS partner_circle",
        "shared AS elsewhere",
    )
    pairs = join_lookup(
        materialize(pairs), group_overlaps, ["circle", "partner_circle"], "left"
    )
    return (
        _filter_frequent_pairs(
            pairs.selectExpr("low", "high", "elsewhere + coalesce(shared, 0) AS shared")
        )
        .unionByName(
            _get_top_partners_by_group(
                artist_groups, group_overlaps, session_counts, top_n
            )
        )
        .groupBy("artist_id", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def _count_group_overlaps(wide: DataFrame) -> DataFrame:
    """Count the wide sessions ``shared`` by each pair of groups, including self-pairs."""
    session_groups = materialize(wide.select(*SESSION_KEY, "circle").distinct())
    self_overlaps = session_groups.groupBy("circle").agg(F.count("*").alias("shared"))
    pairs = count_overlaps(session_groups, SESSION_KEY, "circle")
    cross_overlaps = symmetrize_pairs(pairs, "circle", "partner_circle")
    return cross_overlaps.unionByName(
        self_overlaps.withColumn("partner_circle", F.col("circle"))
    )


def _get_top_partners_by_group(
    artist_groups: DataFrame,
    group_overlaps: DataFrame,
    session_counts: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return each artist's top partners, counting only co-occurrences in wide sessions."""
    partners = artist_groups.join(session_counts, "artist_id").selectExpr(
        "circle AS partner_circle",
        "artist_id AS partner",
        "sessions AS partner_sessions",
    )
    # Keep one extra row, because an artist may be among their own group's top partners.
    top_members = top_n_per_group(
        partners,
        ["partner_circle"],
        ["partner_sessions", "partner"],
        top_n + 1,
        "place",
    )
    frequent_overlaps = group_overlaps.filter(F.col("shared") >= MIN_SHARED_SESSIONS)
    candidates = join_many_to_many(frequent_overlaps, top_members, ["partner_circle"])
    top_candidates = top_n_per_group(
        candidates, ["circle"], _similarity_sort_order(), top_n + 1, "place"
    )
    pairs = join_lookup(artist_groups, top_candidates, ["circle"]).filter(
        "artist_id <> partner"
    )
    return pairs.select("artist_id", "partner", "shared")
