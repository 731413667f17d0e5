"""Sketch estimates stay within their documented error bounds of the exact results."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playmart.sketches import lookalikes, queries
from playmart.sketches.audiences import build_daily_sketches, estimate_weekly_audiences
from playmart.sketches.distributions import find_heavy_hitter_songs
from playmart.sketches.lookalikes import (
    choose_lsh_bands,
    generate_candidate_pairs,
    find_lookalike_accounts,
)
from tests.builders import make_songplays_df, fact_rows
from tests.comparison import assert_same_rows, connect


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_listener_estimates_are_within_tolerance(spark, folder):
    exact = """
        SELECT artist_id, date_trunc('week', start_time)::DATE AS week, count(*),
               count(DISTINCT user_id)
        FROM stored_songplays WHERE start_time IS NOT NULL GROUP BY artist_id, ROLLUP (week)
    """
    exact = {row[:2]: row[2:] for row in connect(folder).sql(exact).fetchall()}
    rows = queries.approx_artist_listeners(spark, folder).collect()
    assert len(rows) == len(exact)
    for artist_id, week, plays, listeners in rows:
        exact_plays, exact_listeners = exact[artist_id, week]
        assert plays == exact_plays and listeners == pytest.approx(
            exact_listeners, rel=0.03
        )


def test_merged_daily_sketches_deduplicate_large_audience(spark):
    plays_df = spark.range(600_000).selectExpr(
        "'AR1' AS artist_id",
        "id % 200000 AS user_id",
        "timestampadd(SECOND, id, timestamp_ntz'2024-01-01') AS start_time",
    )
    sketches_df = build_daily_sketches(plays_df)
    assert sketches_df.agg(F.max(F.length("audience"))).first()[0] < 17_000
    estimates = [
        row.listeners for row in estimate_weekly_audiences(sketches_df).collect()
    ]
    assert estimates == pytest.approx([200_000, 200_000], rel=0.03)


def test_session_quantiles_are_observed_lengths_within_rank_error(spark, folder):
    exact = """
        SELECT day, list(length)
        FROM (SELECT min(ts)::DATE AS day, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS length
              FROM staging_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL
              GROUP BY user_id, session_id)
        WHERE day IS NOT NULL GROUP BY day
    """
    exact = dict(connect(folder).sql(exact).fetchall())
    rows = queries.approx_session_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        day: len(lengths) for day, lengths in exact.items()
    }
    for day, count, *estimates in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in exact[day]
            assert (
                sum(length <= value for length in exact[day])
                >= (quantile - 0.001) * count
            )
            assert (
                sum(length < value for length in exact[day])
                <= (quantile + 0.001) * count
            )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    song_expr = """CASE WHEN id % 3 = 0 THEN 'hit' || repeat(' ', int(id % 2))
                   WHEN id % 450 = 1 THEN '"just" enough'
                   WHEN id % 900 = 2 THEN 'too few'
                   ELSE string(id) END AS song"""
    events_df = spark.range(450_000).selectExpr(
        "'NextSong' AS page", "'' AS artist", song_expr
    )
    rows = find_heavy_hitter_songs(events_df).collect()
    assert {(row.artist, row.total_plays) for row in rows} == {("", 450_000)}
    expected = {"hit": 150_000, '"just" enough': 1000}
    assert {row.song: row.plays for row in rows} == pytest.approx(
        expected, abs=450_000 * 0.00025
    )


@pytest.mark.parametrize("crowd_size", [lookalikes.BLOCK_SIZE, 1])
def test_lookalikes_have_high_recall_and_no_false_positives(
    spark, data_dir, monkeypatch, crowd_size
):
    monkeypatch.setattr(lookalikes, "BLOCK_SIZE", crowd_size)
    folder = str(data_dir / "sf0.1")
    user_songs = "SELECT user_id, list(DISTINCT song_id) FROM stored_songplays GROUP BY 1 ORDER BY 1"
    user_songs = connect(folder).sql(user_songs).fetchall()
    song_sets = [(user, set(songs)) for user, songs in user_songs if len(songs) >= 10]
    exact = {
        (user_a, user_b, overlap, similarity)
        for (user_a, songs_a), (user_b, songs_b) in combinations(song_sets, 2)
        if (overlap := len(songs_a & songs_b))
        and (similarity := overlap / (len(songs_a) + len(songs_b) - overlap)) >= 0.6
    }
    actual = [
        tuple(row) for row in queries.approx_lookalike_accounts(spark, folder).collect()
    ]
    assert len(actual) == len(set(actual)) >= math.floor(0.97 * len(exact)) > 0
    assert set(actual) <= exact


def test_similarity_threshold_and_min_song_count_are_inclusive(spark):
    song_sets = [
        "abcdefghijkl",
        "abcdefghixyz" * 2,
        "0123456789",
        "0123456789",
        "012345678",
    ]
    pairs_df = find_lookalike_accounts(
        make_songplays_df(spark, fact_rows(enumerate(song_sets, start=1)))
    )
    assert_same_rows(pairs_df, [(1, 2, 9, 0.6), (3, 4, 10, 1.0)])


def test_users_sharing_only_popular_songs_are_not_paired(spark):
    popular_songs = [f"hit {n}" for n in range(14)]
    song_sets = [
        (user, popular_songs + [f"rare {user // 2} {n}" for n in range(5)])
        for user in range(2000)
    ]
    fact_df = make_songplays_df(spark, fact_rows(song_sets))
    expected_pairs = [(user, user + 1, 19, 1.0) for user in range(0, 2000, 2)]
    assert_same_rows(find_lookalike_accounts(fact_df), expected_pairs)
    candidates_df = generate_candidate_pairs(
        fact_df.select("user_id", "song_id"), 0.6, 10, 0.005
    )
    assert candidates_df.count() < math.comb(2000, 2) / 100


@pytest.mark.parametrize("users", [0, 10**3, 10**6, 10**9])
def test_lsh_banding_maintains_recall_at_any_scale(users):
    num_bands, band_size = choose_lsh_bands(users, 0.6, 0.005)
    assert (1 - 0.6**band_size) ** num_bands <= 0.005 and users * 0.1**band_size < 4
