"""Test graph jobs against reference implementations and synthetic graphs with known structure."""

import random
from collections import defaultdict

import numpy as np
import pytest

from playmart.definitions import read_sql_definition
from playmart.graphs.communities import detect_artist_communities
from playmart.graphs.components import connected_components
from playmart.graphs.queries import artist_flow_rank
from playmart.graphs.similarity import most_similar_artists
from playmart.schemas import SONGPLAYS
from playmart.sources.snapshot import read_table
from tests.builders import make_songplays_df, fact_rows, make_df, write_export
from tests.comparison import assert_matches_sql, assert_same_rows, connect


def test_similarity_counts_are_exact_for_large_sessions(spark, tmp_path):
    rng = random.Random(0)
    artists = [f"A{n}" for n in range(90)]
    sessions = [artists, artists[:70], artists[::2], rng.sample(artists, 30)]
    sessions += [rng.sample(artists[:50], rng.randint(1, 6)) for _ in range(80)]
    export_dir = write_export(tmp_path, stored_songplays=fact_rows(enumerate(sessions)))
    similar_df = most_similar_artists(read_table(spark, export_dir, SONGPLAYS), wide=5)
    assert_matches_sql(similar_df, read_sql_definition("similar_artists"), export_dir)


def test_similarity_avoids_pair_explosion_for_large_sessions(spark):
    """Enumerating the artist pairs in these 100 sessions would produce 20 billion rows."""
    plays = spark.range(2_000_000).selectExpr(
        "1L AS user_id", "id DIV 20000 AS session_id", "string(id % 20000) AS artist_id"
    )
    assert most_similar_artists(plays).groupBy("shared").count().collect() == [
        (100, 200_000)
    ]


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = range(101, 200)
    edges = [tuple(sorted(pair)) for pair in zip(chain, chain[1:])] + [
        (n, 200) for n in star
    ]
    assert_same_rows(
        connected_components(make_df(spark, "low int, high int", edges)),
        [(0, n) for n in range(1, 100)] + [(101, n) for n in range(102, 201)],
    )


def compute_expected_artist_flow(export_dir):
    transitions = """
        SELECT min(artist_id),
               lead(min(artist_id)) OVER (PARTITION BY user_id, session_id ORDER BY start_time)
        FROM stored_songplays WHERE start_time IS NOT NULL
        GROUP BY user_id, session_id, start_time
    """
    transitions = connect(export_dir).sql(transitions).fetchall()
    index = {
        artist: n for n, artist in enumerate({source for source, _ in transitions})
    }
    adjacency = np.zeros((len(index), len(index)))
    for source, target in transitions:
        if target not in (None, source):
            adjacency[index[source], index[target]] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0,
        0.85 * adjacency / np.maximum(out_degree, 1) + 0.15 / len(index),
        1 / len(index),
    )
    scores = np.linalg.matrix_power(transition_matrix, 256)[0]
    return {
        artist: (adjacency[:, n].sum(), out_degree[n, 0], scores[n])
        for artist, n in index.items()
    }


@pytest.fixture
def dead_ends(tmp_path):
    """Write an export with a dangling node, an isolated node and a three-node rank sink."""
    sessions = ["abc", "zz", "apqrprqp"]
    return write_export(tmp_path, stored_songplays=fact_rows(enumerate(sessions)))


@pytest.mark.parametrize("export", ["sample", "dead_ends"])
def test_flow_scores_match_stationary_distribution(spark, request, export):
    export_dir = request.getfixturevalue(export)
    expected = compute_expected_artist_flow(export_dir)
    rows = artist_flow_rank(spark, export_dir).collect()
    assert {row[0]: row[1:3] for row in rows} == {
        key: row[:2] for key, row in expected.items()
    }
    assert sum(abs(row.score - expected[row.artist_id][2]) for row in rows) < 1e-8


def test_detects_planted_communities(spark):
    rng = random.Random(0)
    genres = [[f"{genre}{n}" for n in range(12)] for genre in "abcd"]
    sessions = [
        rng.sample(genres[n % 4], 8) + [rng.choice(sum(genres, []))] for n in range(160)
    ]
    rows = fact_rows(enumerate([*sessions, ["loner"], ["undated"]]))
    rows[-1]["start_time"] = None
    members = detect_artist_communities(make_songplays_df(spark, rows)).collect()

    communities = defaultdict(set)
    for row in members:
        communities[row.scene_id].add(row.artist_id)
    assert sorted(map(sorted, communities.values())) == [
        *map(sorted, genres),
        ["loner"],
        ["undated"],
    ]
    for row in members:
        assert row.scene_id in communities[row.scene_id] and row.scene_size == len(
            communities[row.scene_id]
        )
        assert row.loyalty > 0.7 if row.moves else row.loyalty is None
