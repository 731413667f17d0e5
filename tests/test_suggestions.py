"""Fuzzy match suggestions equal a brute-force comparison of unmatched plays with the catalog."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest

from playmart.matching.queries import suggest_catalog_matches
from tests.builders import event, song, write_export
from tests.comparison import assert_same_rows, connect


def normalize_text(text):
    return re.sub(r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", text).lower()).strip(
        " "
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def compute_expected_suggestions(folder):
    conn = connect(folder)
    catalog = conn.sql(
        "SELECT artist_name, title, song_id FROM staging_songs"
    ).fetchall()
    catalog = [row for row in catalog if None not in row[:2]]
    plays = conn.sql("SELECT artist, song FROM staging_events WHERE page = 'NextSong'")
    unmatched = {
        (a.rstrip(" "), s.rstrip(" "))
        for a, s in plays.fetchall()
        if None not in (a, s)
    }
    unmatched -= {(name.rstrip(" "), title.rstrip(" ")) for name, title, _ in catalog}
    titles_by_artist = defaultdict(set)
    for name, title, song_id in catalog:
        titles_by_artist[normalize_text(name)].add((normalize_text(title), song_id))
    for artist, played_title in unmatched:
        candidates = titles_by_artist[normalize_text(artist)]
        distances = [
            (edit_distance(normalize_text(played_title), title), i)
            for title, i in candidates
        ]
        if matches := [
            (distance, i)
            for distance, i in distances
            if distance <= 2 and i is not None
        ]:
            distance, song_id = min(matches)
            yield artist, played_title, song_id, distance, len({i for _, i in matches})


@pytest.fixture
def typos(tmp_path):
    """Write an export of random titles, using a tiny alphabet to cover every edit combination."""
    rng = random.Random(0)

    def random_title():
        return "".join(
            rng.choices(["a", "b", "É", "é", "🎶", " "], k=rng.randrange(9))
        )

    return write_export(
        tmp_path,
        staging_events=[
            event(None, artist=" ЖУК\tBand", song=random_title()) for _ in range(300)
        ],
        staging_songs=[
            song(f"S{n % 250}", random_title(), artist_name="жук band")
            for n in range(300)
        ],
    )


@pytest.mark.parametrize("export", ["sample", "awkward", "typos"])
def test_suggestions_match_brute_force_search(spark, request, export):
    folder = request.getfixturevalue(export)
    assert_same_rows(
        suggest_catalog_matches(spark, folder), compute_expected_suggestions(folder)
    )
