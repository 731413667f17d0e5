"""Generate a small synthetic export that is dense with edge cases.

It covers nulls in every nullable column, duplicates, ties, skew toward one user and song, strings
that differ only in case, whitespace or Unicode normalization, and timestamps around a year
boundary and inside a daylight-saving gap.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from playmart.schemas import STAGING_EVENTS
from tests.builders import LOG_KEYS, at, write_export

_ARTISTS = [
    "Birch",
    "Birch ",
    "birch",
    " Birch",
    "Çedar",
    "Çedar",
    "ﬁr",
    "🎶",
    "",
    None,
]
_TITLES = [
    "Echo",
    "Echo  ",
    "Echo\t",
    "ECHO",
    "Eho",
    "Dawn",
    "Ða🎶wn",
    "a",
    "x" * 300,
    "",
    None,
]
_PAGES = ["Plans", "Checkout", "Subscribe", "Advert", "Like", "Dislike", "Home"]
_PAGES += ["nextsong", "", None]
_LEVELS = ["free", "free", "paid", "paid", "Paid", None]
_LOCATIONS = ["Oslo", "Oslo ", "Lima", "", None]
_USER_AGENTS = [
    "P/1 (S; a; phone ) K/2",
    "P/1/2 (S) (T; tv)",
    "P",
    "/3",
    "P/ (S;)",
    " P (S; x",
]
_USER_AGENTS += ["", None]
_USER_IDS = [*range(-1, 25), 2**31 - 1, 2**31, -(2**31) - 1, 2**62]
_SONG_IDS = [*(f"SO{n}" for n in range(130)), "so1", "SO1 ", "SO￿", "SO🎶"]
_ARTIST_IDS = [*(f"AR{n}" for n in range(24)), "", "AR￿", "AR🎶"]
_DURATIONS = [
    199.5,
    200.0,
    200.25,
    200.5,
    30.0,
    0.0,
    -5.0,
    float("inf"),
    float("nan"),
    None,
]
_START_TIMES = [
    "2024-03-10 01:00",
    "2024-03-10 01:00",
    "2024-02-26 23:30",
    "2023-12-29 23:00",
]


def write_edge_case_export(folder: Path, seed: int = 0) -> str:
    rng = _RandomDataGenerator(seed)
    events = rng.with_copies([rng.event() for _ in range(4000)])
    songplays = rng.with_copies([rng.songplay() for _ in range(3000)])
    songplay_ids = rng.sample(range(10 * len(songplays)), len(songplays))
    start_times = [row[0] for row in songplays if row[0] and rng.random() < 0.6]
    return write_export(
        folder,
        staging_events=[{**row, "log_date": rng.log_date(row["ts"])} for row in events],
        staging_songs=rng.with_copies([rng.catalog_record() for _ in range(120)]),
        stored_songplays=[
            (songplay_id, *row) for songplay_id, row in zip(songplay_ids, songplays)
        ],
        stored_users=rng.distinct(
            50, _USER_IDS[:18], ["Ada", None], ["Lund"], ["F", None], _LEVELS
        ),
        stored_songs=rng.distinct(
            150, _SONG_IDS, _TITLES, _ARTIST_IDS, [0, 1999, None], _DURATIONS
        ),
        stored_artists=rng.distinct(
            25,
            [*_ARTIST_IDS[:15], *"ABC"],
            ["n", "m ", "m", "", None],
            _LOCATIONS,
            [0.5],
            [None],
        ),
        stored_time=[
            (t, t.hour, t.day, t.isocalendar().week, t.month, t.year, t.strftime("%w"))
            for t in start_times
        ],
        event_lines=[
            (
                rng.choice(["a/b/1.json", "a/b/2 +%.json", "_a//..", "top"]),
                n,
                rng.log_line(),
            )
            for n in range(1, 300)
        ]
        + [
            ("clean/1.json", 1, "{}"),
            ("clean/1.json", 2, " "),
            ("blank/1.json", 1, ""),
        ],
        song_files=[(f"c/{n % 7}/{n}.json", rng.catalog_file()) for n in range(120)],
    )


class _RandomDataGenerator(random.Random):
    def mostly(self, default, alternatives: list, share: float = 0.5):
        return default if self.random() < share else self.choice(alternatives)

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows[: len(rows) // 10], k=len(rows) // 5)

    def distinct(self, count: int, *choices: list) -> list[tuple]:
        return list(
            dict.fromkeys(tuple(map(self.choice, choices)) for _ in range(count))
        )

    def time(self) -> datetime | None:
        if self.random() < 0.03:
            return None
        return at(self.choice(_START_TIMES)) + timedelta(
            days=self.mostly(0, [1, 2, 3, 7, 9]),
            minutes=self.choice([0, 1, 15, 30, 60, 90, 150]),
            seconds=self.choice([0, 0, 10, 30, 200]),
            microseconds=self.mostly(0, [1, 120_000], share=0.8),
        )

    def log_date(self, ts: datetime | None):
        delay_days = self.mostly(0, [-1, 1, 3, 4, None], share=0.7)
        return (
            None
            if delay_days is None
            else (ts or at(_START_TIMES[0])).date() + timedelta(days=delay_days)
        )

    def event(self) -> dict:
        return {
            "artist": self.mostly("Birch", _ARTISTS, share=0.75),
            "auth": self.mostly("Logged In", [None], share=0.9),
            "first_name": self.choice(["Ada", "Bo", None]),
            "gender": self.choice(["F", "Ö", None]),
            "item_session": self.choice([*range(12), 65_535, 65_536, 2**40, -3, None]),
            "last_name": self.choice(["Lund", None]),
            "length": self.choice(
                [200, 200, 199, 30, 1800, 3600, 86_400, 86_401, 0, None]
            ),
            "level": self.choice(_LEVELS),
            "location": self.mostly("Oslo", _LOCATIONS, share=0.8),
            "method": "PUT",
            "page": self.mostly("NextSong", _PAGES, share=0.7),
            "registration": self.choice([0, -1, 1_710_037_800_123, 2**62, None]),
            "session_id": self.mostly(1, [*range(2, 12), 2**33, None], share=0.3),
            "song": self.mostly("Echo", _TITLES, share=0.75),
            "status": self.choice([200, 399, 400, None]),
            "ts": self.time(),
            "user_agent": self.choice(_USER_AGENTS),
            "user_id": self.mostly(7, [*_USER_IDS, None]),
        }

    def songplay(self) -> tuple:
        return (
            self.time(),
            self.mostly(7, _USER_IDS),
            self.choice(_LEVELS),
            self.mostly("SO1", _SONG_IDS),
            self.mostly("AR1", _ARTIST_IDS),
            self.mostly(1, [*range(2, 12), 2**33], share=0.3),
            self.choice(_LOCATIONS),
            self.choice(_USER_AGENTS),
        )

    def catalog_record(self) -> dict:
        return {
            "num_songs": 1,
            "artist_id": self.choice([*_ARTIST_IDS, None]),
            "artist_latitude": self.choice([0.0, 1.5, None]),
            "artist_longitude": self.choice([2.5, None]),
            "artist_location": self.choice(_LOCATIONS),
            "artist_name": self.mostly("Birch", _ARTISTS[:-4] + ["", None], share=0.2),
            "song_id": self.choice([*_SONG_IDS[::3], None]),
            "title": self.choice(_TITLES[:2] + _TITLES[5:]),
            "duration": self.choice(_DURATIONS),
            "year": self.choice([0, -1, 1999, 2011, None]),
        }

    def log_line(self) -> str:
        values = self.event()
        record = {
            key: values[name] for key, name in zip(LOG_KEYS, STAGING_EVENTS.columns)
        }
        record["ts"] = values["ts"] and (values["ts"] - at("1970-01-01")) // timedelta(
            0, 0, 1000
        )
        record["length"] = self.mostly(
            246.5, ["-0.5", "", 1e3, "n/a", "07", True], share=0.7
        )
        record["client"] = self.choice(
            [{"app": {"version": "1.0"}, "offline": False}, [1], "{}"]
        )
        record["experiments"] = self.choice(
            [[], ["a", "b", 3], [None, 1, {"k": [1]}], {"0": 1}]
        )
        return self.damaged(json.dumps(record, ensure_ascii=self.random() < 0.5))

    def catalog_file(self) -> str:
        record = {
            **self.catalog_record(),
            "Title": "other",
            "title": self.choice(_TITLES),
        }
        record["duration"] = self.choice([200.5, "30", "", None])
        record["year"] = self.mostly(1999.5, ["2001", 2**31, "unknown"], share=0.8)
        return self.damaged(json.dumps(record, indent=self.choice([None, 2])))

    def damaged(self, text: str) -> str:
        # Deliberately corrupted records.
        malformed = [
            "",
            "  ",
            text[:-9],
            text * 2,
            f"{text},{text}",
            f"[{text}]",
            f"{text}]",
            "null",
        ]
        return self.mostly(text, malformed, share=0.85)
