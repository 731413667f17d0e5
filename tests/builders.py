"""Builders for small test tables. All names, IDs and locations are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.schemas import (
    BIGINT,
    DELIVERED_EVENTS_SCHEMA,
    SONGPLAYS,
    STAGING_SONGS,
    STAR_TABLES,
    STRING,
    build_schema,
)

# JSON keys of a raw log record, in the same order as the staging columns they map to.
LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS]

EXPORT_SCHEMAS = {
    "staging_events": DELIVERED_EVENTS_SCHEMA,
    "staging_songs": STAGING_SONGS.schema,
    **{f"stored_{spec.name}": spec.schema for spec in STAR_TABLES},
    "event_lines": build_schema(file_path=STRING, line_no=BIGINT, line=STRING),
    "event_paths": build_schema(path_no=BIGINT, json_path=STRING),
    "song_files": build_schema(file_path=STRING, body=STRING),
}

Rows = Iterable[Mapping | tuple]


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def on(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_export(folder: Path, **tables: Rows) -> str:
    """Write a Parquet export of the given rows. Other tables are empty, except ``event_paths``."""
    tables.setdefault("event_paths", list(enumerate(LOG_PATHS, start=1)))
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def event(time: str | None, **values) -> dict:
    """Build a play of "Echo" by user 1, delivered the same day. ``values`` override defaults."""
    ts = time and at(time)
    play = {"page": "NextSong", "artist": "Birch", "song": "Echo", "level": "free"}
    return {
        **play,
        "user_id": 1,
        "session_id": 1,
        "ts": ts,
        "log_date": ts and ts.date(),
        **values,
    }


def song(song_id: str = "SO1", title: str = "Echo", **values) -> dict:
    artist = {"artist_id": "AR1", "artist_name": "Birch"}
    return {"song_id": song_id, "title": title, **artist, **values}


def make_events_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, DELIVERED_EVENTS_SCHEMA, rows)


def make_catalog_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, STAGING_SONGS.schema, rows)


def fact_rows(
    sessions: Iterable[tuple[int, Iterable[str]]], start: str = "2024-01-01"
) -> list[dict]:
    """Build songplay rows with one session per ``(user_id, items)`` pair.

    Each item is used as both the song ID and the artist ID.
    """
    plays = [
        {
            "start_time": at(start) + timedelta(hours=session_id, minutes=position),
            "user_id": user_id,
            "session_id": session_id,
            "song_id": item,
            "artist_id": item,
        }
        for session_id, (user_id, items) in enumerate(sessions)
        for position, item in enumerate(items)
    ]
    return [
        {"songplay_id": songplay_id, **play} for songplay_id, play in enumerate(plays)
    ]


def make_songplays_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, SONGPLAYS.schema, rows)
