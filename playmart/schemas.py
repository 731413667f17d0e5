"""Warehouse table definitions: two staging tables, one fact table and four dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a flat schema from the given columns, appended to those of ``base`` if provided."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and file layout.

    Attributes:
        key: The primary key. It is declared and can be audited, but it is not enforced.
        required: Non-nullable columns. Rows with a null in any of them are quarantined.
        takes_records: Rows are parsed from raw records and carry a rejection ``reason`` if invalid.
        identity: An identity column, whose values are generated by the table.
        sort_key: The column used to sort rows within each file.
        sort_across_files: Also range-partition each write so its files have disjoint key ranges.
        day_of: The date or timestamp column whose day is used for data skipping.
        folder_per_day: Partition by day, so that each day can be overwritten independently.
        by_delivery: Write and read rows with their delivery's ``log_date`` and use it as their
            day. The column is not in the stored schema, so other writers can share the table.
    """

    name: str
    schema: StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    takes_records: bool = False
    identity: str | None = None
    sort_key: str | None = None
    sort_across_files: bool = False
    day_of: str | None = None
    folder_per_day: bool = False
    by_delivery: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        """The columns that a writer supplies: all except the identity column."""
        return [name for name in self.columns if name != self.identity]


STAGING_EVENTS = TableSpec(
    "staging_events",
    build_schema(
        artist=STRING,
        auth=STRING,
        first_name=STRING,
        gender=STRING,
        item_session=BIGINT,
        last_name=STRING,
        length=BIGINT,
        level=STRING,
        location=STRING,
        method=STRING,
        page=STRING,
        registration=BIGINT,
        session_id=BIGINT,
        song=STRING,
        status=BIGINT,
        ts=TIMESTAMP,
        user_agent=STRING,
        user_id=BIGINT,
    ),
    takes_records=True,
    sort_key="ts",
    day_of="ts",
    folder_per_day=True,
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    build_schema(
        num_songs=INT,
        artist_id=STRING,
        artist_latitude=DOUBLE,
        artist_longitude=DOUBLE,
        artist_location=STRING,
        artist_name=STRING,
        song_id=STRING,
        title=STRING,
        duration=DOUBLE,
        year=INT,
    ),
    takes_records=True,
)

SONGPLAYS = TableSpec(
    "songplays",
    build_schema(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        user_id=BIGINT,
        level=STRING,
        song_id=STRING,
        artist_id=STRING,
        session_id=BIGINT,
        location=STRING,
        user_agent=STRING,
    ),
    key="songplay_id",
    required=("user_id", "song_id", "artist_id", "session_id"),
    identity="songplay_id",
    sort_key="start_time",
    day_of="start_time",
    folder_per_day=True,
)

USERS = TableSpec(
    "users",
    build_schema(
        user_id=BIGINT, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
    key="user_id",
    required=("user_id",),
)

SONGS = TableSpec(
    "songs",
    build_schema(
        song_id=STRING, title=STRING, artist_id=STRING, year=INT, duration=DOUBLE
    ),
    key="song_id",
    required=("song_id", "artist_id"),
    sort_key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    build_schema(
        artist_id=STRING,
        name=STRING,
        location=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    key="artist_id",
    required=("artist_id",),
    sort_key="artist_id",
)

TIME = TableSpec(
    "time",
    build_schema(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=STRING,
    ),
    key="start_time",
    required=("start_time",),
    sort_key="start_time",
    day_of="start_time",
    folder_per_day=True,
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSION_TABLES = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (SONGPLAYS, *DIMENSION_TABLES)
ALL_TABLES = (*STAGING_TABLES, *STAR_TABLES)
# A standard load inserts only new keys into these. The fact and time tables append every row.
INSERT_ONLY_DIMENSIONS = (USERS, SONGS, ARTISTS)

# Staged events plus their delivery date.
DELIVERED_EVENTS_SCHEMA = build_schema(STAGING_EVENTS.schema, log_date=DATE)

# Session IDs are not unique across users, so sessions need a composite key.
SESSION_KEY = ("user_id", "session_id")
