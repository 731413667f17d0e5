"""Incremental load cycles, with staging truncated or expired between deliveries.

A play may match a song from any delivery, earlier or later. Before staging is truncated, its plays
and catalog records are therefore archived in two persistent tables, which every merge consults.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playmart.concurrency import run_concurrently
from playmart.functions.events import is_play
from playmart.matching.exact import (
    PLAY_COLUMNS,
    JOIN_KEY,
    with_catalog_join_key,
    get_keyed_plays,
    build_song_index,
)
from playmart.operators.merging import (
    IN_PLACE_SETTINGS,
    collect_distinct_days,
    distinct_new_rows,
    narrowed_to,
    new_rows_preserving_partitions,
    union_by_name,
)
from playmart.plans import merges
from playmart.plans.loading import Load
from playmart.schemas import (
    DELIVERED_EVENTS_SCHEMA,
    INSERT_ONLY_DIMENSIONS,
    SONGPLAYS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    TableSpec,
)
from playmart.session import default_settings
from playmart.sources.raw_files import parse_delivery_date
from playmart.storage.scratch import IterationCheckpointer, materialize
from playmart.storage.table import Table
from playmart.storage.warehouse import Warehouse

CLEARED_PLAYS = replace(
    STAGING_EVENTS, name="cleared_plays", schema=DELIVERED_EVENTS_SCHEMA
)
CLEARED_CATALOG = TableSpec("cleared_catalog", STAGING_SONGS.schema)
_MATCHED_COLUMNS = ("artist_name", "title", "song_id", "artist_id")


def merge_delivery(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Stage and merge rows or parsed records, truncate staging, and return the new fact rows."""
    warehouse[STAGING_EVENTS].append(events)
    warehouse[STAGING_SONGS].append(catalog)
    inserted = merge_staging(warehouse, upsert=False)
    clear_staging(warehouse)
    return inserted


def merge_staging(warehouse: Warehouse, *, upsert: bool = True) -> DataFrame:
    """Merge staging into the star schema and return the new fact rows.

    Archived records are taken into account, as if staging had never been truncated.

    Args:
        upsert: Keep one current row per user, song and artist. Otherwise dimensions are
            insert-only and existing rows are never updated.
    """
    events, staged_catalog = map(warehouse.read, STAGING_TABLES)

    def load_dimensions() -> None:
        if upsert:
            merges.merge_dimensions(
                warehouse, _read_plays_with_history(warehouse), staged_catalog
            )
        else:
            Load(warehouse).star(INSERT_ONLY_DIMENSIONS)

    inserted, _ = run_concurrently(
        warehouse.spark,
        lambda: merges.merge_plays(warehouse, events, read_full_catalog(warehouse)),
        load_dimensions,
    )
    if warehouse[CLEARED_PLAYS].exists():
        archived_catalog = warehouse[CLEARED_CATALOG].create().read()
        new_songs = materialize(
            distinct_new_rows(
                staged_catalog.select(*_MATCHED_COLUMNS), archived_catalog
            )
        )
        if not new_songs.isEmpty():
            archived_plays = warehouse.read(CLEARED_PLAYS).select(
                "page", *JOIN_KEY, *PLAY_COLUMNS
            )
            candidates = narrowed_to(
                get_keyed_plays(archived_plays),
                with_catalog_join_key(new_songs),
                JOIN_KEY,
            )
            matched_plays = materialize(
                merges.filter_matched_plays(candidates, new_songs)
            )
            recovered = merges.merge_songplays(
                warehouse[SONGPLAYS], matched_plays, new_songs
            )
            inserted = inserted.unionByName(recovered)
    return inserted


def clear_staging(warehouse: Warehouse) -> None:
    """Archive and truncate staging after a merge.

    After a failure, rerun the merge and then this function; no record is archived twice.
    """
    plays_archive = warehouse[CLEARED_PLAYS].create()
    catalog_archive = warehouse[CLEARED_CATALOG].create()
    staged = _read_staged_plays(warehouse, None)
    with default_settings(warehouse.spark, IN_PLACE_SETTINGS):
        existing = plays_archive.read(collect_distinct_days(staged, "ts"))
        plays_archive.append(
            new_rows_preserving_partitions(staged, existing, "ts"), gathered=True
        )
    catalog_archive.append(
        distinct_new_rows(warehouse.read(STAGING_SONGS), catalog_archive.read())
    )
    for spec in STAGING_TABLES:
        warehouse[spec].replace(warehouse.read(spec).limit(0))


def read_full_catalog(warehouse: Warehouse) -> DataFrame:
    """Read the staged and archived catalog records of all deliveries."""
    return union_by_name(table.read() for table in _get_catalog_tables(warehouse))


class CatalogIndex:
    """Cached ``build_song_index`` result for the full catalog, rebuilt only when it changes."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._stored = IterationCheckpointer()
        self._version: list[list[str]] | None = None
        self._index: DataFrame | None = None

    def current(self) -> DataFrame:
        version = [
            table.data_folders() for table in _get_catalog_tables(self._warehouse)
        ]
        if version != self._version:
            self._index = self._stored.advance(
                build_song_index(read_full_catalog(self._warehouse))
            )
            self._version = version
        return self._index


def _get_catalog_tables(warehouse: Warehouse) -> list[Table]:
    archive = warehouse[CLEARED_CATALOG]
    return [warehouse[STAGING_SONGS], *([archive] if archive.exists() else [])]


def all_plays(
    warehouse: Warehouse, days: Collection[date | None] | None = None
) -> DataFrame:
    """Read staged and archived plays with their ``log_date``, pruned to ``days`` if given."""
    archived = (
        [warehouse[CLEARED_PLAYS].read(days)]
        if warehouse[CLEARED_PLAYS].exists()
        else []
    )
    return union_by_name([_read_staged_plays(warehouse, days), *archived])


def expire_old_days(table: Table, today: date, keep_days: int) -> None:
    """Drop partitions dated ``keep_days`` or more before ``today``. Undated rows are retained."""
    table.drop_days(
        [day for day in table.days() if today - day >= timedelta(keep_days)]
    )


def _read_staged_plays(
    warehouse: Warehouse, days: Collection[date | None] | None
) -> DataFrame:
    plays = warehouse[STAGING_EVENTS].read(days, with_source=True).filter(is_play())
    return plays.withColumn("log_date", parse_delivery_date()).drop("file_path")


def _read_plays_with_history(warehouse: Warehouse) -> DataFrame:
    """Read staged plays plus the same users' archived plays that may be more recent.

    This prevents a late-arriving play from being treated as a user's latest.
    """
    staged = _read_staged_plays(warehouse, None)
    archive = warehouse[CLEARED_PLAYS]
    if not archive.exists():
        return staged
    earliest_day = min(
        (day or date.min for day in collect_distinct_days(staged, "ts")),
        default=date.max,
    )
    history = archive.read(
        [None, *(day for day in archive.days() if day >= earliest_day)]
    )
    return staged.unionByName(narrowed_to(history, staged, ["user_id"]))
