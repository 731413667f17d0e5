"""Tests for incremental loads: staging cleanup, retention, the catalog ledger and migration."""

import json
from pathlib import Path

import pytest

from playmart import Snapshot, Warehouse
from playmart.plans import cycles, daily_plays, merges
from playmart.plans.catalog_ledger import load_new_files
from playmart.plans.migration import migrate_star
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS
from playmart.sources.raw_files import read_numbered_lines
from playmart.storage.table import Table
from tests.builders import (
    at,
    make_catalog_df,
    event,
    make_events_df,
    fact_rows,
    on,
    song,
    write_export,
    write_files,
)
from tests.comparison import assert_same_rows


def stop(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize("clear", [False, True])
def test_clearing_staging_does_not_affect_star_schema_or_summary(
    spark, warehouse, clear
):
    batches = {
        "2024-01-01": (
            [
                event("2024-01-01 10:00"),
                event("2024-01-01 11:00", song="Dawn", level="paid"),
            ],
            [song()],
        ),
        "2024-01-02": ([event("2024-01-01 09:00")], [song("SO2", "Dawn"), song("SO3")]),
    }
    warehouse.create_tables()
    for day, (plays, songs) in batches.items():
        file_path_expr = f"'{day.replace('-', '/')}/log.json' AS file_path"
        warehouse[STAGING_EVENTS].append(
            make_events_df(spark, plays).selectExpr("*", file_path_expr)
        )
        warehouse[STAGING_SONGS].append(make_catalog_df(spark, songs))
        cycles.merge_staging(warehouse)
        if clear:
            cycles.clear_staging(warehouse)
    summary_df = daily_plays.apply_warehouse_delivery(warehouse, on("2024-01-02"))

    fact_df = warehouse.read(SONGPLAYS).selectExpr("hour(start_time)", "song_id")
    assert_same_rows(
        fact_df, [(9, "SO1"), (9, "SO3"), (10, "SO1"), (10, "SO3"), (11, "SO2")]
    )
    assert_same_rows(warehouse.read(USERS).select("level"), [("paid",)])
    assert_same_rows(summary_df.select("level", "plays"), [("free", 2), ("paid", 1)])
    assert warehouse.read(STAGING_EVENTS).isEmpty() == clear


def test_merge_reads_only_affected_partitions(spark, warehouse):
    warehouse.create_tables()
    catalog_df = make_catalog_df(spark, [song()])
    first_batch = [event("2024-01-01"), event("2024-01-02")]
    merges.merge_plays(warehouse, make_events_df(spark, first_batch), catalog_df)
    # Deliberately corrupt the unaffected partition's files so that reading any of them would fail.
    unaffected_files = list(
        Path(warehouse.location.uri).rglob("*=2024-01-01/*.parquet")
    )
    for file in unaffected_files:
        file.write_bytes(b"ruined")
    second_batch_df = make_events_df(
        spark, [event("2024-01-02"), event("2024-01-02 10:00")]
    )
    inserted_df = merges.merge_plays(warehouse, second_batch_df, catalog_df)
    assert (
        len(unaffected_files) == 2
        and warehouse[TIME].read([on("2024-01-02")]).count() == 2
    )
    assert_same_rows(inserted_df.select("start_time"), [(at("2024-01-02 10:00"),)])


def test_expiry_deletes_current_run_files_and_lists_earlier_run_files_as_unused(
    spark, warehouse
):
    events_df = make_events_df(
        spark, map(event, ["2024-01-01 23:59", "2024-01-02", None])
    )
    Warehouse(spark, warehouse.location.uri)[STAGING_EVENTS].create().append(events_df)
    table = warehouse[STAGING_EVENTS]
    table.append(events_df)
    retained_files = set(table.read([on("2024-01-02"), None]).inputFiles())
    cycles.expire_old_days(table, on("2024-01-08"), keep_days=7)
    assert (
        set(table.read().inputFiles()) == retained_files and table.read().count() == 4
    )
    orphaned_dirs = Path(warehouse.location.uri).rglob("*=2024-01-01")
    assert (
        list(map(str, orphaned_dirs)) == table.unused_folders()
        and len(table.unused_folders()) == 1
    )


def test_ledger_loads_each_file_exactly_once_after_interruption(
    warehouse, tmp_path, monkeypatch
):
    song_json = json.dumps(song())
    prefix = write_files(
        tmp_path / "catalog",
        {"_x.json": song_json, "_/x.json": song_json, ".a/b/c/d": ""},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", stop)
        load_new_files(warehouse, prefix)
    write_files(tmp_path / "catalog", {"cut off on purpose.json": song_json[:-1]})
    assert_same_rows(
        load_new_files(warehouse, prefix).select("run_no", "status", "song_id"),
        [
            (1, "loaded", "SO1"),
            (1, "loaded", "SO1"),
            (1, "skipped", None),
            (2, "rejected", None),
        ],
    )
    assert warehouse.read(STAGING_SONGS).count() == 2


def test_reads_each_log_file_once_regardless_of_name(spark, tmp_path):
    names = [
        "a",
        "_b",
        ".c",
        "_/d",
        "e/.f/g/h",
        "_day=1/i",
        "_metadata",
        "_metadata_j/k",
    ]
    prefix = write_files(
        tmp_path, {name: f"{name}\r\n\nlast" for name in names} | {"_none": ""}
    )
    assert_same_rows(
        read_numbered_lines(spark, prefix).drop("file_path"),
        [
            line
            for name in names
            for line in enumerate([f"{name}\r", "", "last"], start=1)
        ],
    )


def test_migration_loads_deduplicates_or_quarantines_every_fact_row(
    spark, warehouse, tmp_path
):
    plays = fact_rows([(1, "aab"), (2, "a")])
    plays += [
        {**plays[0], "songplay_id": 8},
        {**plays[0], "songplay_id": 9, "start_time": None},
    ]
    dimension_rows = [{"user_id": 1, "song_id": "a", "artist_id": "a"}]
    dimensions = dict.fromkeys(
        ["stored_users", "stored_songs", "stored_artists"], dimension_rows
    )
    read_table = Snapshot(
        spark, write_export(tmp_path, stored_songplays=plays, **dimensions)
    ).read
    migrate_star(read_table, warehouse)
    assert_same_rows(warehouse.read(SONGPLAYS).select("songplay_id"), [(0,), (1,)])
    assert_same_rows(
        warehouse[SONGPLAYS].quarantined().select("songplay_id", "column_name"),
        [(2, "song_id"), (3, "user_id"), (9, "start_time")],
    )
    with pytest.raises(FileExistsError):
        migrate_star(read_table, warehouse)
