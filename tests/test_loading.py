"""End-to-end load tests, from raw files to reports. All users and songs are fictional."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest

from playmart import Delivery, Load, Snapshot, Warehouse
from playmart.cli import main
from playmart.plans.load_reports import (
    build_attempts_report,
    build_growth_report,
    build_staging_report,
)
from playmart.quality.keys import with_dimension_counts
from playmart.reports.queries import plays_by_level, plays_by_user
from playmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from tests.builders import (
    LOG_PATHS,
    at,
    make_catalog_df,
    event,
    make_events_df,
    on,
    song,
    write_files,
)
from tests.comparison import assert_same_rows

LOG_FIELDS = (
    "page",
    "artist",
    "song",
    "userId",
    "firstName",
    "level",
    "sessionId",
    "ts",
)
LOG_ROWS = [
    ("NextSong", "Birch ", "Echo", "1", "Ada", "free", 10, 1541289600123),
    ("NextSong", "Birch", "Echo", "1", "Ada", "free", 10, 1541289600123),
    ("NextSong", "Aster", "Dawn", "1", "Ada", "paid", 11, 1541894399999),
    ("NextSong", "birch", "Echo", "2", "Bo", "free", 20, 1546257600000),
    ("Home", None, None, "", None, "free", 30, 1609459200000),
    ("NextSong", "Birch & Cole", "Fern", "3", "Cy", "paid", 40, 1541289600123),
    ("Home", "Birch", "Echo", "4", "Di", "free", 50, 1541404800000),
    ("NextSong", "Birch", "Echo", "", None, "free", 60, None),
]
CATALOG_ROWS = [
    song("SO1", "Dawn", artist_name="Aster", year=2001),
    song("SO1", "Dawn", artist_name="Aster", year=2001),
    song("SO2", "Dawn", artist_name="Aster", year=0),
    song("SO3", "Echo", artist_id="AR2"),
    song("SO4", "Fern", artist_id="AR2", artist_name="Birch & Cole"),
    song("SO5", "Glen", artist_id="AR3", artist_name="Çedar"),
]
EXPECTED_INSERT_COUNTS = dict(
    zip([spec.name for spec in ALL_TABLES], [8, 6, 4, 4, 5, 4, 5])
)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> Delivery:
    lines = [json.dumps(dict(zip(LOG_FIELDS, values))) for values in LOG_ROWS]
    # Both sources end with a deliberately truncated record and an empty one.
    files = {
        "log/2018/11/04/a.json": "\n".join(lines[:3]),
        "log/2018/11/05/b.json": "\n".join([*lines[3:], lines[0][:-5], "", ""]),
        **{
            f"catalog/A/{n}/song.json": json.dumps(row, indent=2)
            for n, row in enumerate(CATALOG_ROWS)
        },
        "catalog/cut.json": '{"song_id": ',
        "catalog/empty.json": "",
        "paths.json": json.dumps({"jsonpaths": LOG_PATHS}),
    }
    root = write_files(tmp_path_factory.mktemp("raw"), files)
    return Delivery(f"{root}/log", LOG_PATHS, f"{root}/catalog")


@pytest.fixture(scope="module")
def built(spark, delivery) -> SimpleNamespace:
    warehouse = Warehouse(spark)
    inserts = Load(warehouse).rebuild(delivery)
    location = warehouse.location.uri
    return SimpleNamespace(
        warehouse=warehouse,
        inserts=inserts,
        location=location,
        snapshot=Snapshot(spark, location),
    )


def sizes(warehouse, specs=STAR_TABLES):
    return [warehouse[spec].read().count() for spec in specs]


def test_fact_deduplicates_drops_unmatched_and_fans_out_multiple_matches(built):
    assert_same_rows(
        built.warehouse[SONGPLAYS]
        .read()
        .select("start_time", "user_id", "level", "song_id"),
        [
            (at("2018-11-04 00:00:00.123"), 1, "free", "SO3"),
            (at("2018-11-04 00:00:00.123"), 3, "paid", "SO4"),
            (at("2018-11-10 23:59:59.999"), 1, "paid", "SO1"),
            (at("2018-11-10 23:59:59.999"), 1, "paid", "SO2"),
        ],
    )


def test_dimensions_keep_all_versions_and_unreferenced_keys(built):
    users = built.warehouse[USERS].read()
    artists = built.warehouse[ARTISTS].read()
    assert_same_rows(
        users.select("user_id", "level"),
        [(1, "free"), (1, "paid"), (2, "free"), (3, "paid")],
    )
    assert_same_rows(
        artists.select("artist_id", "name"),
        [("AR1", "Aster"), ("AR2", "Birch"), ("AR2", "Birch & Cole"), ("AR3", "Çedar")],
    )
    assert_same_rows(
        with_dimension_counts(built.snapshot.read).drop(*SONGPLAYS.columns),
        [(2, 1, 2, 1), (1, 1, 2, 1), (2, 1, 1, 1), (2, 1, 1, 1)],
    )


def test_time_dimension_uses_iso_week_and_calendar_year(built):
    assert_same_rows(
        built.warehouse[TIME].read(),
        [
            (at("2018-11-04 00:00:00.123"), 0, 4, 44, 11, 2018, "0"),
            (at("2018-11-05 08:00"), 8, 5, 45, 11, 2018, "1"),
            (at("2018-11-10 23:59:59.999"), 23, 10, 45, 11, 2018, "6"),
            (at("2018-12-31 12:00"), 12, 31, 1, 12, 2018, "1"),
            (at("2021-01-01 00:00"), 0, 1, 53, 1, 2021, "5"),
        ],
    )


def test_reports_run_on_live_warehouse(spark, built):
    assert_same_rows(plays_by_level(spark, built.location), [(3, "free"), (4, "paid")])
    assert plays_by_user(spark, built.location).collect() == [(1, 3), (3, 1)]
    counts_by_log_date = built.snapshot.delivered_events.groupBy("log_date").count()
    assert_same_rows(counts_by_log_date, [(on("2018-11-04"), 3), (on("2018-11-05"), 5)])


def test_staging_report_and_quarantine_account_for_all_records(built):
    assert_same_rows(
        build_staging_report(built.inserts[:2]),
        [("staging_events", 0, 10, 1, 1, 8, 8), ("staging_songs", 0, 8, 1, 1, 6, 6)],
    )
    (rejected_row,) = built.warehouse[STAGING_EVENTS].quarantined().collect()
    assert rejected_row.reason == "malformed" and rejected_row.file_path.endswith(
        "2018/11/05/b.json"
    )
    assert (
        built.warehouse[STAGING_SONGS].quarantined().first().raw_text == '{"song_id": '
    )
    for spec, column in [
        (SONGPLAYS, "user_id"),
        (USERS, "user_id"),
        (TIME, "start_time"),
    ]:
        assert_same_rows(
            built.warehouse[spec].quarantined().select("column_name"), [(column,)]
        )


def test_rerunning_unnamed_load_duplicates_rows_except_users_songs_and_artists(
    built, delivery
):
    inserts = Load(built.snapshot.sandbox(*ALL_TABLES)).deliver(delivery)
    rerun_counts = {**EXPECTED_INSERT_COUNTS, "users": 0, "songs": 0, "artists": 0}
    assert_same_rows(
        build_growth_report(inserts),
        [
            (name, n, rerun_counts[name], n + rerun_counts[name])
            for name, n in EXPECTED_INSERT_COUNTS.items()
        ],
    )
    assert build_growth_report(inserts[2:3], with_keys=True).first().keys_after == 8


def test_named_load_resumes_after_failure(spark, built):
    def fail_on_songs(spec, batch):
        if spec == SONGS:
            assert batch.rows().count() == 5
            raise InterruptedError

    warehouse = built.snapshot.sandbox(STAGING_EVENTS, STAGING_SONGS)
    warehouse.create_tables()
    with pytest.raises(InterruptedError):
        Load(warehouse, "2018/11", audit=fail_on_songs).star()
    assert sizes(warehouse) == [4, 4, 0, 0, 0]

    for _ in range(2):
        resumed_load = Load(Warehouse(spark, warehouse.location.uri), "2018/11")
        report = build_attempts_report(resumed_load, resumed_load.star()).drop(
            "keys_after"
        )
        attempts = zip([spec.name for spec in STAR_TABLES], [1, 1, 2, 2, 2])
        assert_same_rows(
            report,
            [
                (name, n, EXPECTED_INSERT_COUNTS[name], EXPECTED_INSERT_COUNTS[name])
                for name, n in attempts
            ],
        )


@pytest.mark.parametrize(
    "flaw, rule, committed",
    [
        ({"user_id": 2**31}, "int32 user_id", 0),
        ({"ts": None}, "not_null start_time", 4),
    ],
)
def test_strict_load_fails_at_first_table_with_invalid_row(
    spark, warehouse, flaw, rule, committed
):
    warehouse.create_tables()
    warehouse[STAGING_EVENTS].append(
        make_events_df(spark, [event("2024-01-01", **flaw)])
    )
    warehouse[STAGING_SONGS].append(make_catalog_df(spark, [song()]))
    with pytest.raises(Exception, match=rule):
        Load(warehouse, strict=True).star()
    assert sizes(warehouse) == [1] * committed + [0] * (5 - committed)


def test_strict_load_stages_nothing_when_source_has_malformed_record(
    warehouse, delivery
):
    warehouse.create_tables()
    with pytest.raises(Exception, match="malformed .*b.json"):
        Load(warehouse, strict=True).stage(delivery)
    assert sizes(warehouse, [STAGING_EVENTS, STAGING_SONGS]) == [0, 0]


@pytest.mark.parametrize(
    "mistake", [{"log_paths": LOG_PATHS[1:]}, {"catalog_prefix": "/nowhere"}]
)
def test_rebuild_from_misconfigured_source_preserves_existing_tables(
    built, delivery, mistake
):
    warehouse = built.snapshot.sandbox(USERS)
    with pytest.raises(Exception, match="expected 18|PATH_NOT_FOUND"):
        Load(warehouse).rebuild(replace(delivery, **mistake))
    assert sizes(warehouse, [USERS]) == [4]


def test_cli_builds_and_queries_warehouse(spark, delivery, warehouse, tmp_path, capsys):
    location = warehouse.location.uri
    jsonpaths_file = f"{delivery.log_prefix}/../paths.json"
    log_args = ["--log", delivery.log_prefix, "--paths", jsonpaths_file]
    source_args = [*log_args, "--catalog", delivery.catalog_prefix]
    main(["rebuild", location, *source_args])
    main(["stage-by-folder", location, *log_args])
    assert sizes(warehouse, [STAGING_EVENTS]) == [8 + 3]
    for command in ("load-star", "repair", "merge", "compact"):
        main([command, location])
    assert sizes(warehouse) == [4, 3, 5, 3, 5]

    main(["query", location, "plays_by_level", "--output", f"{tmp_path}/report"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), [(4, "paid")])
    main(["rejects", location, *source_args, "--output", f"{tmp_path}/rejects"])
    rejects = spark.read.parquet(f"{tmp_path}/rejects").select("source", "line_no")
    assert_same_rows(rejects, [("events", 6), ("songs", 1)])
    main(["sql", location, "SELECT upper(max(name)) FROM artists"])
    assert "ÇEDAR" in capsys.readouterr().out


def test_cli_updates_warehouse_incrementally(delivery, warehouse, tmp_path, capsys):
    location = warehouse.location.uri
    jsonpaths_file = f"{delivery.log_prefix}/../paths.json"
    args_file = tmp_path / "log.args"
    args_file.write_text(f"--log={delivery.log_prefix}\n--paths={jsonpaths_file}\n")
    with pytest.raises(SystemExit, match="no table"):
        main(["load-star", location])
    main(["create", location])
    main(["stage", location, f"@{args_file}", "--catalog", delivery.catalog_prefix])
    main(["salvage", location, "--paths", jsonpaths_file])
    main(["show", location, "staging_songs", "--quarantine"])
    assert "cut.json" in capsys.readouterr().out

    main(["refresh-summary", location, "2018-11-04"])
    main(
        ["backfill", f"{tmp_path}/daily", "--source", location, "--last", "2018-11-04"]
    )
    assert (
        Warehouse(warehouse.spark, f"{tmp_path}/daily")
        .named("songplays")
        .read()
        .count()
        == 3
    )
    main(["hold-unmatched", location])
    main(["merge", location, "--clear-staging"])
    for command in ("recover", "fill-times"):
        main([command, location])
    assert sizes(warehouse, ALL_TABLES) == [0, 0, 4, 3, 5, 3, 5]

    main(
        [
            "stream-log",
            location,
            f"@{args_file}",
            "--jobs",
            "current-users",
            "hourly-activity",
        ]
    )
    for name in ("plays_by_user", "user_level_history"):
        main(["query", location, name, "--publish-to", location])
    expected_counts = {
        "staging_events": 8,
        "daily_plays": 3,
        "pending_plays": 1,
        "current_users": 3,
        "hourly_activity": 3,
        "plays_by_user": 2,
        "user_level_history": 5,
    }
    assert {
        name: warehouse.named(name).read().count() for name in expected_counts
    } == expected_counts
