"""Tests for streaming jobs: late and duplicate events, restarts, and failures around a commit."""

import json

import pyarrow.parquet as pq
import pytest

from playmart import Warehouse
from playmart.cli import main
from playmart.plans.cycles import CatalogIndex
from playmart.schemas import (
    DELIVERED_EVENTS_SCHEMA,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.raw_files import stream_lines
from playmart.storage.files import Journal
from playmart.storage.table import Table
from playmart.streaming import dashboards, journeys, loads
from playmart.streaming.events import stream_events, with_event_time_watermark
from playmart.streaming.hidden_files import stage_hidden_files
from playmart.streaming.runner import StreamRunner, await_termination
from tests.builders import (
    LOG_PATHS,
    make_arrow_table,
    at,
    make_catalog_df,
    event,
    on,
    song,
    write_files,
)
from tests.comparison import assert_same_rows

THREE_DAYS_LATER = on("2024-03-13")


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that lands a file of events, then runs a job from persisted state only."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_run(job, *rows):
        if rows:
            file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(DELIVERED_EVENTS_SCHEMA, rows), landing_dir / file_name
            )
        runner = StreamRunner(Warehouse(spark, warehouse.location.uri))
        await_termination(job(runner, stream_events(spark, str(landing_dir))))

    return land_and_run


def test_log_files_are_staged_once_until_table_is_dropped(spark, warehouse, tmp_path):
    def run_load():
        lines_df = stream_lines(spark, str(tmp_path / "log"), files_per_batch=1)
        await_termination(
            loads.start_log_load(StreamRunner(warehouse), lines_df, LOG_PATHS)
        )
        report_df = loads.build_file_report(
            staging.read(with_source=True), staging.quarantined()
        )
        return sorted(row[1:4] for row in report_df.collect())

    staging = warehouse[STAGING_EVENTS]
    play = json.dumps({"page": "NextSong"})
    # The second file's only line is deliberately truncated.
    write_files(
        tmp_path,
        {"log/a/1.json": f"{play}\n\n{play}\n{{}}", "log/b/c/2.json": play[:-1]},
    )
    assert run_load() == run_load() == [(0, 1, 0), (3, 0, 2)]
    staging.drop()
    assert run_load() == [(0, 1, 0), (3, 0, 2)]


def test_with_hidden_flag_stages_every_log_file_once(warehouse, tmp_path):
    def run_load(*file_names):
        write_files(tmp_path, {f"log/{name}": "{}" for name in file_names})
        source_args = ["--log", f"{tmp_path}/log", "--paths", f"{tmp_path}/paths.json"]
        main(["stream-log", warehouse.location.uri, *source_args, "--with-hidden"])
        staged_rows = warehouse[STAGING_EVENTS].read(with_source=True).collect()
        return sorted(row.file_path.rpartition("/log/")[2] for row in staged_rows)

    write_files(tmp_path, {"paths.json": json.dumps({"jsonpaths": LOG_PATHS})})
    assert run_load("_x.json", "x.json") == ["_x.json", "x.json"]
    assert run_load("_/x.json", ".x.json") == [
        ".x.json",
        "_/x.json",
        "_x.json",
        "x.json",
    ]


def test_hidden_files_are_restaged_after_failure_or_table_drop(
    warehouse, tmp_path, monkeypatch
):
    def simulate_failure(*args, **kwargs):
        raise InterruptedError

    prefix = write_files(tmp_path / "log", {"_x.json": "{}\n{}"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", simulate_failure)
        stage_hidden_files(warehouse, prefix, LOG_PATHS)
    assert [stage_hidden_files(warehouse, prefix, LOG_PATHS) for _ in range(2)] == [
        1,
        0,
    ]
    warehouse[STAGING_EVENTS].drop()
    assert stage_hidden_files(warehouse, prefix, LOG_PATHS) == 1
    assert warehouse.read(STAGING_EVENTS).count() == 2


def test_catalog_index_is_cached_per_table_version(spark, warehouse):
    catalog = warehouse[STAGING_SONGS].create()
    index = CatalogIndex(warehouse)
    catalog.append(make_catalog_df(spark, [song(), song()]))
    cached_df = index.current()
    assert cached_df.count() == 1 and index.current() is cached_df
    catalog.append(make_catalog_df(spark, [song(title="Another")]))
    assert index.current().count() == 2


def test_duplicate_plays_are_dropped_regardless_of_lateness(spark, warehouse, deliver):
    warehouse[STAGING_SONGS].create().append(make_catalog_df(spark, [song()]))
    plays = [event("2020-01-01"), event(None), event("2024-01-01", user_id=None)]
    deliver(loads.start_songplays, *plays)
    deliver(loads.start_songplays, *plays[:2], event("2025-01-01"))
    songplays_df = warehouse[SONGPLAYS].read()
    assert_same_rows(
        songplays_df.select("start_time"),
        zip([at("2020-01-01"), None, at("2025-01-01")]),
    )
    assert songplays_df.select("songplay_id").distinct().count() == 3
    assert warehouse[SONGPLAYS].quarantined().count() == 1


def test_large_batch_does_not_shuffle_catalog_twice(
    spark, warehouse, deliver, no_broadcast, monkeypatch
):
    warehouse[STAGING_SONGS].create().append(make_catalog_df(spark, [song()]))
    deliver(loads.start_songplays, event("2024-01-01", user_id=0))
    monkeypatch.delattr(loads, "narrowed_to")
    deliver(
        loads.start_songplays, *[event("2024-01-01", user_id=n) for n in range(20_000)]
    )
    assert warehouse.read(SONGPLAYS).count() == 20_000


def test_late_event_does_not_overwrite_newer_user_values(warehouse, deliver):
    deliver(
        loads.start_current_users, event("2024-01-02", item_session=5, first_name="Ada")
    )
    deliver(
        loads.start_current_users,
        event("2024-01-01", level="paid"),
        event("2024-01-02", item_session=4, level="paid"),
        event(None, user_id=2),
    )
    assert_same_rows(
        warehouse[loads.CURRENT_USERS].read().drop("last_name", "gender", "last_item"),
        [
            (1, "Ada", "free", at("2024-01-01"), at("2024-01-02")),
            (2, None, "free", None, None),
        ],
    )


def test_user_upsert_does_not_rewrite_unchanged_partitions(warehouse, deliver):
    deliver(
        loads.start_current_users, event("2024-01-01"), event("2024-01-02", user_id=2)
    )
    users = warehouse[loads.CURRENT_USERS]
    unchanged_files = set(users.read([on("2024-01-02")]).inputFiles())
    deliver(loads.start_current_users, event("2024-01-03"))
    assert (
        unchanged_files < set(users.read().inputFiles()) and users.read().count() == 2
    )


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (dashboards.start_hourly_activity, dashboards.HOURLY_ACTIVITY),
        (dashboards.start_trending_songs, dashboards.TRENDING_SONGS),
    ],
)
def test_dashboard_does_not_rewrite_unchanged_partitions(warehouse, deliver, job, spec):
    deliver(job, event("2024-01-01 12:00"))
    before_df = warehouse.read(spec)
    deliver(job, event("2024-01-03 12:00"))
    after_df = warehouse.read(spec)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert after_df.count() == 2 * before_df.count()


def test_out_of_order_events_are_counted_or_recorded_as_untimely(warehouse, deliver):
    for time in (
        "1969-07-20 20:17",
        "2024-03-20 10:00",
        "2024-03-19 10:00",
        "2024-03-01 10:00",
    ):
        deliver(dashboards.start_hourly_activity, event(time))
        deliver(dashboards.start_untimely_events)
    hours_df = warehouse[dashboards.HOURLY_ACTIVITY].read().select("hour_start")
    expected_hours = ["1969-07-20 20:00", "2024-03-19 10:00", "2024-03-20 10:00"]
    assert_same_rows(hours_df, zip(map(at, expected_hours)))
    untimely_df = warehouse[dashboards.UNTIMELY_EVENTS].read().select("ts")
    assert_same_rows(untimely_df, [(at("2024-03-01 10:00"),)])


def test_duplicates_are_partially_removed_before_shuffle(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS user_id", "timestamp_ntz'2024-03-10 02:30' AS ts"
    )
    deduplicated_df = with_event_time_watermark(df).drop("event_time")
    assert deduplicated_df.count() < 60
    assert_same_rows(deduplicated_df.distinct(), df.distinct())


def test_hourly_window_accepts_late_events_for_exactly_three_days(warehouse, deliver):
    first_event = event("2024-03-10 00:00")
    untimely = [event("2024-03-09 23:59", log_date=THREE_DAYS_LATER), event(None)]
    untimely.append(event("2031-01-01", log_date=THREE_DAYS_LATER))
    deliver(
        dashboards.start_hourly_activity,
        first_event,
        event("2024-03-13 23:59:59.999999"),
        *untimely,
    )
    deliver(
        dashboards.start_hourly_activity, {**first_event, "log_date": THREE_DAYS_LATER}
    )
    deliver(
        dashboards.start_hourly_activity,
        event("2024-03-10 00:00", log_date=THREE_DAYS_LATER, page="Error", status=404),
        event("2024-03-10 00:59", log_date=THREE_DAYS_LATER, user_id=None),
    )
    assert_same_rows(
        warehouse[dashboards.HOURLY_ACTIVITY].read(),
        [
            (at("2024-03-10 00:00"), "free", 3, 2, 1, 1),
            (at("2024-03-13 23:00"), "free", 1, 1, 0, 1),
        ],
    )
    deliver(dashboards.start_untimely_events)
    assert warehouse[dashboards.UNTIMELY_EVENTS].read().count() == len(untimely)


def test_late_events_update_trending_song_ranking(warehouse, deliver):
    def start_top_song(runner, events_df):
        return dashboards.start_trending_songs(runner, events_df, size=1)

    time = "2024-03-10 02:30"
    deliver(start_top_song, event(time), event(time, song="Fern"))
    deliver(
        start_top_song,
        event(time),
        event(time, song="Fern ", user_id=2, log_date=THREE_DAYS_LATER),
    )
    window_starts = [
        "2024-03-09 06:00",
        "2024-03-09 12:00",
        "2024-03-09 18:00",
        "2024-03-10 00:00",
    ]
    assert_same_rows(
        warehouse[dashboards.TRENDING_SONGS].read(),
        [(at(start), 1, "Birch", "Fern", 2) for start in window_starts],
    )


def test_trending_songs_recover_from_failure_without_state_store(
    warehouse, deliver, monkeypatch, tmp_path
):
    def simulate_failure(*args, **kwargs):
        raise InterruptedError("stopped on purpose")

    deliver(dashboards.start_trending_songs, event("2024-03-10 23:59"))
    next_batch = [event("2024-03-11 00:00", user_id=user) for user in (1, 2)]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Table, "replace_days", simulate_failure)
        deliver(dashboards.start_trending_songs, *next_batch)
    deliver(dashboards.start_trending_songs)
    expected_listeners = {"10 00": 1, "10 06": 2, "10 12": 2, "10 18": 2, "11 00": 2}
    assert_same_rows(
        warehouse.read(dashboards.TRENDING_SONGS).select("window_start", "listeners"),
        [
            (at(f"2024-03-{start}:00"), count)
            for start, count in expected_listeners.items()
        ],
    )
    (checkpoint,) = tmp_path.glob("warehouse/_checkpoints/*")
    assert not (checkpoint / "state").exists()


@pytest.mark.parametrize("commits_first", [False, True])
def test_late_play_merges_sessions_exactly_once_after_failure(
    warehouse, deliver, monkeypatch, commits_first
):
    original_write = Journal.write

    def simulate_failure(*args):
        if commits_first:
            original_write(*args)
        raise InterruptedError("stopped on purpose")

    times = ["2024-03-10 23:30", "2024-03-11 00:30", "2024-03-11 01:00:00.001"]
    deliver(journeys.start_listening_spells, *map(event, times))
    late_plays = [
        event(time, log_date=THREE_DAYS_LATER)
        for time in ("2024-03-11 00:00", times[0])
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Journal, "write", simulate_failure)
        deliver(journeys.start_listening_spells, *late_plays)
    deliver(journeys.start_listening_spells)
    assert_same_rows(
        warehouse[journeys.LISTENING_SESSIONS].read(),
        [(1, at(times[0]), at(times[1]), 3), (1, at(times[2]), at(times[2]), 1)],
    )


def test_advert_attribution_is_independent_of_arrival_order(warehouse, deliver):
    noon = at("2024-03-10 12:00")
    conversions = warehouse[journeys.ADVERT_CONVERSIONS]
    subscription = event("2024-03-10 12:00", page="Subscribe")
    advert = event("2024-03-10 12:00", page="Advert", user_id=2)
    deliver(journeys.start_advert_conversions, subscription, advert)
    assert_same_rows(conversions.read(), [(1, noon, None)])

    times = ["2024-03-10 11:29:59.999", "2024-03-10 11:30", "2024-03-10 12:00:00.001"]
    late_adverts = [
        event(time, page="Advert", log_date=THREE_DAYS_LATER) for time in times
    ]
    duplicates = [subscription, advert]
    deliver(
        journeys.start_advert_conversions,
        *late_adverts,
        *duplicates,
        {**subscription, "user_id": 2},
    )
    assert_same_rows(conversions.read(), [(1, noon, at(times[1])), (2, noon, noon)])
