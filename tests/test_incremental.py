"""Test idempotency, reloads and failure recovery for merges, backfills and summaries."""

import pytest

from playmart import Load, Snapshot
from playmart.plans import backfills, daily_plays, merges
from playmart.quality.keys import find_orphan_rows
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.storage.table import Table
from tests.builders import make_catalog_df, event, make_events_df, on, song
from tests.comparison import assert_same_rows


@pytest.fixture
def snapshot(spark, data_dir) -> Snapshot:
    return Snapshot(spark, str(data_dir / "sf0.001"))


def test_merge_plays_is_idempotent(snapshot):
    warehouse = snapshot.sandbox(*STAR_TABLES)
    events = snapshot.read(STAGING_EVENTS)
    catalog = snapshot.read(STAGING_SONGS)
    existing_plays = snapshot.read(SONGPLAYS)
    existing_times = snapshot.read(TIME)
    inserted_plays = merges.merge_plays(warehouse, events, catalog)
    assert min(row[0] for row in inserted_plays.collect()) > max(
        row[0] for row in existing_plays.collect()
    )

    assert merges.merge_plays(warehouse, events, catalog).isEmpty()
    assert_same_rows(warehouse[SONGPLAYS].read(), existing_plays.union(inserted_plays))
    new_times = (
        events.select("ts").dropna().subtract(existing_times.select("start_time"))
    )
    assert warehouse[TIME].read().count() == existing_times.count() + new_times.count()


def test_dimension_upserts_are_idempotent(snapshot):
    warehouse = snapshot.sandbox(USERS, SONGS, ARTISTS)
    jobs = [
        (merges.merge_users, USERS, STAGING_EVENTS),
        (merges.merge_songs, SONGS, STAGING_SONGS),
        (merges.merge_artists, ARTISTS, STAGING_SONGS),
    ]
    for merge, spec, staging_spec in jobs:
        first_run = merge(warehouse[spec], snapshot.read(staging_spec))
        second_run = merge(warehouse[spec], snapshot.read(staging_spec))
        assert {row.action for row in second_run.collect()} == {"unchanged"}
        assert_same_rows(warehouse[spec].read(), first_run.drop("action"))


def test_incomplete_record_is_quarantined_and_not_upserted(spark, warehouse):
    catalog = make_catalog_df(spark, [song(year=1999), song(year=2020, artist_id=None)])
    merged = merges.merge_songs(warehouse[SONGS].create(), catalog)
    assert_same_rows(merged.select("year", "action"), [(1999, "inserted")])
    assert_same_rows(warehouse[SONGS].quarantined().select("year"), [(2020,)])


def test_deduplication_is_idempotent(snapshot):
    warehouse = snapshot.sandbox(SONGPLAYS, TIME)
    assert (
        not merges.deduplicate_songplays_and_time(warehouse)
        .filter("copies_removed > 0")
        .isEmpty()
    )
    assert (
        merges.deduplicate_songplays_and_time(warehouse)
        .filter("copies_removed > 0")
        .isEmpty()
    )
    assert_same_rows(warehouse[TIME].read(), snapshot.read(TIME).distinct())


def test_fill_times_leaves_no_orphan_plays(snapshot):
    warehouse = snapshot.sandbox(SONGPLAYS, TIME)
    assert not merges.fill_times(warehouse).isEmpty()
    assert find_orphan_rows(
        warehouse.read(SONGPLAYS), warehouse.read(TIME), "start_time"
    ).isEmpty()
    assert (
        merges.fill_times(warehouse).isEmpty()
        and warehouse[TIME].quarantined().isEmpty()
    )


DELIVERED_EVENT_ROWS = [
    event("2024-01-01 10:00"),
    event("2024-01-01 10:00", log_date=on("2024-01-02")),
    event("2024-01-01 11:00", log_date=on("2024-01-02"), level="paid"),
    event("2024-01-03 10:00", user_id=2),
    event("2024-01-03 11:00", user_id=2, level="paid", song="Unknown"),
    event("2024-01-04 10:00", user_id=3, log_date=None),
]
EXPECTED_BACKFILL_ROWS = [
    (on("2024-01-01"), 1, 1, 1, 1),
    (on("2024-01-02"), 2, 1, 0, 1),
    (on("2024-01-03"), 2, 1, 2, 2),
]


def backfill(warehouse, rows, *dates, **options):
    events = make_events_df(warehouse.spark, rows)
    catalog = make_catalog_df(warehouse.spark, [song()])
    return backfills.backfill_deliveries(
        warehouse, events, catalog, *map(on, dates), **options
    )


def test_backfill_resumes_from_first_incomplete_date(warehouse, monkeypatch):
    original_replace_days = Table.replace_days

    def fail_on_second_date(table, days, df):
        if table.spec.name == "users" and on("2024-01-02") in days:
            raise InterruptedError
        return original_replace_days(table, days, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_days", fail_on_second_date)
        backfill(warehouse, DELIVERED_EVENT_ROWS, dates_per_commit=1)
    songplays = warehouse[backfills.DAILY_SONGPLAYS]
    committed_files = songplays.read([on("2024-01-01")]).inputFiles()

    assert_same_rows(backfill(warehouse, DELIVERED_EVENT_ROWS), EXPECTED_BACKFILL_ROWS)
    assert songplays.read([on("2024-01-01")]).inputFiles() == committed_files
    ids = songplays.read().select("songplay_id")
    assert ids.count() == ids.distinct().count() == 3


def test_reloading_date_overwrites_its_rows(warehouse):
    assert_same_rows(backfill(warehouse, DELIVERED_EVENT_ROWS), EXPECTED_BACKFILL_ROWS)
    corrected_rows = [*DELIVERED_EVENT_ROWS[:2], *DELIVERED_EVENT_ROWS[3:]]
    report = backfill(
        warehouse, corrected_rows, "2024-01-02", "2024-01-02", reload=True
    )
    assert_same_rows(report, [(on("2024-01-02"), 1, 0, 0, 0)])
    assert warehouse[backfills.DAILY_SONGPLAYS].days() == [
        on("2024-01-01"),
        on("2024-01-03"),
    ]


def test_date_ranges_can_be_backfilled_out_of_order(warehouse):
    backfill(warehouse, DELIVERED_EVENT_ROWS, "2024-01-02")
    backfill(warehouse, DELIVERED_EVENT_ROWS, "2024-01-01", "2024-01-01")
    assert_same_rows(
        warehouse.read(backfills.FINISHED_DELIVERIES), EXPECTED_BACKFILL_ROWS
    )
    users = warehouse.read(backfills.DAILY_USERS).select("user_id", "level")
    assert_same_rows(users, [(1, "free"), (2, "free"), (2, "paid")])


def test_regular_loads_and_merges_work_after_backfill(spark, warehouse):
    backfill(warehouse, DELIVERED_EVENT_ROWS)
    events = make_events_df(spark, DELIVERED_EVENT_ROWS).drop("log_date")
    catalog = make_catalog_df(spark, [song()])
    warehouse[STAGING_EVENTS].append(events.filter("user_id = 3"))
    warehouse[STAGING_SONGS].append(catalog)
    Load(warehouse).star()
    assert merges.merge_plays(warehouse, events, catalog).isEmpty()

    redelivered_event = event("2024-01-04 10:00", user_id=3, log_date=on("2024-01-05"))
    report = backfill(
        warehouse, [*DELIVERED_EVENT_ROWS, redelivered_event], "2024-01-03", reload=True
    )
    assert_same_rows(
        report, [EXPECTED_BACKFILL_ROWS[-1], (on("2024-01-05"), 1, 0, 0, 0)]
    )
    assert warehouse.read(SONGPLAYS).schema == SONGPLAYS.schema
    assert_same_rows(
        warehouse.read(SONGPLAYS).select("user_id"), [(1,), (1,), (2,), (3,)]
    )
    assert warehouse[SONGPLAYS].read([on("2024-01-01")]).count() == 2
    warehouse[SONGPLAYS].compact()
    assert warehouse[SONGPLAYS].days() == [
        on("2024-01-01"),
        on("2024-01-03"),
        on("2024-01-04"),
    ]


def test_unmatched_plays_stay_pending_until_song_arrives(spark, warehouse):
    plays = [event("2024-01-01", song=title) for title in ("Echo", "Dawn", "Fern ")]
    warehouse[SONGPLAYS].create()
    backfills.save_unmatched_plays(
        warehouse, make_events_df(spark, plays), make_catalog_df(spark, [song()])
    )
    for record, expected_pending in [
        (song("SO2", "Dawn"), 1),
        (song("SO3", "Fern"), 0),
    ]:
        catalog = make_catalog_df(
            spark, [song("SO9", "Echo"), song("SO2", "Dawn"), record]
        )
        recovered = backfills.recover_pending_plays(warehouse, catalog)
        assert_same_rows(recovered.select("song_id"), [(record["song_id"],)])
        assert warehouse[backfills.PENDING_PLAYS].read().count() == expected_pending


def test_delivery_rewrites_only_affected_partitions(spark, warehouse):
    initial_events = [event("2024-01-01 10:00"), event("2024-01-02 10:00")]
    delivery_date = on("2024-01-05")
    late_events = [
        event("2024-01-01 10:00", log_date=delivery_date),
        event("2024-01-01 11:00", log_date=delivery_date),
    ]
    daily_plays.build_summary(warehouse, make_events_df(spark, initial_events))
    unaffected_files = (
        warehouse[daily_plays.DAILY_PLAYS].read([on("2024-01-02")]).inputFiles()
    )

    for plays_before in (1, 2):
        summary = daily_plays.apply_delivery(
            warehouse,
            make_events_df(spark, initial_events + late_events),
            delivery_date,
        )
        assert_same_rows(
            summary,
            [
                (on("2024-01-01"), "free", 2, 1, plays_before),
                (on("2024-01-02"), "free", 1, 1, 1),
            ],
        )
    assert set(unaffected_files) < set(
        warehouse[daily_plays.DAILY_PLAYS].read().inputFiles()
    )
