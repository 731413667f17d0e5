"""Entry points for the warehouse jobs. ``folder`` is a warehouse or a warehouse export.

Each job runs in full against a sandbox of the folder's tables, which previews the result without
modifying the folder. A job that derives a new table publishes it to the warehouse at ``target``,
which defaults to a temporary location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import day_of, is_on_dates
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.plans import (
    backfills,
    cycles,
    daily_plays,
    layouts,
    marts,
    merges,
    migration,
)
from playmart.plans.folder_loads import load_valid_folders
from playmart.plans.load_reports import build_growth_report
from playmart.plans.loading import Load
from playmart.schemas import (
    ALL_TABLES,
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from playmart.sources.records import CATALOG_FORMAT, build_event_format
from playmart.sources.snapshot import Snapshot, read_table, read_tables
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def reset_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Drop and recreate all seven tables, and list their columns."""
    warehouse = Snapshot(spark, folder).sandbox(*ALL_TABLES)
    warehouse.reset()
    return warehouse.describe()


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from staging only: matched, deduplicated plays with surrogate keys."""
    return _insert_and_read(Snapshot(spark, folder).sandbox(*STAGING_TABLES), SONGPLAYS)


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user dimension from staged plays and return the inserted rows."""
    return _insert_and_read(
        Snapshot(spark, folder).sandbox(STAGING_EVENTS, USERS), USERS
    )


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the song dimension from the staged catalog and return the inserted rows."""
    return _insert_and_read(
        Snapshot(spark, folder).sandbox(STAGING_SONGS, SONGS), SONGS
    )


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Load the artist dimension from the staged catalog and return the inserted rows."""
    return _insert_and_read(
        Snapshot(spark, folder).sandbox(STAGING_SONGS, ARTISTS), ARTISTS
    )


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time dimension from the timestamps of all staged events."""
    return _insert_and_read(Snapshot(spark, folder).sandbox(STAGING_EVENTS), TIME)


def _insert_and_read(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    warehouse[spec].create()
    return Load(warehouse).insert(spec).batch.rows()


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Append from staging to the five existing star schema tables, and report the row counts."""
    warehouse = Snapshot(spark, folder).sandbox(*ALL_TABLES)
    return build_growth_report(Load(warehouse).star(), with_keys=True)


def strict_load_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the archived event log by folder, rejecting any folder with an invalid record."""
    snapshot = Snapshot(spark, folder)
    staging = Warehouse(spark)[STAGING_EVENTS].create()
    return load_valid_folders(staging, snapshot.event_records, snapshot.event_paths)


def merge_new_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged plays into the existing fact table, and return the inserted rows."""
    warehouse = Snapshot(spark, folder).sandbox(SONGPLAYS, TIME)
    return merges.merge_plays(warehouse, *read_tables(spark, folder, *STAGING_TABLES))


def merge_and_clear_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staged and then the archived delivery, truncating staging after each."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.sandbox(*ALL_TABLES)
    first_result = cycles.merge_staging(warehouse, upsert=False)
    cycles.clear_staging(warehouse)
    second_result = cycles.merge_delivery(
        Warehouse(spark, warehouse.location.uri),
        build_event_format(snapshot.event_paths).parse(snapshot.event_records),
        CATALOG_FORMAT.parse(snapshot.catalog_records),
    )
    runs = enumerate([first_result, second_result], start=1)
    return union_by_name(
        df.withColumn("delivery", F.lit(run_number)) for run_number, df in runs
    )


def maintain_staged_log(
    spark: SparkSession, folder: str, keep_days: int = 28
) -> DataFrame:
    """Append the latest delivery to the staged log, apply retention, and report daily counts."""
    events = Snapshot(spark, folder).delivered_events
    table = Warehouse(spark)[STAGING_EVENTS]
    latest_date = events.agg(F.max("log_date")).first()[0]
    is_new = F.coalesce(F.col("log_date") == latest_date, F.lit(False))

    def count_by_day(**dfs: DataFrame) -> DataFrame:
        tagged = union_by_name(
            df.select("ts", F.lit(1).alias(name)) for name, df in dfs.items()
        )
        grouped = tagged.groupBy(day_of("ts").alias("event_date"))
        return grouped.agg(*[F.count(name).alias(name) for name in dfs])

    existing = table.replace(events.filter(~is_new)).rows()
    daily_counts = materialize(
        count_by_day(before=existing, added=table.append(events.filter(is_new)).rows())
    )
    if latest_date:
        cycles.expire_old_days(table, latest_date, keep_days)
    retained = table.read().select(
        day_of("ts").alias("event_date"), "ts", F.lit(1).alias("kept")
    )
    return (
        union_by_name([daily_counts, retained])
        .groupBy("event_date")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("added").alias("rows_added"),
            F.expr("sum(before + added) - count(kept) AS rows_expired"),
            F.count("kept").alias("rows_after"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def migrate_to_enforced_keys(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Copy the star schema, enforcing primary and foreign keys, and return the new fact rows."""
    warehouse = Warehouse(spark, target)
    migration.migrate_star(Snapshot(spark, folder).read, warehouse)
    enriched = fact = warehouse.read(SONGPLAYS)
    lookup_columns = {
        "user_level": "level",
        "title": "title",
        "artist_name": "name",
        "weekday": "weekday",
    }
    for spec, (alias, column) in zip(
        migration.KEYED_DIMENSIONS, lookup_columns.items()
    ):
        lookup = warehouse.read(spec).select(spec.key, F.col(column).alias(alias))
        enriched = join_lookup(enriched, lookup, [spec.key], skew_of=fact)
    return enriched.select(*SONGPLAYS.columns, *lookup_columns)


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the user dimension from staged plays, keeping one current row per user."""
    snapshot = Snapshot(spark, folder)
    return merges.merge_users(
        snapshot.sandbox(USERS)[USERS], snapshot.read(STAGING_EVENTS)
    )


def upsert_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the song dimension from the staged catalog, keeping one row per song."""
    snapshot = Snapshot(spark, folder)
    return merges.merge_songs(
        snapshot.sandbox(SONGS)[SONGS], snapshot.read(STAGING_SONGS)
    )


def upsert_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the artist dimension from the staged catalog, keeping one row per artist."""
    snapshot = Snapshot(spark, folder)
    return merges.merge_artists(
        snapshot.sandbox(ARTISTS)[ARTISTS], snapshot.read(STAGING_SONGS)
    )


def fill_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the fact timestamps that are missing from the time dimension."""
    return merges.fill_times(Snapshot(spark, folder).sandbox(SONGPLAYS, TIME))


def repair_rerun_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the duplicates that repeated loads left in the fact and time tables."""
    return merges.deduplicate_songplays_and_time(
        Snapshot(spark, folder).sandbox(SONGPLAYS, TIME)
    )


def backfill_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill songplays, users and time from all daily deliveries, and count what each added."""
    snapshot = Snapshot(spark, folder)
    return backfills.backfill_deliveries(
        Warehouse(spark), snapshot.delivered_events, snapshot.read(STAGING_SONGS)
    )


def backfill_late_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the staged plays whose song appears only in the archived catalog delivery."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse(spark)
    warehouse[SONGPLAYS].create()
    backfills.save_unmatched_plays(warehouse, *map(snapshot.read, STAGING_TABLES))
    new_catalog = materialize(CATALOG_FORMAT.accepted(snapshot.catalog_records))
    return backfills.recover_pending_plays(warehouse, new_catalog)


def refresh_daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily summary without the latest delivery, then apply it and return the changes."""
    events = Snapshot(spark, folder).delivered_events
    warehouse = Warehouse(spark)
    latest_date = events.agg(F.max("log_date")).first()[0]
    daily_plays.build_summary(
        warehouse, events.filter(~is_on_dates("log_date", [latest_date]))
    )
    return daily_plays.apply_delivery(warehouse, events, latest_date)


def user_level_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the history of each user's free and paid subscription periods."""
    periods = marts.build_level_periods(read_table(spark, folder, STAGING_EVENTS))
    return Warehouse(spark, target).publish("user_level_history", periods)


def enrich_songplays(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish one denormalized row per play, with its user, song, artist and time attributes."""
    enriched = marts.wide_songplays(*read_tables(spark, folder, *STAR_TABLES))
    return Warehouse(spark, target).publish(
        "wide_songplays", enriched, day_of="start_time"
    )


def one_row_per_artist(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish a deduplicated artist dimension, keeping each artist's most common version."""
    artists = marts.select_canonical_artists(read_table(spark, folder, STAGING_SONGS))
    return Warehouse(spark, target)[ARTISTS].replace(artists).rows()


def write_distributed_songplays(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the fact and song tables bucketed by song, and report each song's audience."""
    songplays, songs = read_tables(spark, folder, SONGPLAYS, SONGS)
    location = Warehouse(spark, target).location / "by_song"
    return layouts.compute_song_audiences(
        *layouts.write_bucketed_by_song(songplays, songs, location.uri)
    )


def append_distributed_star(spark: SparkSession, folder: str) -> DataFrame:
    """Append from staging to fact and song tables bucketed by song, and return their join."""
    warehouse = Snapshot(spark, folder).sandbox(*STAGING_TABLES, SONGPLAYS, SONGS)
    layouts.bucket_star_by_song(warehouse)
    songplays_insert, _ = Load(warehouse).star([SONGPLAYS, SONGS])
    first_new_id = songplays_insert.batch.rows().agg(F.min("songplay_id")).first()[0]
    is_appended = F.coalesce(F.col("songplay_id") >= first_new_id, F.lit(False))
    return layouts.join_plays_with_songs(warehouse).select(
        *("songplay_id", "start_time", "user_id", "session_id", "song_id"),
        *("title", "year", "duration"),
        is_appended.alias("appended"),
    )


def write_sorted_songplays(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the fact table sorted by time, and read back its last seven days."""
    table = layouts.write_sorted_by_time(
        Warehouse(spark, target), read_table(spark, folder, SONGPLAYS)
    )
    return layouts.read_last_days(table, 7)
