"""Test that storage layouts enable shuffle-free joins and file pruning by time range."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from playmart import Load, Snapshot, Warehouse
from playmart.cli import main
from playmart.definitions import read_sql_definition
from playmart.plans import layouts, merges, queries
from playmart.schemas import ALL_TABLES, SONGPLAYS, SONGS, STAGING_TABLES, TableSpec
from playmart.sources.snapshot import read_table, read_tables
from playmart.storage.distribution import open_bucketed_table, write_distributed
from tests.comparison import assert_matches_sql, assert_same_rows, get_query_plan


def get_file_time_ranges(df):
    by_file = df.filter("start_time IS NOT NULL").groupBy(F.input_file_name())
    return sorted(
        row[1:]
        for row in by_file.agg(F.min("start_time"), F.max("start_time")).collect()
    )


def test_reopened_bucketed_tables_join_without_shuffle(
    spark, sample, tmp_path, no_broadcast
):
    songplays, songs = read_tables(spark, sample, SONGPLAYS, SONGS)
    bucketed_tables = layouts.write_bucketed_by_song(
        songplays, songs, str(tmp_path), buckets=4
    )
    for table in bucketed_tables:
        spark.sql(f"DROP TABLE {table.name}")

    fact, dimension = (
        open_bucketed_table(spark, table.path).rows() for table in bucketed_tables
    )
    joined = fact.join(dimension, "song_id")
    assert "Exchange" not in get_query_plan(joined)
    assert_same_rows(joined, songplays.join(songs, "song_id"))


def test_hot_key_is_split_across_files(spark, tmp_path, no_broadcast):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    table = write_distributed(skewed_df, f"{tmp_path}/table", "key", "id")
    assert_same_rows(table.hot_rows(), skewed_df.filter("key = -1"))
    assert_same_rows(table.balanced_rows(), skewed_df.filter("key <> -1"))
    rows_per_file = table.rows().groupBy(F.input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < 60_000 / 6


def test_join_spreads_hot_key_across_partitions(
    spark, tmp_path, no_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    names_df = spark.range(60_000).selectExpr("id AS key", "string(id) AS name")
    fact = write_distributed(skewed_df, f"{tmp_path}/fact", "key", "id")
    joined = fact.join(
        write_distributed(names_df, f"{tmp_path}/names", "key", "key"), "key"
    )
    assert_same_rows(joined, skewed_df.join(names_df, "key"))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_bucketed_load_matches_sql_on_edge_cases(spark, awkward, no_broadcast):
    joined = queries.append_distributed_star(spark, awkward)
    assert_matches_sql(
        joined.drop("songplay_id"),
        read_sql_definition("loaded_plays_with_songs"),
        awkward,
    )


def test_bucketed_load_matches_sql_on_sample_data(spark, sample):
    joined = queries.append_distributed_star(spark, sample)
    assert_matches_sql(
        joined.drop("songplay_id"),
        read_sql_definition("loaded_plays_with_songs"),
        sample,
    )


def test_loads_preserve_table_bucketing(spark, data_dir, no_broadcast):
    location = (
        Snapshot(spark, str(data_dir / "sf0.001")).sandbox(*ALL_TABLES).location.uri
    )
    main(["distribute", location, "--buckets", "4"])
    warehouse = Warehouse(spark, location)
    existing_files = set(warehouse.read(SONGPLAYS).inputFiles())
    Load(warehouse).star([SONGPLAYS, SONGS])

    fact, songs = read_tables(spark, location, SONGPLAYS, SONGS)
    assert existing_files < set(fact.inputFiles())
    assert fact.count() == fact.select("songplay_id").distinct().count()
    query = "SELECT songplay_id, title FROM songplays JOIN songs USING (song_id) -- all loads"
    plan = warehouse.sql(f"EXPLAIN {query}").first()[0]
    assert "Bucketed: true" in plan and "Exchange" not in plan
    expected = fact.join(songs, "song_id").select("songplay_id", "title")
    assert_same_rows(warehouse.sql(query), expected)
    assert merges.merge_songplays(
        warehouse[SONGPLAYS], *map(warehouse.read, STAGING_TABLES)
    ).isEmpty()


def test_hot_key_introduced_by_append_is_spread_across_partitions(
    spark, warehouse, no_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(70_000).selectExpr(
        "if(id >= 10000 AND id % 3 = 0, 0, id) AS key", "id"
    )
    names_df = spark.range(70_000).selectExpr("id AS key", "string(id) AS name")
    fact = warehouse[TableSpec("fact", skewed_df.schema.toNullable())].create()
    dimension = warehouse[TableSpec("names", names_df.schema.toNullable())].create()
    for table, batch in [(fact, skewed_df.filter("id < 10000")), (dimension, names_df)]:
        table.append(batch)
        table.distribute("key")
    fact.append(skewed_df.filter("id >= 10000"))

    joined = fact.read_buckets().join(dimension.read_buckets(), "key")
    assert_same_rows(joined, skewed_df.join(names_df, "key"))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_write_distributed_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_distributed(spark.range(1), str(tmp_path), "id", "id")


def test_sorted_file_time_ranges_overlap_only_at_boundaries(
    spark, awkward, warehouse, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    songplays = read_table(spark, awkward, SONGPLAYS)
    table = layouts.write_sorted_by_time(warehouse, songplays)
    assert_same_rows(table.read(), songplays)
    ranges = get_file_time_ranges(table.read())
    assert len(ranges) > len(table.days())
    assert all(end <= start for (_, end), (start, _) in pairwise(ranges))


def test_read_last_days_prunes_files_outside_date_range(spark, sample, warehouse):
    table = layouts.write_sorted_by_time(
        warehouse, read_table(spark, sample, SONGPLAYS)
    )
    last_week_df = layouts.read_last_days(table, 7)
    assert (
        len(last_week_df.inputFiles())
        == len(get_file_time_ranges(last_week_df))
        < len(table.read().inputFiles()) / 4
    )
