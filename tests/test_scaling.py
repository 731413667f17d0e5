"""Tests for the main jobs' query plans: scans, shuffles and partition balance."""

import re

import pytest
from pyspark.sql import functions as F

from playmart import Load, Snapshot
from playmart.matching.exact import match_plays
from playmart.operators.sizing import repartition_if_small
from playmart.plans.star import build_rows_to_insert
from playmart.reports.queries import plays_by_level
from playmart.schemas import (
    SONGPLAYS,
    STAGING_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)
from playmart.sources.raw_files import read_documents, read_lines
from playmart.sources.records import build_event_format
from playmart.sources.snapshot import read_tables
from tests.builders import LOG_PATHS, write_files
from tests.comparison import get_query_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_fact_query_pushes_down_filter_and_prunes_columns(spark, sample):
    fact_df = match_plays(*read_tables(spark, sample, *STAGING_TABLES))
    assert re.search(
        r"PushedFilters: .*EqualTo\(page,NextSong\)", get_query_plan(fact_df)
    )
    assert [len(columns) for columns in get_scanned_columns(fact_df)] == [9, 4]


@pytest.mark.parametrize("spec", STAR_TABLES, ids=lambda spec: spec.name)
def test_tables_above_threshold_are_not_broadcast(spark, sample, no_broadcast, spec):
    plan = get_query_plan(build_rows_to_insert(spec, Snapshot(spark, sample).read))
    # Only the bounded list of hot keys may be broadcast.
    assert set(re.findall(r"BroadcastExchange \(\d+\)\n\W*(\w+)", plan)) <= {
        "LocalTableScan"
    }


def test_level_report_aggregates_before_join(spark, sample, no_broadcast):
    report_df = plays_by_level(spark, sample)
    assert get_scanned_columns(report_df) == [{"user_id"}, {"user_id", "level"}]
    assert get_plan_operators(report_df).index("HashAggregate") < get_plan_operators(
        report_df
    ).index("Exchange")


def test_log_parsing_runs_in_single_jvm_stage(spark, tmp_path):
    df = build_event_format(LOG_PATHS).accepted(
        read_lines(spark, write_files(tmp_path, {"a": "{}"}))
    )
    assert set(get_plan_operators(df)) <= {"Scan", "Project", "Generate", "Filter"}
    # One parse for all records, plus a fallback for the few whose numbers need reparsing.
    assert get_query_plan(df).count("from_json(") == 2


def test_small_files_are_packed_into_shared_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    cores = spark.sparkContext.defaultParallelism
    prefix = write_files(tmp_path, {f"{n}.json": "{}" for n in range(5 * cores)})
    documents_df = read_documents(spark, prefix)
    assert (
        documents_df.rdd.getNumPartitions() == cores
        and documents_df.count() == 5 * cores
    )


def test_only_small_input_is_repartitioned_for_parsing(spark):
    assert "Exchange" in get_plan_operators(
        repartition_if_small(spark.range(10**6), "id")
    )
    assert "Exchange" not in get_plan_operators(
        repartition_if_small(spark.range(10**9), "id")
    )


def test_hot_user_and_song_do_not_skew_write_tasks(warehouse, no_broadcast, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    # All plays fall in one date partition, which is split across tasks only above this size.
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    warehouse.create_tables()
    plays_df = warehouse.spark.range(60_000).selectExpr(
        "'NextSong' AS page",
        "'Birch' AS artist",
        "string(if(id % 3 = 0, 0, id % 1000)) AS song",
        "if(id % 3 = 0, 0, id) AS user_id",
        "1 AS session_id",
        "timestampadd(MILLISECOND, id, timestamp_ntz'2024-01-01') AS ts",
    )
    catalog_df = warehouse.spark.range(1000).selectExpr(
        "'Birch' AS artist_name", "'AR1' AS artist_id", "id AS title", "id AS song_id"
    )
    warehouse[STAGING_EVENTS].insert(plays_df.columns, plays_df)
    warehouse[STAGING_SONGS].insert(catalog_df.columns, catalog_df)

    file_counts_df = (
        Load(warehouse).insert(SONGPLAYS).after.groupBy(F.input_file_name()).count()
    )
    total_rows, max_file_rows = file_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 60_000 and max_file_rows < total_rows / 6


@pytest.mark.parametrize("folders", [1, 100])
def test_reads_hidden_log_files_regardless_of_directory_count(spark, tmp_path, folders):
    nested_dir = "/".join("d" * folders)
    prefix = write_files(tmp_path, {"a.json": "{}", f"{nested_dir}/_b.json": "{}"})
    assert read_lines(spark, prefix).count() == 2
