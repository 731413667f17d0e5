"""Tests for tables: atomic writes, quarantine, identity columns, date partitions and cleanup."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playmart import Warehouse
from playmart.schemas import (
    ALL_TABLES,
    BIGINT,
    STRING,
    TIMESTAMP,
    USERS,
    TableSpec,
    build_schema,
)
from playmart.storage import table as table_module
from playmart.storage.files import Journal
from playmart.storage.scratch import create_scratch_folder
from playmart.storage.table import MissingTableError
from tests.builders import at, make_df, on
from tests.comparison import assert_same_rows

NOTES = TableSpec(
    "notes",
    build_schema(id=BIGINT, text=STRING, ts=TIMESTAMP),
    required=("text",),
    identity="id",
)
DAILY_NOTES = replace(NOTES, day_of="ts", folder_per_day=True)


def notes(spark, *texts, ts=None):
    return make_df(
        spark, "text string, ts timestamp_ntz", [(text, ts) for text in texts]
    )


def texts(df):
    return sorted(row.text for row in df.collect())


def list_parquet_files(warehouse):
    return set(Path(warehouse.location.uri).rglob("*.parquet"))


def stop(*_):
    raise InterruptedError


def test_ids_stay_unique_across_appends_and_are_not_reused(spark, warehouse):
    table = warehouse[NOTES].create()
    first = [
        row.id
        for row in table.append(notes(spark, *"abc").repartition(3)).rows().collect()
    ]
    table.replace(table.read().limit(0))
    second = [row.id for row in table.append(notes(spark, *"de")).rows().collect()]
    assert len({*first, *second}) == 5 and 0 <= min(first) and max(first) < min(second)


def test_rows_without_a_required_value_are_quarantined(spark, warehouse):
    table = warehouse[NOTES].create()
    table.append(notes(spark, "a", None))
    assert texts(table.read()) == ["a"]
    reasons_df = table.quarantined().select("reason", "column_name")
    assert_same_rows(reasons_df, [("missing_value", "text")])


def test_strict_write_fails_atomically_on_invalid_row(spark, warehouse):
    table = warehouse[NOTES].create()
    with pytest.raises(Exception, match="missing_value text"):
        table.append(notes(spark, "a", None), strict=True)
    assert table.read().isEmpty() and table.quarantined().isEmpty()


@pytest.mark.parametrize("method", ["append", "replace"])
def test_written_rows_are_invisible_until_committed(
    spark, warehouse, monkeypatch, method
):
    table = warehouse[NOTES].create()
    table.append(notes(spark, "old"))
    monkeypatch.setattr(Journal, "write", stop)
    with pytest.raises(InterruptedError):
        getattr(table, method)(notes(spark, "new"), marks={"done": True})
    reopened = Warehouse(spark, warehouse.location.uri)[NOTES]
    assert texts(reopened.read()) == ["old"] and reopened.mark("done") is None
    assert len(reopened.unused_folders()) == 1


def test_task_retry_does_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(0, 1000, numPartitions=2)
    assert_same_rows(
        warehouse.publish("numbers", df.mapInArrow(fail_first_attempt, df.schema)), df
    )


def test_concurrent_write_conflict_fails_the_later_commit(spark, warehouse):
    table = warehouse[NOTES].create()
    other_writer = Warehouse(spark, warehouse.location.uri)[NOTES]
    staged_write = table.draft(notes(spark, "slow"))
    other_writer.append(notes(spark, "fast"))
    with pytest.raises(FileExistsError):
        staged_write.commit({})
    assert texts(table.read()) == ["fast"]


def test_replaced_files_stay_readable_until_retention_expires(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table_module, "RETAINED_COMMITS", 1)
    table = warehouse[NOTES]
    table.replace(notes(spark, "first"))
    snapshot_df = table.read()
    first_files = list_parquet_files(warehouse)
    table.replace(notes(spark, "second"))
    assert texts(snapshot_df) == ["first"]
    table.replace(notes(spark, "third"))
    assert not first_files & list_parquet_files(warehouse)


def test_insert_maps_columns_by_position_and_casts_types(spark, warehouse):
    table = warehouse[USERS].create()
    table.insert(["level", "user_id"], make_df(spark, "a int, b string", [(0, "5")]))
    assert_same_rows(table.read(), [(5, None, None, None, "0")])
    with pytest.raises(Exception, match="user_id does not fit bigint: five"):
        table.insert(["user_id"], make_df(spark, "a string", [("five",)]))
    with pytest.raises(ValueError, match="nickname"):
        table.insert(["nickname"], make_df(spark, "a string", []))


@pytest.mark.parametrize("spec", [DAILY_NOTES, replace(NOTES, day_of="ts")])
def test_read_filters_by_date(spark, warehouse, spec):
    table = warehouse[spec].create()
    rows = [
        ("a", at("2024-03-09 23:59:59.999999")),
        ("b", at("2024-03-10 02:30")),
        ("c", None),
    ]
    table.append(make_df(spark, "text string, ts timestamp_ntz", rows))
    assert texts(table.read([on("2024-03-10")])) == ["b"]
    assert texts(table.read([on("2024-03-09"), None])) == ["a", "c"]
    assert texts(table.read([])) == []


def test_replace_days_overwrites_only_the_given_partitions(spark, warehouse):
    table = warehouse[DAILY_NOTES].create()
    for day in (1, 2, 3):
        table.append(notes(spark, f"old {day}", None, ts=at(f"2024-01-0{day}")))
    days = [on("2024-01-02"), on("2024-01-03")]
    table.replace_days(days, notes(spark, "new", ts=at("2024-01-02")))
    assert texts(table.read()) == ["new", "old 1"]
    assert table.days() == [on("2024-01-01"), on("2024-01-02")]
    assert table.quarantined().count() == 1


def test_compaction_preserves_rows_and_ids(spark, warehouse):
    table = warehouse[NOTES].create()
    for text in "abc":
        table.append(notes(spark, text))
    before_df = table.read()
    table.compact()
    assert_same_rows(table.read(), before_df)
    assert len(table.read().inputFiles()) == 1


def test_drop_deletes_only_files_written_by_the_current_run(spark, warehouse, tmp_path):
    notes(spark, "adopted").withColumn("id", F.lit(41).cast("long")).write.parquet(
        f"{tmp_path}/x"
    )
    Warehouse(spark, warehouse.location.uri)[NOTES].create().append(
        notes(spark, "earlier")
    )
    earlier_files = list_parquet_files(warehouse)
    table = warehouse[NOTES]
    table.adopt([f"{tmp_path}/x"])
    assert table.append(notes(spark, "own")).rows().first().id > 41

    table.drop()
    table.drop()
    assert (
        list_parquet_files(warehouse) == earlier_files
        and len(table.unused_folders()) == 1
    )
    assert texts(spark.read.parquet(f"{tmp_path}/x")) == ["adopted"]
    with pytest.raises(MissingTableError):
        table.append(notes(spark, "late"))
    assert table.create().read().isEmpty()


def test_append_fails_on_schema_mismatch(spark, warehouse):
    warehouse[replace(USERS, name="notes")].create()
    with pytest.raises(ValueError, match="other columns"):
        warehouse[NOTES].create().append(notes(spark, "a"))


def test_reset_truncates_only_the_core_tables(spark, warehouse):
    warehouse[NOTES].create().append(notes(spark, "kept"))
    warehouse[USERS].create().append(make_df(spark, USERS.schema, [{"user_id": 1}]))
    warehouse.create_tables()
    assert warehouse[USERS].read().count() == 1
    warehouse.reset()
    assert [row.row_count for row in warehouse.describe().collect()] == [0] * 59
    assert texts(warehouse[NOTES].read()) == ["kept"]


def test_sql_queries_core_tables_without_leaking_temp_views(spark, warehouse):
    warehouse.create_tables()
    warehouse[USERS].append(
        make_df(spark, USERS.schema, [{"user_id": n} for n in (2, 3, 1)])
    )
    count_expr = " + ".join(
        f"(SELECT count(*) FROM {spec.name})" for spec in ALL_TABLES
    )
    assert warehouse.sql(f"SELECT {count_expr} -- all rows").first()[0] == 3
    query = (
        "WITH u AS (SELECT * FROM users) SELECT user_id, '{x}' FROM u ORDER BY 1 DESC;"
    )
    assert warehouse.sql(query).collect() == [(3, "{x}"), (2, "{x}"), (1, "{x}")]
    assert warehouse.sql("SELECT count(*) FROM users; -- all of them").first()[0] == 3
    assert [
        row[0] for row in warehouse.sql("DESCRIBE users").collect()
    ] == USERS.columns
    assert "FileScan" in warehouse.sql("EXPLAIN SELECT * FROM users").first()[0]
    assert not spark.catalog.tableExists("users")


def test_publish_allows_a_column_named_reason(spark, warehouse):
    rows = [("unknown_title",)]
    assert_same_rows(
        warehouse.publish("misses", make_df(spark, "reason string", rows)), rows
    )


def test_scratch_folder_is_created_under_the_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir.rstrip("/") in create_scratch_folder(spark, "test")
