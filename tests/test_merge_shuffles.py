"""Test that merges compare and write rows with a single shuffle and bounded partition sizes."""

from pyspark.sql import functions as F

from playmart.operators.merging import new_rows_partitioned_by_day
from playmart.plans import merges
from playmart.schemas import TIME
from playmart.storage import batch
from tests.builders import make_catalog_df, event, make_events_df, song
from tests.comparison import assert_same_rows


def test_skewed_day_is_split_into_bounded_partitions(spark, no_broadcast):
    day_offset_sql = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 40 END"
    df = spark.range(20_000).selectExpr(
        "id", f"date_add(date'2024-01-01', int({day_offset_sql})) AS day"
    )
    new_df = new_rows_partitioned_by_day(
        df.union(df), df.where("id < 99"), "day", df.select("day"), 1000
    )
    assert_same_rows(new_df, df.where("id >= 99"))
    partitions = (
        new_df.withColumn("task", F.spark_partition_id()).toPandas().groupby("task")
    )
    assert partitions.size().max() < 1200 and partitions.day.nunique().max() <= 3


def test_merged_rows_are_not_reshuffled_on_write(spark, warehouse, monkeypatch):
    warehouse.create_tables()
    monkeypatch.delattr(batch, "gathered_by")
    events = make_events_df(
        spark, [event("2024-01-01"), event("2024-01-02"), event(None)] * 2
    )
    catalog = make_catalog_df(spark, [song()])
    assert [
        merges.merge_plays(warehouse, events, catalog).count() for _ in range(2)
    ] == [3, 0]
    assert warehouse.read(TIME).count() == 2
