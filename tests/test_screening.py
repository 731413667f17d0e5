"""Hash prefiltering keeps wide rows out of shuffles but never determines row equality."""

import pytest

from playmart.operators import merging
from playmart.storage.scratch import materialize
from tests.comparison import assert_same_rows


def make_range_df(spark, start, end):
    day_expr = "date_add(date'2024-01-01', int(nullif(id % 5, 0))) AS day"
    return spark.range(start, end).selectExpr("id", day_expr)


@pytest.mark.parametrize("words", [1, 2**20])
def test_results_are_exact_regardless_of_bitmap_saturation(
    spark, no_broadcast, monkeypatch, words
):
    monkeypatch.setattr(merging, "_BITMAP_WORDS", words)
    existing_df = make_range_df(spark, 0, 500)
    incoming_df = make_range_df(spark, 400, 900).union(make_range_df(spark, 450, 550))
    assert_same_rows(
        merging.new_rows_preserving_partitions(incoming_df, existing_df, "day"),
        make_range_df(spark, 500, 900),
    )
    matched_df = merging.narrowed_to(existing_df, incoming_df, ["id", "day"])
    assert_same_rows(matched_df, make_range_df(spark, 400, 500))


def test_hash_collision_keeps_both_rows(spark):
    df = spark.sql(
        "VALUES (date(NULL), 'a', NULL), (date(NULL), NULL, 'a') AS t(day, x, y)"
    )
    assert_same_rows(merging.new_rows_preserving_partitions(df, df.limit(0), "day"), df)


def test_unmatched_existing_rows_are_filtered_before_join(
    spark, no_broadcast, monkeypatch
):
    original_join = merging.join_lookup
    input_counts = []

    def spy_join(df, *args):
        input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(merging, "join_lookup", spy_join)
    matched_df = merging.narrowed_to(
        make_range_df(spark, 0, 5000), make_range_df(spark, 4990, 9000), ["id"]
    )
    assert matched_df.count() == 10 and input_counts == [10]


@pytest.mark.parametrize("copies", [0, 5])
def test_wide_schema_can_be_planned_when_no_existing_row_matches(spark, copies):
    text_exprs = [f"string(nullif(id, {n})) AS text{n}" for n in range(30)]
    df = materialize(make_range_df(spark, 0, 50).selectExpr("*", *text_exprs))
    incoming_df = df.union(df.filter(f"id < {copies}"))
    existing_df = materialize(make_range_df(spark, 50, 60).selectExpr("*", *text_exprs))
    assert_same_rows(
        merging.new_rows_preserving_partitions(incoming_df, existing_df, "day"), df
    )
