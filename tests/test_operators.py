"""Skew-resistant operators match their naive equivalents and spread hot keys across partitions."""

import re
import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.functions.hashing import row_fingerprint
from playmart.operators import joins, sequences, sizing
from playmart.operators.constraints import assert_not_null, with_identity_column
from playmart.operators.neighbours import find_nearest_neighbours
from playmart.operators.overlaps import count_overlaps
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows are identical and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(450).selectExpr("nullif(id % 400, 3) AS key", "id AS value")


def get_max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, lookup, no_broadcast, how):
    assert len(joins.find_hot_keys(skewed, ["key"])) == 2
    salted_df = joins.join_lookup(skewed, lookup, ["key"], how)
    assert_same_rows(salted_df, skewed.join(lookup, "key", how))


def test_salting_spreads_hot_keys_on_either_join_side(
    skewed, lookup, no_broadcast, configure
):
    configure("spark.sql.adaptive.enabled", False)
    unsalted_df = skewed.join(lookup, "key")
    assert get_max_partition_share(unsalted_df) > 0.6
    for left_df, right_df in [(skewed, lookup), (lookup, skewed)]:
        salted_df = joins.join_many_to_many(left_df, right_df, ["key"]).select(
            unsalted_df.columns
        )
        assert get_max_partition_share(salted_df) < 0.35
        assert_same_rows(salted_df, unsalted_df)


def test_join_keeps_all_pairs_when_key_is_hot_on_both_sides(spark, no_broadcast):
    left_df = spark.range(3000).selectExpr("id % 3 = 0 AS key", "id AS a")
    joined_df = joins.join_many_to_many(
        left_df, left_df.withColumnRenamed("a", "b"), ["key"]
    )
    multiples_sum = sum(range(0, 3000, 3))
    expected = (
        1000**2 + 2000**2,
        multiples_sum**2 + (sum(range(3000)) - multiples_sum) ** 2,
    )
    assert joined_df.selectExpr("count(*)", "sum(a * b)").first() == expected


def test_repeated_lookups_match_plain_joins(skewed, lookup, no_broadcast):
    with joins.repeated_lookups(skewed, ["key"]) as join:
        assert_same_rows(join(lookup), skewed.join(lookup, "key"))


def test_repeated_lookups_size_partitions_by_input(
    spark, lookup, no_broadcast, configure
):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 10 * cores)
    with joins.repeated_lookups(spark.range(400).toDF("key"), ["key"]) as join:
        assert join(lookup).rdd.getNumPartitions() <= cores


def test_fits_broadcast_respects_threshold(spark, lookup, configure):
    assert sizing.fits_broadcast(lookup) and not sizing.fits_broadcast(
        spark.range(10**9)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert not sizing.fits_broadcast(lookup)


@pytest.mark.parametrize(
    "target, kept", [([], [1, 2, None]), ([1, 1], [2]), ([1, None], [])]
)
def test_not_in_follows_sql_null_semantics(spark, target, kept):
    df = make_df(spark, "k int", zip([1, 2, None]))
    assert_same_rows(
        joins.not_in(df, make_df(spark, "k int", zip(target)), "k"), zip(kept)
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_sequence_operators_match_window_functions_for_any_bucket_width(spark, width):
    df = spark.range(-100, 100).filter("hash(id) % 3 <> 0")
    df = df.selectExpr("nullif(abs(id) % 3, 0) AS key", "id AS at", "id % 5 AS amount")
    args = (df, ["key"], ["at"], F.floor(F.col("at") / width))
    window = Window.partitionBy("key").orderBy("at")
    values = F.struct("at", "amount")
    for actual_df, window_func in [
        (sequences.with_next_row(*args), F.lead(values)),
        (sequences.with_previous_row(*args), F.lag(values)),
        (sequences.with_running_totals(*args, {"total": "amount"}), F.sum("amount")),
    ]:
        assert_same_rows(actual_df, df.select("*", window_func.over(window)))


def test_medians_are_exact(spark):
    groups = {
        "one": [5],
        "even": [1, 2, 30, 40],
        "odd": [1, 20, 21],
        "tied": [1, 1, 1, 99],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = sequences.exact_median(
        make_df(spark, "key string, value int", rows),
        ["key"],
        "value",
        F.expr("value DIV 10"),
    )
    assert_same_rows(
        medians_df, [(key, float(statistics.median(v))) for key, v in groups.items()]
    )


def test_ranks_by_count_have_no_gaps(spark):
    df = spark.range(600).selectExpr("id", "id % 2 AS key", "600 DIV (id + 1) AS n")
    ranked = sequences.with_rank_by_count(df, ["key"], "n", "id", "rank")
    ranked = ranked.orderBy("rank").collect()
    for key in (0, 1):
        counts, ranks = zip(*[(row.n, row.rank) for row in ranked if row.key == key])
        assert list(ranks) == list(range(1, 301)) and list(counts) == sorted(
            counts, reverse=True
        )


def test_overlap_counts_are_exact_across_blocks(spark):
    groups = [range(300), range(0, 400, 2), [1, 2, 399], [5]]
    members = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    expected = Counter(pair for group in groups for pair in combinations(group, 2))
    assert_same_rows(
        count_overlaps(make_df(spark, "g int, m int", members), ["g"], "m"),
        [(*pair, count) for pair, count in expected.items()],
    )


def test_nearest_neighbours_have_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.3, (1200, 16)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = map(str, range(1200))
    df = make_df(spark, "id string, vector array<double>", zip(ids, vectors.tolist()))
    actual = find_nearest_neighbours(df, 5, cell_size=32).collect()
    expected = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (
        sum(int(row.neighbour) in expected[int(row.id)] for row in actual)
        > 0.9 * expected.size
    )


@pytest.mark.parametrize("count", [500, 60_000])
def test_nearest_neighbours_meet_recall_target_at_any_size(spark, count):
    vectors = np.random.default_rng(1).normal(size=(count, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = map(str, range(count))
    df = make_df(spark, "id string, vector array<double>", zip(ids, vectors.tolist()))
    actual = (
        find_nearest_neighbours(df, 10, recall=0.9).filter("int(id) < 200").collect()
    )
    expected = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, 1:11]
    assert (
        sum(int(row.neighbour) in expected[int(row.id)] for row in actual)
        >= 0.9 * expected.size
    )


def test_identity_column_uses_seed_and_step_regardless_of_row_order(spark):
    df = spark.range(0, 50, numPartitions=3)
    numbered_df = with_identity_column(df, "number", seed=100, step=5)
    assert_same_rows(
        numbered_df,
        with_identity_column(df.sortWithinPartitions(-df.id), "number", 100, 5),
    )
    ids = {row.number for row in numbered_df.collect()}
    assert len(ids) == 50 and min(ids) == 100 and {n % 5 for n in ids} == {0}


def test_not_null_violation_raises_even_on_count(spark):
    df = make_df(spark, "a int, b int", [(1, None)])
    assert assert_not_null(df, ["a"]).count() == 1
    with pytest.raises(Exception, match="missing_value b"):
        assert_not_null(df, ["a", "b"]).count()


def test_fingerprint_distinguishes_values_by_column_position(spark):
    values = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    df = make_df(spark, "x string, y string", values * 2)
    assert df.select(row_fingerprint(["x", "y"])).distinct().count() == len(values)


def test_multiple_lookups_sample_input_once(
    spark, skewed, lookup, no_broadcast, monkeypatch
):
    sample_calls = []
    original_sample = type(skewed).sample

    def spy_sample(df, *args, **kwargs):
        sample_calls.append(df)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(type(skewed), "sample", spy_sample)
    names_df = spark.range(100).selectExpr("id", "string(id) AS name")
    joined_df = joins.join_lookups(skewed, {"key": lookup, "id": names_df})
    assert len(sample_calls) == 1
    assert len(re.findall(r"Left keys .*_salt", get_query_plan(joined_df))) == 2
    unsalted_df = skewed.join(lookup, "key", "left").join(names_df, "id", "left")
    assert_same_rows(joined_df, unsalted_df.select("key", "id", "value", "name"))
