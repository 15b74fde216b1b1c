import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from isotherm.operators import grouping
from isotherm.operators.joins import skew_aware_left_join, lookup_join, prefilter
from isotherm.operators.ranking import Ranking, find_top_k_candidates, top_k_join
from isotherm.operators.rows import thin_out_copies
from isotherm.plans import comparisons
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    get_reference_sql,
)

# Thresholds that make a few thousand rows behave like a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_handles_skew_with_aggregated_lookup(spark, skewed, how):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in physical_plan(joined_df)


def test_left_join_handles_right_side_skew(spark, skewed):
    df = spark.createDataFrame([(0,), (-1,), (None,)], "key long")
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = skew_aware_left_join(df, skewed, ["key"])
        assert_same_rows(
            [tuple(row) for row in joined_df.collect()], df.join(skewed, "key", "left")
        )
        assert "skew=true" in physical_plan(joined_df)


def test_precise_cities_matches_sql_with_skewed_country(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(comparisons, "HOT_KEY_ROWS", 2)
    result = comparisons.precise_cities(spark, awkward_dir)
    assert "LeftAnti" in physical_plan(result)
    assert_matches_sql(result, awkward_dir, get_reference_sql("precise_cities"))


@pytest.mark.parametrize(("match_nulls", "partner"), [(False, None), (True, "unnamed")])
def test_lookup_join_is_null_safe_only_when_enabled(spark, match_nulls, partner):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, key string")
    lookup_df = spark.createDataFrame(
        [("a", "first"), (None, "unnamed")], "key string, label string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "left", match_nulls=match_nulls)
    assert_same_rows(joined_df, [(1, "a", "first"), (2, None, partner)])


@pytest.mark.parametrize("join", [lookup_join, prefilter])
def test_rejects_mismatched_join_key_types(spark, join):
    with pytest.raises(TypeError, match="bigint and int"):
        join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])


def test_prefilter_keeps_matching_keys_and_is_skipped_above_max_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    keys_df = spark.createDataFrame([("a",), (None,)], "key string")
    assert_same_rows(prefilter(df, keys_df, ["key"]), [("a",), ("a",), (None,)])
    assert prefilter(df, keys_df, ["key"], max_keys=1) is df


def test_prefilter_limit_counts_distinct_keys(skewed):
    assert (
        prefilter(skewed, skewed.filter("key = 0"), ["key"], max_keys=1).count()
        == 30_060
    )


def test_sampling_detects_skewed_key(skewed):
    assert collect_rows(grouping.find_skewed_keys(skewed, ["key"], 1000)) == [(0,)]


def test_splits_groups_by_size(skewed):
    small_groups_df, large_groups_df = grouping.split_by_group_size(
        skewed, ["key"], 1000
    )
    assert collect_rows(large_groups_df.groupBy("key").count()) == [(0, 30_060)]
    assert small_groups_df.count() == 90_000 - 30_060
    assert grouping.split_by_group_size(skewed, ["key"], 30_060) == (skewed, None)


def test_partially_deduplicates_before_shuffle(skewed):
    reduced_df = thin_out_copies(skewed.selectExpr("nullif(key, 0) AS key"))
    counts = Counter(key for (key,) in collect_rows(reduced_df))
    assert set(counts) == {None, *range(1, 1000)}
    assert counts[None] < 100


def test_running_totals_accumulate_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (group, n, rng.randrange(5))
        for group in ("a", "b", None)
        for n in range(-40, 40)
    ]
    df = spark.createDataFrame(rows, "g string, n int, weight int")
    totals_df = grouping.with_running_totals(
        df, ["g"], ["n"], col("weight"), expr("floor(n / 7)")
    )

    def sum_weights(group, upper_bound):
        return sum(w for g, n, w in rows if g == group and n < upper_bound)

    assert_same_rows(
        totals_df,
        [(g, n, w, sum_weights(g, n), sum_weights(g, 40)) for g, n, w in rows],
    )


@pytest.mark.parametrize("descending", [False, True])
def test_top_k_join_matches_top_k_of_unpruned_join(spark, descending):
    rng = random.Random(2)

    def make_join_input(value_col):
        rows = [
            (rng.choice([1, 2, 3, None]), rng.choice([0.0, 1.0, 2.0, None]))
            for _ in range(14)
        ]
        return spark.createDataFrame(rows, f"key int, {value_col} double")

    left = make_join_input("x")
    right = make_join_input("y")
    ranking = Ranking(("x", "y", "key"), 12, descending)
    expected = ranking.first(left.join(right, "key")).select("key", "x", "y")
    actual = top_k_join(left, right, ["key"], ranking).select("key", "x", "y")
    assert collect_rows(actual) == collect_rows(expected)


@pytest.mark.parametrize(
    ("kept", "leaders", "attempts"),
    [
        ("id % 2 = 0", [98, 96, 94], 1),
        ("id < 50 OR id = 99", [99, 49, 48], 2),
        ("false", [], 2),
    ],
)
def test_top_k_falls_back_to_full_scan_only_with_too_few_candidates(
    spark, kept, leaders, attempts
):
    readings_df, conditions = spark.range(100), []

    def build_query(condition):
        conditions.append(condition)
        return readings_df.filter(condition).filter(kept)

    ranking = Ranking(("id",), 3, descending=True)
    actual = ranking.first(
        find_top_k_candidates(readings_df, "id", ranking, build_query, depth=10)
    )
    assert [row["id"] for row in actual.collect()] == leaders
    assert len(conditions) == attempts


def test_top_k_candidates_include_ties_at_threshold(spark):
    readings_df = spark.range(99, -1, -1, 1).selectExpr("1.0 AS value", "id")
    ranking = Ranking(("value", "id"), 2)
    candidates_df = find_top_k_candidates(
        readings_df, "value", ranking, readings_df.where, depth=10
    )
    assert [row["id"] for row in ranking.first(candidates_df).collect()] == [0, 1]
