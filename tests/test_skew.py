"""Tests that skew handling distributes hot keys across tasks without changing results."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit, spark_partition_id

from tests.helpers import row_multiset, create_df, get_physical_plan, collect_row_counts
from threadmill.operators import ordered
from threadmill.operators.keys import KeySet
from threadmill.operators.skew import HotKeys, salted_join, many_to_many_join
from threadmill.session import using_settings

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.fixture
def facts(spark):
    """Return 9,000 skewed rows: half with key 7, a sixth with a null key, and the rest across 500 keys."""
    key = expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id % 1000 + 10 END")
    value = expr("CASE WHEN id % 11 > 0 THEN id * 7919 % 1013 END")
    return spark.range(0, 9000, 1, 6).select(
        "id", key.alias("key"), value.alias("value")
    )


def test_detects_only_skewed_keys_as_hot(facts):
    hot_keys = HotKeys.of(facts, ["key"])
    assert collect_row_counts(
        facts.filter(hot_keys.is_hot).select("key").distinct()
    ) == row_multiset((7,), (None,))
    assert not HotKeys.of(facts, ["id"])
    assert not HotKeys.of(facts.filter("id < 0"), ["key"])


def test_high_partition_count_lowers_hot_key_threshold(spark):
    df = spark.range(3_000_000).select(expr("if(id % 2500 = 0, -1, id)").alias("key"))
    assert not HotKeys.of(df, ["key"])
    with using_settings(
        spark,
        {"spark.sql.shuffle.partitions": "100000", COALESCE_PARTITIONS_KEY: "true"},
    ):
        assert len(HotKeys.of(df, ["key"]).hashes) == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, facts, how):
    lookup_df = create_df(
        spark,
        "key long, name string",
        [(7, "x"), (7, "y"), (11, "z"), (None, "null"), (5, "unused")],
    )
    assert collect_row_counts(
        salted_join(facts, lookup_df, ["key"], how, ["id"])
    ) == collect_row_counts(facts.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, facts):
    joined_df = salted_join(
        facts, create_df(spark, "key long", [(7,)]), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4500
    assert max(partition_sizes) < 0.4 * 4500


def test_many_to_many_join_matches_regular_join_with_both_sides_skewed(spark, facts):
    duplicates_df = spark.range(0, 1200, 1, 12).select(
        lit(11).cast("long").alias("key"), lit("copy").alias("name")
    )
    right_df = duplicates_df.union(
        create_df(
            spark,
            "key long, name string",
            [(7, "x"), (7, "y"), (13, "z"), (None, "null")],
        )
    )
    joined_df = many_to_many_join(facts, right_df, ["key"], ["id"])
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts.join(right_df, "key")
    )
    assert (
        joined_df.filter("key = 11").select(spark_partition_id()).distinct().count() > 1
    )

    self_joined_df = many_to_many_join(
        duplicates_df, duplicates_df.withColumnRenamed("name", "other"), ["key"]
    )
    assert self_joined_df.count() == 1200 * 1200


def test_salted_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError):
        salted_join(facts, facts, ["key"], "full")


@pytest.mark.parametrize("include_current, order", [(True, asc), (False, desc)])
def test_running_aggregates_match_window_functions(facts, include_current, order):
    value = col("value")
    aggregates = {
        "sum": ordered.running_sum(value),
        "max": ordered.running_max(value),
        "min": ordered.running_min(value),
    }
    hot_keys = HotKeys.of(facts, ["key"])
    result_df = ordered.with_running_aggregates(
        facts, hot_keys, [order("id")], aggregates, include_current=include_current
    )
    window = Window.partitionBy("key").orderBy(order("id"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected_df = facts.select(
        "*", *(agg_func(value).over(window) for agg_func in (F.sum, F.max, F.min))
    )
    assert collect_row_counts(result_df) == collect_row_counts(expected_df)


def test_median_is_exact(facts):
    values_by_key = {}
    for _, key, value in facts.dropna().collect():
        values_by_key.setdefault(key, []).append(value)
    expected = row_multiset(
        *((key, statistics.median(values)) for key, values in values_by_key.items())
    )
    assert (
        collect_row_counts(
            ordered.compute_exact_median(facts.dropna(subset=["key"]), ["key"], "value")
        )
        == expected
    )


def test_join_by_position_is_independent_of_partitioning(spark):
    left_df = spark.range(0, 200, 1, 7).filter("id < 20 OR id >= 120")
    squares_df = (
        spark.range(0, 100, 1, 3)
        .orderBy(desc("id"))
        .select((col("id") ** 2).alias("square"))
    )
    ids = [*range(20), *range(120, 200)]
    assert collect_row_counts(
        ordered.join_by_position(left_df, squares_df)
    ) == row_multiset(
        *((index + 1, id_, (99 - index) ** 2) for index, id_ in enumerate(ids))
    )
    assert ordered.join_by_position(left_df.limit(0), squares_df.limit(0)).isEmpty()


def test_join_by_position_rejects_mismatched_row_counts(spark):
    with pytest.raises(ValueError, match="3 rows"):
        ordered.join_by_position(spark.range(3), spark.range(4).toDF("value"))


@pytest.mark.parametrize("max_keys", [2, 3])
def test_key_set_is_broadcast_only_within_threshold(spark, facts, max_keys):
    key_set = KeySet(create_df(spark, "key long", [(7,), (7,), (11,)]), max_keys)
    in_key_set = col("key").isin(7, 11).eqNullSafe(True)
    assert collect_row_counts(key_set.keep(facts), "id") == collect_row_counts(
        facts.filter(in_key_set), "id"
    )
    assert collect_row_counts(key_set.drop(facts), "id") == collect_row_counts(
        facts.filter(~in_key_set), "id"
    )
    assert ("Broadcast" in get_physical_plan(key_set.keep(facts))) == (max_keys == 3)
