"""Tests for the relational operators, checked against naive implementations and on skewed data."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.operators.components import connected_components
from starmill.operators.evaluation import ensure_parallelism
from starmill.operators.keyed import deduplicate, replace_by_key, get_rows_to_insert
from starmill.operators.medians import exact_median
from starmill.operators.ordering import with_previous, with_running_count
from starmill.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, of which a third share one hot key and a sixth have a null key."""
    rng = random.Random(7)
    keys = (
        ["hot"] * 1000 + [None] * 500 + [f"k{rng.randrange(600)}" for _ in range(1500)]
    )
    rows = [
        (row_id, key, rng.choice([None, -3, 0, 0, 1, 2**31 - 1]))
        for row_id, key in enumerate(keys)
    ]
    return materialize(create_df(spark, rows, "id int, key string, value int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_keys", [1, 100])
def test_spread_join_matches_plain_join(
    spark, skewed, as_if_large, monkeypatch, how, hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", hot_keys)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert_same_rows(
        joins.spread_join(skewed, lookup_df, ["key"], ["id"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_spread_join_splits_hot_key_across_partitions(skewed, as_if_large):
    joined_df = joins.spread_join(
        skewed, skewed.groupBy("key").count(), ["key"], ["id"], "left"
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("count"))
    )
    assert max(row_count for _, row_count, _ in partition_counts_df.collect()) < 550


def test_lookup_is_broadcastable_only_when_known_to_be_small(spark, skewed):
    assert joins.fits_broadcast(skewed)
    aggregated_df = (
        spark.range(5_000_000).groupBy((F.col("id") % 3).alias("key")).count()
    )
    assert not joins.fits_broadcast(aggregated_df)
    assert joins.fits_broadcast(joins.materialize_unless_broadcastable(aggregated_df))


def test_ensure_parallelism_repartitions_only_small_inputs(spark, skewed):
    assert (
        ensure_parallelism(skewed.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    large_df = spark.range(10**12)
    assert ensure_parallelism(large_df) is large_df


def test_deduplicate_applies_window_group_limit_before_shuffle(skewed):
    deduplicated_df = deduplicate(skewed, ["key"], [F.desc("id")])
    assert deduplicated_df.columns == skewed.columns
    assert_same_rows(
        deduplicated_df.select("key", "id"), skewed.groupBy("key").agg(F.max("id"))
    )
    assert_same_rows(
        deduplicate(deduplicated_df, ["key"], [F.desc("id")]), deduplicated_df
    )
    assert (
        "WindowGroupLimit" in get_executed_plan(deduplicated_df).split("Exchange")[-1]
    )


@pytest.mark.parametrize("planning", ["spark", "as_if_large"])
def test_get_rows_to_insert_returns_first_row_per_new_key(spark, request, planning):
    request.getfixturevalue(planning)
    existing_df = create_df(
        spark, [("a", 0), ("a", 0), (None, 0)], "key string, place int"
    )
    batch_df = create_df(
        spark, [("a", 1), (None, 2), ("b", 4), ("b", 3)], "key string, place int"
    )
    assert to_sorted_tuples(
        get_rows_to_insert(existing_df, batch_df, ["key"], ["place"])
    ) == [("b", 3)]


def test_small_batch_lookup_in_large_table_uses_broadcast_semi_join(spark):
    existing_df = spark.range(5_000_000).toDF("key")
    inserts_df = get_rows_to_insert(
        existing_df,
        create_df(spark, [(7, 1), (-7, 2)], "key bigint, place int"),
        ["key"],
        ["place"],
    )
    assert to_sorted_tuples(inserts_df) == [(-7, 2)]
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for line in get_executed_plan(inserts_df).splitlines()
    )


def test_replace_by_key_preserves_batch_duplicates_and_null_keys(spark):
    existing_df = create_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, id int"
    )
    batch_df = create_df(spark, [("a", 5), ("a", 6), (None, 7)], "key string, id int")
    assert sorted(
        row.id
        for row in replace_by_key(existing_df, batch_df, ["key"], ["id"]).collect()
    ) == [3, 4, 5, 6, 7]
    assert_same_rows(
        replace_by_key(existing_df, batch_df.limit(0), ["key"], ["id"]), existing_df
    )


def test_median_is_exact(skewed):
    values_by_key = defaultdict(list)
    for row in skewed.dropna(subset="value").collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(exact_median(skewed, ["key"], "value", "median"), expected)


def test_running_count_accumulates_across_range_partitions(skewed, as_if_large):
    result_df = with_running_count(skewed, "zeros", ["id"], F.col("value") == 0)
    assert "SinglePartition" not in get_executed_plan(result_df)
    rows = sorted(result_df.collect())
    assert [row.zeros for row in rows] == list(
        accumulate(int(row.value == 0) for row in rows)
    )


def test_with_previous_matches_lag_when_key_spans_range_partitions(skewed, as_if_large):
    keyed_df = skewed.dropna(subset="key")
    expected_df = keyed_df.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_previous(keyed_df, ["key"], ["id"], {"id": "before"}).select(
            "id", "before"
        ),
        expected_df,
    )


@pytest.mark.parametrize("finish_below", [0, 1000])
def test_connected_components_handles_chains_stars_and_cycles(spark, finish_below):
    chain = [f"c{i}" for i in range(40)]
    random.Random(3).shuffle(chain)
    star = [f"s{i}" for i in range(50)]
    edges = [
        *pairwise(chain),
        *((leaf, "hub") for leaf in star),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("y", "x"),
    ]
    edges += [("alone", "alone"), ("x", None), (None, "hub")]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        create_df(spark, edges, "child string, parent string"),
        "child",
        "parent",
        finish_below,
    )
    for node, component_id in components_df.collect():
        nodes_by_component[component_id].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {"x", "y", "z"},
        set(chain),
        {"hub", *star},
    ]
