"""Tests that skew handling distributes hot keys across tasks without changing results."""

import time
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallybook.operators import skew
from tallybook.operators.lookups import join_lookup
from tallybook.operators.pairs import count_event_pairs, event_pairs
from tallybook.operators.ranks import rank_percentiles
from tallybook.operators.running import (
    with_running_measures,
    preceding_max,
    previous_value,
    running_sum,
)
from tests.comparison import assert_rows_equal
from tests.tables import create_dataframe

NUM_ROWS = 30_000
ROWS_PER_BLOCK = 100


@pytest.fixture
def events(spark, configure):
    """Return skewed events: one third with key 'hot', one third null, and the rest cold keys."""
    configure(skew.BLOCK_ROWS_SETTING, ROWS_PER_BLOCK)
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 2000) END AS key",
        "nullif(pmod(hash(id), 5000), 7) AS time",
        "if(id % 5 = 0 OR pmod(hash(id), 5000) < 200, NULL, id % 11 - 5) AS amount",
    )


def get_max_block_size(blocked_df, *keys) -> int:
    return blocked_df.groupBy(*keys, skew.BLOCK).count().agg(F.max("count")).first()[0]


def test_only_hot_keys_are_split_and_block_size_is_bounded(events):
    blocked_df = skew.with_blocks(events, ["key"], ["time"])
    assert_rows_equal(
        blocked_df.filter(skew.IS_HOT).select("key").distinct(), [("hot",), (None,)]
    )
    assert get_max_block_size(blocked_df, "key") < 4 * ROWS_PER_BLOCK


def test_block_count_is_bounded_regardless_of_row_count(events, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BLOCKS", 10)
    blocked_df = skew.with_blocks(events, [], ["id"])
    assert 5 <= blocked_df.select(skew.BLOCK).distinct().count() <= 15


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_measures_match_native_window_functions(events, keys):
    amount = F.col("amount")
    measures = {
        "sum": running_sum(amount),
        "max": preceding_max(amount),
        "lag": previous_value(F.col("id")),
    }
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = events.select(
        "*",
        F.sum(amount).over(window),
        F.max(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lag("id").over(window),
    )
    assert_rows_equal(
        with_running_measures(events, keys, ["time", "id"], measures),
        expected.collect(),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_max_block_count_plans_and_runs_within_time_limit(spark, configure, keys):
    configure(skew.BLOCK_ROWS_SETTING, 1)
    num_rows = 2 * skew.MAX_BLOCKS - 1
    df = spark.range(1, num_rows + 1).withColumn("key", F.col("id") > 0)
    blocks = skew.with_blocks(df, keys, ["id"]).select(skew.BLOCK).distinct()
    assert blocks.count() == skew.MAX_BLOCKS

    start_time = time.monotonic()
    totals = with_running_measures(
        df, keys, ["id"], {"total": running_sum(F.col("id"))}
    )
    assert totals.filter("2 * total = id * (id + 1)").count() == num_rows
    percentiles = rank_percentiles(df, keys, "id").select("value")
    assert_rows_equal(percentiles, [(20_000,), (31_999,), (37_999,)])
    assert time.monotonic() - start_time < 60


def test_event_pairs_for_hot_key_are_distributed_across_tasks(spark, configure):
    configure(skew.BLOCK_ROWS_SETTING, ROWS_PER_BLOCK)
    clicks = spark.range(400).selectExpr(
        "'hot' AS user", "timestamp_seconds(id) AS at", "id"
    )
    pair_args = "user", "at", F.col("id") < 100, F.col("id") >= 100
    partition_sizes = (
        count_event_pairs(clicks, *pair_args).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 30_000 / 4
    epoch_cols = [F.unix_seconds(name) for name in ("first_date", "then_date")]
    assert_rows_equal(
        event_pairs(clicks, *pair_args).select(epoch_cols),
        product(range(100), range(100, 400)),
    )


def test_row_id_allows_splitting_duplicate_rows_into_blocks(events):
    duplicates = events.select("id", F.lit("k").alias("key"), F.lit(2).alias("amount"))
    assert (
        get_max_block_size(skew.with_blocks(duplicates, ["key"], ["amount", "id"]))
        < 4 * ROWS_PER_BLOCK
    )
    measures = {"total": running_sum(F.col("amount"))}
    result = with_running_measures(
        duplicates, ["key"], ["amount"], measures, row_id="id"
    )
    assert_rows_equal(
        result, [("k", 2, 2 * number) for number in range(1, NUM_ROWS + 1)]
    )


def test_repeat_rows_distributes_copies_across_tasks(spark, configure):
    configure(skew.BLOCK_ROWS_SETTING, ROWS_PER_BLOCK)
    repeat_counts = [
        ("many", 10_001),
        ("block", ROWS_PER_BLOCK),
        (None, 1),
        ("none", 0),
        ("unknown", None),
    ]
    repeated = skew.repeat_rows(
        create_dataframe(spark, "name string, n bigint", repeat_counts), F.col("n")
    )
    assert_rows_equal(repeated.groupBy("name").count(), repeat_counts[:3])
    partition_sizes = repeated.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 3000


def test_find_hot_keys_includes_null_and_excludes_cold_keys(events):
    assert_rows_equal(skew.find_hot_keys(events, "key"), [("hot",), (None,)])


def test_split_hot_rows_preserves_all_rows_and_treats_null_as_key(events):
    (hot_df,), (cold_df,) = skew.split_hot_rows([events], ["key"])
    assert_rows_equal(
        hot_df.groupBy("key").count(), [("hot", NUM_ROWS // 3), (None, NUM_ROWS // 3)]
    )
    assert_rows_equal(cold_df, events.filter("key != 'hot'").collect())


def test_split_hot_rows_is_consistent_across_key_types(spark, as_if_huge):
    visits = create_dataframe(spark, "key bigint", [(1,)] * 200 + [(2,)])
    owners = create_dataframe(spark, "key int", [(1,), (2,), (None,)])
    (_, hot_df), (_, cold_df) = skew.split_hot_rows([visits, owners], ["key"])
    assert_rows_equal(hot_df, [(1,)])
    assert_rows_equal(cold_df, [(2,), (None,)])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_key_is_known", [True, False])
def test_large_lookup_join_matches_native_join(
    spark, as_if_huge, events, how, hot_key_is_known
):
    lookup_keys = [str(number) for number in range(0, 2000, 2)] + [
        "hot"
    ] * hot_key_is_known
    lookup = create_dataframe(
        spark, "key string, label string", [(key, key.upper()) for key in lookup_keys]
    )
    joined = join_lookup(events, lookup, "key", how)
    assert_rows_equal(joined, events.join(lookup, "key", how).collect())


def test_large_lookup_join_keeps_hot_key_distributed_across_tasks(
    spark, as_if_huge, events
):
    joined = join_lookup(
        events, create_dataframe(spark, "key string", [("hot",), ("1",)]), "key", "left"
    )
    partition_ids = (
        joined.withColumn("task", F.spark_partition_id())
        .filter("key = 'hot'")
        .select("task")
    )
    assert partition_ids.distinct().count() == 4
