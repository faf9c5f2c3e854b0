import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    BROADCAST_THRESHOLD_SETTING,
    broadcast_if_small,
    lookup_join,
    key_range_filter,
    with_group_aggregates,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, settings

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = create_df(
        spark,
        "a int, b string, n int",
        [(1, "x", 1), (1, "x", 1), (1, None, 2), (None, "", 3), (0, "", 4)],
    )
    lookup_df = create_df(
        spark,
        "a int, b string, found string",
        [(1, "x", "yes"), (1, None, "no"), (None, "", "no")],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["a", "b"], how), df.join(lookup_df, ["a", "b"], how)
    )


def test_lookup_join_handles_mixed_int_and_bigint_keys(spark):
    df = create_df(spark, "key int", [(1,), (2,)])
    lookup_df = create_df(spark, "key bigint", [(1,), (2**32 + 2,)])
    assert_same_rows(lookup_join(df, lookup_df, ["key"], "inner"), [(1,)])


@pytest.mark.parametrize(
    "key", ["if(id % 3 = 0, 0, id)", "if(id % 3 = 0, 0, nullif(id, 1))"]
)
@pytest.mark.parametrize(
    ("with_counts", "is_split"),
    [
        (lambda df: df.join(df.groupBy("key").count(), "key"), False),
        (lambda df: lookup_join(df, df.groupBy("key").count(), ["key"], "left"), True),
        (lambda df: lookup_join(df, df.groupBy("key").count(), ["key"], "inner"), True),
    ],
)
def test_lookup_join_splits_skewed_partition_unlike_plain_join(
    spark, key, with_counts, is_split
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS payload", f"{key} AS key"
    )
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = (
            with_counts(df).groupBy("key").agg(F.max(F.col("payload") % F.col("count")))
        )
        joined_df.collect()
    assert ("skew=true" in get_physical_plan(joined_df)) == is_split


def test_group_aggregates_match_window_aggregates(spark):
    df = create_df(
        spark,
        "key string, n int",
        [("a", 1), ("a", 1), ("a", None), (None, 5), (None, 2), ("b", None)],
    )
    aggregates = {"total": F.sum("n"), "size": F.count("*"), "most": F.max("n")}
    expected_df = df.withColumns(
        {
            name: expr.over(Window.partitionBy("key"))
            for name, expr in aggregates.items()
        }
    )
    assert_same_rows(
        with_group_aggregates(df, ["key"], aggregates, salt_by="n"), expected_df
    )


def test_group_aggregates_distribute_skewed_key_without_aqe(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        counted_df = with_group_aggregates(
            df, ["key"], {"size": F.count("*")}, salt_by="id"
        )
        partition_sizes = (
            counted_df.groupBy(F.spark_partition_id()).agg(F.count("size")).collect()
        )
    assert (
        len(partition_sizes) == 40
        and max(size for _, size in partition_sizes) < 0.04 * 60_000
    )


@pytest.mark.parametrize(
    ("size", "payload", "is_broadcast"),
    [
        (10, "'short'", True),
        (100, "'short'", False),
        (10, "repeat('long', 100)", False),
        (10, "struct(id, repeat('long', 100))", False),
        (10, "sequence(1, 100)", False),
    ],
)
def test_broadcasts_only_within_size_threshold(spark, size, payload, is_broadcast):
    lookup_df = spark.range(size).selectExpr("id", f"{payload} AS payload")
    with settings(spark, LARGE_TABLE_CONF | {BROADCAST_THRESHOLD_SETTING: "1000"}):
        joined_df = spark.range(1000).join(broadcast_if_small(lookup_df), "id")
        assert len(joined_df.collect()) == size
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "keys",
    [[], [None], [7], [-(2**63), 0, 2**63 - 1], [3, *range(9000, 9500)]],
    ids=len,
)
def test_key_range_filter_covers_all_keys_and_excludes_large_gaps(spark, keys):
    df = create_df(spark, "key bigint", [(key,) for key in keys])
    in_key_range = key_range_filter(df, "key")
    assert df.filter(in_key_range).count() == len(set(keys) - {None})
    assert spark.range(10, 8000).toDF("key").filter(in_key_range).isEmpty()
