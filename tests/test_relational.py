"""Test that skew-aware joins match standard joins on every code path."""

import pytest
from pyspark.sql import functions as F
from ratewright.operators.relational import (
    get_last_n_per_key,
    lookup_join,
    get_matching_rates,
)
from ratewright.sizing import BROADCAST_BYTES, fits_broadcast
from tests.support import assert_rows_equal, override_conf


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = "CASE WHEN id < 400 THEN 2 WHEN id < 500 THEN NULL WHEN id < 600 THEN 3 ELSE id END"
    return spark.range(1000, numPartitions=20).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, 1200, 2).selectExpr("nullif(id, 0) AS key", "-id AS label")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_with_table_too_large_to_broadcast(rows, table, crowded, how):
    assert_rows_equal(
        lookup_join(rows, table, ["key"], how), rows.join(table, "key", how)
    )


def test_hot_key_rows_stay_distributed_across_partitions(spark, rows, table, crowded):
    joined_df = lookup_join(rows, table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts_df = joined_df.filter("key = 2").groupBy("task").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 50


@pytest.mark.parametrize("limit", ["0", "1000", "1000000"])
def test_matching_rates_are_returned_once_at_any_broadcast_threshold(spark, limit):
    rates_df = spark.range(1000).selectExpr(
        "'s' AS data_source",
        "'A/B' AS currency_pair",
        "timestamp_seconds(id * 30000) AS timestamp",
    )
    keys_df = rates_df.sample(0.3, seed=1)
    with override_conf(spark, {BROADCAST_BYTES: limit}):
        assert_rows_equal(get_matching_rates(rates_df, keys_df.union(keys_df)), keys_df)


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with override_conf(spark, {BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 2000) AS text")
        )


def test_get_last_n_per_key(rows):
    actual_df = get_last_n_per_key(rows.filter("id < 500"), ["key"], ["id"], count=2)
    assert {row.id for row in actual_df.collect()} == {398, 399, 498, 499}
