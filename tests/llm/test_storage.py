"""Tests for materialized intermediate tables: skew join handling and broadcast size limits."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tremorsight.frames import BROADCAST_LIMIT_SETTING, estimate_size_bytes
from tremorsight.llm.storage import materialize_join_side, stored

FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_hot_key_is_split_before_aggregation_when_session_does_not_force_skew_join(
    spark,
):
    session = spark.newSession()
    session.conf.set(FORCE_SKEW_JOIN_SETTING, "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    join_key = F.when(F.col("id") % 30 == 0, F.col("id")).otherwise(0).alias("key")
    skewed_df = session.range(90_000, numPartitions=16).select(
        join_key, F.xxhash64("id").alias("value")
    )
    matched_df = skewed_df.join(
        materialize_join_side(skewed_df.select("key").distinct()), "key", "left_semi"
    )
    by_task = matched_df.withColumn("task", F.spark_partition_id()).groupBy(
        "key", "task"
    )
    hot_key_counts = (
        stored(by_task.agg(F.count("*").alias("n"), F.min("value")))
        .filter("key = 0")
        .collect()
    )
    assert (
        sum(row.n for row in hot_key_counts) == 87_001
        and max(row.n for row in hot_key_counts) < 20_000
    )
    assert session.conf.get(FORCE_SKEW_JOIN_SETTING) == "false"


@pytest.mark.parametrize(
    ("length", "join"), [(3, "BroadcastHashJoin"), (20_000, "SortMergeJoin")]
)
@pytest.mark.parametrize(
    "value",
    ["array_repeat(7, {})", "repeat('a', {})", "struct(array(repeat('a', {})) AS a)"],
)
def test_broadcast_depends_on_uncompressed_size_not_parquet_size(
    spark, value, length, join
):
    session = spark.newSession()
    broadcast_limit = 100_000
    session.conf.set(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    left_df = session.range(100, numPartitions=1)
    right_df = materialize_join_side(
        left_df.withColumn(
            "value", F.when(F.col("id") > 0, F.expr(value.format(length)))
        )
    )
    assert estimate_size_bytes(right_df) < broadcast_limit
    assert join in get_physical_plan(left_df.join(right_df, "id", "left"))


def test_empty_join_side_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(5).join(materialize_join_side(spark.range(0)), "id", "left_anti")
    )
