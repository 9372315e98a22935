"""Tests for reducing by key with a bounded number of rows per task."""

import pytest
from pyspark.sql import functions as F

from tests.crowded import ROWS_PER_TASK, count_rows_per_task, with_small_tasks
from tremorsight.operators.grouping import reduce_by_key


@pytest.mark.parametrize("n_rows", [2_000, 10_000])
def test_task_size_stays_bounded_as_input_grows(spark, n_rows):
    df = (
        with_small_tasks(spark)
        .range(n_rows, numPartitions=1)
        .select((F.col("id") * 7).alias("key"))
    )
    task_row_counts = count_rows_per_task(
        reduce_by_key(df, ["key"], lambda subset_df: subset_df.groupBy("key").count())
    )
    assert sum(task_row_counts) == n_rows and max(task_row_counts) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("hot", [-1, None])
def test_hot_key_is_aggregated_map_side(spark, hot):
    def count_rows_and_tasks(subset_df):
        with_task_df = subset_df.withColumn("task", F.spark_partition_id())
        return with_task_df.groupBy("key").agg(F.count("*"), F.count_distinct("task"))

    skewed_key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(hot).alias("key")
    df = with_small_tasks(spark).range(3_000, numPartitions=4).select(skewed_key)
    actual = [
        tuple(row)
        for row in reduce_by_key(df, ["key"], count_rows_and_tasks)
        .orderBy("key")
        .collect()
    ]
    assert actual == [(hot, 2_000, 4), *((key, 1, 1) for key in range(0, 3_000, 3))]
