"""Tests for the shared checkpoint directory, broadcast joins and skewed joins."""

import sys
import types
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tremorsight.frames import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    materialize,
    repartition_distinct,
    join_summary,
    aggregate_matching_keys,
)
from tremorsight.session import get_shared_folder, ship_library, run_concurrently


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(types.SimpleNamespace(conf={}, sparkContext=context))


def test_library_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_library(spark)
    (paths,) = (
        spark.range(1, numPartitions=1)
        .select(F.udf(lambda: sys.path, "array<string>")())
        .first()
    )
    (archive,) = {path for path in paths if path.endswith("tremorsight.zip")}
    assert "tremorsight/session.py" in zipfile.ZipFile(archive).namelist()


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled and a low library broadcast limit."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    return isolated_session


@pytest.mark.parametrize(
    ("n_keys", "join"), [(3, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_broadcast_if_small_uses_measured_size(session, n_keys, join):
    df = session.range(50_000).withColumn("key", F.col("id") % n_keys)
    joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 50_000


@pytest.mark.parametrize(
    ("n_listed", "join"), [(3, "BroadcastHashJoin"), (20_000, "SortMergeJoin")]
)
def test_aggregate_matching_keys_handles_small_and_large_key_sets(
    session, n_listed, join
):
    df = session.range(60_000).select((F.col("id") % 30_000).alias("id"))
    counts_df = aggregate_matching_keys(
        df, session.range(n_listed), lambda matched_df: matched_df.groupBy("id").count()
    )
    assert join in get_physical_plan(counts_df)
    assert dict(counts_df.collect()) == dict.fromkeys(range(n_listed), 2)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 // 0)


def test_join_summary_splits_skewed_key_across_tasks(session):
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(90_000, numPartitions=16).withColumn(
        "key", F.when(F.col("id") % 30 == 0, F.col("id"))
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    result_pdf = joined_df.toArrow().to_pandas()
    assert result_pdf["count"].value_counts().to_dict() == {87_000: 87_000, 1: 3_000}
    assert result_pdf.task.value_counts().max() < 20_000


def test_repartition_distinct_deduplicates_and_distributes_small_input(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    repartitioned_df = repartition_distinct(
        spark.range(1000).select((F.col("id") % 500).alias("id"))
    )
    partition_sizes = [
        n for _, n in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 500 and max(partition_sizes) < 125
