"""DataFrame utilities for persistence, joins, unions and partitioning."""

import functools
import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorsight.functions.hours import valid_date_or_unknown
from tremorsight.session import scratch_path, unique_name

# The limit applies to the Parquet size, which is about a tenth of the memory the join's hash table needs.
BROADCAST_LIMIT_SETTING = "spark.tremorsight.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

_MAX_FAN_OUT_TASKS = 200


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    The result survives executor loss, and Spark plans later joins using its actual size.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, unique_name("step"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in a ``with`` block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if an aggregate is within the broadcast limit. Larger ones use a shuffle join."""
    rows, can_broadcast = _check_broadcast_size(rows)
    return F.broadcast(rows) if can_broadcast else rows


def with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Mark an aggregate with one row per key as the build side of a hash join, to avoid sorting the large side.

    Small inputs are broadcast. Larger ones use a shuffle hash join, where each task holds only its own partition.
    """
    rows, can_broadcast = _check_broadcast_size(rows)
    return rows.hint("broadcast" if can_broadcast else "shuffle_hash")


def aggregate_matching_keys(
    rows: DataFrame, keys_df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate only the rows whose keys appear in ``keys_df``.

    A small key set is broadcast and semi-joined first. A large one requires a shuffle, so it is joined after
    aggregation has reduced the skew from hot keys.
    """
    keys_df, can_broadcast = _check_broadcast_size(keys_df.distinct())
    if can_broadcast:
        return agg_fn(rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi"))
    return agg_fn(rows).join(keys_df, keys_df.columns, "left_semi")


def _check_broadcast_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, possibly materialized, and whether it is small enough to broadcast.

    Spark estimates an aggregate to be as large as its source table, and would shuffle the other side of a join
    before learning the actual size. If the estimate exceeds the limit, the DataFrame is materialized and measured.
    """
    limit = get_broadcast_limit(df.sparkSession)
    if estimate_size_bytes(df) <= limit:
        return df, True
    materialized_df = materialize(df)
    return materialized_df, estimate_size_bytes(materialized_df) <= limit


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join size limit, in bytes of Parquet."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's aggregates in a way that allows Spark's skew join optimization.

    Spark splits skewed partitions only if both sides come directly from a shuffle, but an aggregate is already
    partitioned by its keys. Joining on a struct of the keys forces another shuffle of the aggregate.
    The join is null-safe.
    """
    join_key = F.struct(
        *[F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)]
    ).alias("_keys")
    return (
        rows.select("*", join_key)
        .join(summary_df.select("*", join_key).drop(*keys), "_keys", how)
        .drop("_keys")
    )


def repartition_distinct(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and repartition them across cores before a fan-out step.

    Spark sizes tasks by their input, and would otherwise process a few thousand rows in a single task.
    """
    # Use an odd count, since a repartition that matches the upstream shuffle is optimized away.
    n_partitions = (
        min(2 * rows.sparkSession.sparkContext.defaultParallelism, _MAX_FAN_OUT_TASKS)
        - 1
    )
    return rows.distinct().repartition(n_partitions, *rows.columns)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with a random application attempt ID.

    With the default ID, Hadoop would commit task files left in the output directory by a killed run
    along with the new ones.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same column names."""
    return functools.reduce(DataFrame.unionByName, dfs)


def collect_distinct_dates(rows: DataFrame, day: Column | str) -> set[date]:
    """Collect distinct non-null dates. Out-of-range dates become ``UNKNOWN_DATE``, which bounds the result size."""
    return {
        value
        for (value,) in rows.where(F.isnotnull(day))
        .select(valid_date_or_unknown(day))
        .distinct()
        .collect()
    }


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
