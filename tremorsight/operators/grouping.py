"""Skew-aware aggregation over high-cardinality keys, with bounded partition sizes.

Before a shuffle, Spark partially aggregates each input split with all of its keys or rows in memory. This
handles hot keys well, but uses a lot of memory for little gain when keys rarely repeat. Only hot keys are
therefore aggregated map-side. All others are repartitioned first, with a partition count that scales with
their row count.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import estimate_size_bytes

TASK_ROWS_SETTING = "spark.tremorsight.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

# Approximate Parquet size of a narrow row. Inputs that fit in one task at this size are not worth sampling.
_ROW_BYTES = 8
# Number of rows sampled per task's worth of input to estimate the key distribution.
_SAMPLES_PER_TASK = 200
# A key is hot if its rows would fill at least this fraction of a task.
_HOT_KEY_FRACTION = 0.2


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``reduce_fn(df)`` with skew-aware partitioning. ``reduce_fn`` must process each key independently.

    Large inputs are scanned one extra time to estimate skew, which affects only the partitioning.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if df.isStreaming or estimate_size_bytes(df) <= _ROW_BYTES * rows_per_task:
        return reduce_fn(df)
    n_non_hot_rows, hot_hashes = _estimate_key_skew(df.select(*keys), rows_per_task)
    if n_non_hot_rows <= rows_per_task:
        return reduce_fn(df)

    n_partitions = max(
        math.ceil(n_non_hot_rows / rows_per_task), spark.sparkContext.defaultParallelism
    )
    if not hot_hashes:
        return reduce_fn(df.repartition(n_partitions, *keys))
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return reduce_fn(df.filter(~is_hot).repartition(n_partitions, *keys)).union(
        reduce_fn(df.filter(is_hot))
    )


def _estimate_key_skew(
    keys_df: DataFrame, rows_per_task: int
) -> tuple[float, list[int]]:
    """Return the estimated row count of non-hot keys and the hot key hashes (at most a few per ``rows_per_task`` rows)."""
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sampled_counts = (
        keys_df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys_df.columns).alias("hash"))
        .count()
    )
    is_hot = F.col("count") >= _HOT_KEY_FRACTION * rows_per_task * fraction
    n_non_hot_rows, hot_hashes = sampled_counts.agg(
        F.zeroifnull(F.sum(F.when(~is_hot, F.col("count")))),
        F.collect_list(F.when(is_hot, F.col("hash"))),
    ).first()
    return n_non_hot_rows / fraction, hot_hashes
