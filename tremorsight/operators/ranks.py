"""Exact ranks and medians that scale to large groups.

Spark's built-in ``rank`` and ``median`` process an entire group in one task. These operators first
count each group's values in narrow log-scale buckets, so values are only sorted within a bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize
from tremorsight.functions.columns import column, alias_columns
from tremorsight.operators.running import RunningAggregate, with_running_aggregates


def average_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the 1-based rank of each distinct value within its group. Ties get their average rank."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    ranked = with_running_aggregates(
        counts,
        keys,
        value_col,
        log_bucket(value_col, 4096),
        below=RunningAggregate(F.sum, "n"),
    )
    return ranked.select(
        *keys, value_col, (F.col("below") + (F.col("n") + 1) / 2).alias(output_col)
    )


def summarise_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: Column | str,
    output_col: str,
    **sum_cols: Column | str
) -> DataFrame:
    """Compute the exact weighted median of non-null values and the sums of ``sum_cols`` for each group.

    Each value counts ``weight`` times. The first pass finds each group's median bucket, and the second uses
    only the values in that bucket. The input is scanned twice but never shuffled. Null keys form a group.
    """
    effective_weight = F.when(F.col(value_col).isNotNull(), column(weight)).otherwise(0)
    df = df.withColumns({"_bucket": log_bucket(value_col, 256), "_n": effective_weight})
    sum_exprs = {name: F.sum(values) for name, values in sum_cols.items()}
    buckets = materialize(
        df.groupBy(*keys, "_bucket")
        .agg(F.sum("_n").alias("_n"), *alias_columns(sum_exprs))
        .withColumn("_lead", _lead(keys, "_bucket"))
    )

    # The median has at most half of the total weight on either side. With an even split, two values qualify.
    contains_median = F.abs("_lead") <= F.col("_n")
    bucket_key = F.struct(*keys, "_bucket").alias("_place")
    median_values = (
        df.select(bucket_key, value_col, "_n")
        .join(
            broadcast_if_small(
                buckets.filter(contains_median).select(bucket_key, "_lead")
            ),
            "_place",
        )
        .groupBy("_place", "_lead", value_col)
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_lead", F.col("_lead") + _lead(["_place"], value_col))
        .filter(contains_median)
        .select("_place.*", value_col)
    )
    combined = buckets.unionByName(median_values, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        F.avg(value_col).alias(output_col)
    )


def log_bucket(value: Column | str, buckets_per_log_unit: int) -> Column:
    """Return a non-decreasing log-scale bucket index for a value. Buckets are narrower closer to 0."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_log_unit)


def _lead(keys: Sequence[str], order_col: str) -> Column:
    """Return the total weight of the preceding rows minus that of the following rows."""
    group_window = Window.partitionBy(*keys)
    return (
        2 * F.sum("_n").over(group_window.orderBy(order_col))
        - F.col("_n")
        - F.sum("_n").over(group_window)
    )
