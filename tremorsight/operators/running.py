"""Running aggregates that scale to large groups.

A standard window function sorts an entire group in one task. Here each group is split into ordered buckets.
Each bucket is scanned independently, then combined with the others using one summary row per bucket.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorsight.functions.columns import alias_columns

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)

# Functions that merge the within-bucket aggregate with the cross-bucket aggregate.
_COMBINE = {
    F.sum: lambda within_bucket, cross_bucket: F.zeroifnull(within_bucket)
    + F.zeroifnull(cross_bucket),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` over strictly preceding rows, or following rows if ``after``."""

    aggregate: Callable[[Column | str], Column]
    values: Column | str
    after: bool = False

    def scan(
        self,
        values: Column | str,
        keys: Sequence[Column | str],
        order_col: Column | str,
    ) -> Column:
        """Build the window expression. Look-ahead sorts descending because shrinking frames take quadratic time."""
        sort_order = F.desc(order_col) if self.after else F.asc(order_col)
        return self.aggregate(values).over(
            Window.partitionBy(*keys).orderBy(sort_order).rowsBetween(*_PRECEDING_FRAME)
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns. Rows must be unique by ``keys`` and ``order_col``.

    ``bucket`` must be non-decreasing in ``order_col``. For an empty frame, a sum is 0 and a minimum or
    maximum is null. Null keys form a group.
    """
    df = df.withColumn(
        "_part", F.struct(F.struct(*keys).alias("group"), bucket.alias("bucket"))
    )
    bucket_aggs = {}
    within_bucket = {}
    cross_bucket = {}
    combined = {}
    for name, spec in aggregates.items():
        bucket_aggs[name] = spec.aggregate(spec.values)
        within_bucket[name] = spec.scan(spec.values, ["_part"], order_col)
        cross_bucket[f"_{name}"] = spec.scan(name, ["_part.group"], "_part.bucket")
        combined[name] = _COMBINE[spec.aggregate](name, f"_{name}")
    other_buckets = (
        df.groupBy("_part")
        .agg(*alias_columns(bucket_aggs))
        .select("_part", *alias_columns(cross_bucket))
    )
    return (
        df.withColumns(within_bucket)
        .join(other_buckets, "_part")
        .withColumns(combined)
        .drop("_part", *cross_bucket)
    )
