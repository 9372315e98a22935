"""Table partitioning and the sort order within files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import collect_distinct_dates
from tremorsight.functions.hours import valid_date_or_unknown, utc_date

_BUCKETS_PER_MONTH = 32


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    ``partition`` is a date column. If ``dated_by`` is set, it is derived from that timestamp column as
    the UTC date or, if ``monthly``, the first day of the month. Each file is sorted by ``cluster_by``,
    which enables data skipping based on Parquet statistics.
    """

    partition: str | None = None
    dated_by: str | None = None
    monthly: bool = False
    cluster_by: tuple[str, ...] = ()

    @property
    def partition_by(self) -> list[str]:
        """The partition column as a list, empty for an unpartitioned table."""
        return [self.partition] if self.partition else []

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column if it is missing."""
        if self.dated_by is None or self.partition in df.columns:
            return df
        day = valid_date_or_unknown(utc_date(self.dated_by))
        return df.withColumn(
            self.partition, F.trunc(day, "month") if self.monthly else day
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` so that each task holds about one file of data. Requires the partition column.

        Unlike a repartition, a rebalance splits large daily partitions across tasks and coalesces small ones.
        A write often covers a single month, so monthly partitions are salted into hash buckets up front.
        """
        if self.monthly:
            bucket = F.pmod(
                F.xxhash64(self.dated_by, *self.cluster_by), F.lit(_BUCKETS_PER_MONTH)
            )
            df = (
                df.withColumn("_lane", bucket)
                .hint("rebalance", self.partition, "_lane")
                .drop("_lane")
            )
        elif self.partition:
            df = df.hint("rebalance", self.partition)
        return (
            df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            if self.cluster_by
            else df
        )

    def partitions_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition values of ``df``."""
        return collect_distinct_dates(self.with_partition(df), self.partition)
