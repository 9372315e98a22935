"""Incremental table updates: detect changes and merge them by key, without a full rebuild."""

import functools
import operator
from collections.abc import Callable, Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.functions.hours import (
    FIRST_REAL_DAY,
    LAST_REAL_DAY,
    UNKNOWN_DATE,
    utc_date,
)
from tremorsight.warehouse.table import Table

# Above this many disjoint date ranges, the filter uses one bounding range plus an IN list of days.
_MAX_RANGES = 32


def within_days(timestamp: Column, days: Collection[date]) -> Column:
    """Build a predicate for timestamps on the given UTC days, using ranges that push down to the Parquet scan."""
    one_day = timedelta(days=1)

    def in_date_range(first_day: date, last_day: date) -> Column:
        midnights = (
            datetime.combine(day, time(), UTC)
            for day in (first_day, last_day + one_day)
        )
        start, end = (
            F.timestamp_seconds(F.lit(int(midnight.timestamp())))
            for midnight in midnights
        )
        return (timestamp >= start) & (timestamp < end)

    range_starts = sorted(day for day in days if day - one_day not in days)
    range_ends = sorted(day for day in days if day + one_day not in days)
    invalid_date_filter = (
        ~in_date_range(FIRST_REAL_DAY, LAST_REAL_DAY)
        if UNKNOWN_DATE in days
        else F.lit(False)
    )
    if len(range_starts) > _MAX_RANGES:
        return invalid_date_filter | in_date_range(
            range_starts[0], range_ends[-1]
        ) & utc_date(timestamp).isin(*days)
    return functools.reduce(
        operator.or_, map(in_date_range, range_starts, range_ends), invalid_date_filter
    )


def get_progress(table: Table) -> dict:
    """Return a table's progress metadata. Recorded progress is ignored if the table is missing or empty."""
    return {} if table.is_empty() else table.progress()


def rewritten_partitions(table: Table, version: int) -> set[date]:
    """Return the partitions that were rewritten after ``version``."""
    previous = table.partition_folders(version)
    current = table.partition_folders()
    return {
        day
        for day in previous.keys() | current.keys()
        if previous.get(day) != current.get(day)
    }


def read_rewritten_partitions(
    table: Table, version: int
) -> tuple[DataFrame, DataFrame]:
    """Return the previous and current rows of the partitions that were rewritten after ``version``."""
    days = rewritten_partitions(table, version)
    previous_df = (
        table.read(days, version)
        if table.partition_folders(version)
        else table.read(())
    )
    return previous_df, table.read(days)


def read_changes_since(
    table: Table, version: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows added (``is_current`` is true) or removed (false) after ``version``.

    ``transform`` selects the rows and columns relevant to the caller, so that other changes are
    ignored. It must preserve the table's key.
    """
    previous_df, current_df = map(transform, read_rewritten_partitions(table, version))
    combined_df = previous_df.withColumn("is_current", F.lit(False)).union(
        current_df.withColumn("is_current", F.lit(True))
    )
    counts_df = combined_df.groupBy(*current_df.columns).agg(
        F.count("*").alias("_states"), F.max("is_current").alias("is_current")
    )
    return counts_df.filter(F.col("_states") == 1).drop("_states")


def save_days(table: Table, df: DataFrame, days: Collection[date]) -> DataFrame:
    """Overwrite the partitions for ``days``, or the whole table if none are given. Return the stored rows."""
    if not days:
        return table.save(df)
    table.replace(days, df)
    return table.read(days).select(*df.columns)


def replace_days(
    table: Table, days: Collection[date], df: DataFrame, progress: dict | None = None
) -> None:
    """Replace the rows for the given days in a low-volume table that is partitioned by month."""
    version = table.version()
    months = {day.replace(day=1) for day in days}
    unchanged_df = table.read(months).filter(
        ~within_days(F.col(table.layout.dated_by), days)
    )
    table.replace(
        months,
        unchanged_df.unionByName(table.layout.with_partition(df)),
        progress,
        based_on=version,
    )


def upsert(
    table: Table,
    updates_df: DataFrame,
    key: str,
    affected_keys_df: DataFrame,
    progress: dict | None = None,
) -> None:
    """Insert or replace rows by ``key``, using null-safe equality.

    ``affected_keys_df`` lists the recomputed keys, each with the timestamp that determines its new partition.
    Listed keys with no row in ``updates_df`` are deleted. Only affected partitions are rewritten, and a row may
    move between partitions.
    """
    if table.is_empty():
        table.overwrite(updates_df, progress)
        return
    version = table.version()
    days = _find_affected_partitions(table, affected_keys_df, key)
    unchanged_df = _null_safe_join(table.read(days), affected_keys_df, key, "left_anti")
    table.replace(
        days,
        unchanged_df.unionByName(table.layout.with_partition(updates_df)),
        progress,
        based_on=version,
    )


def merge(
    table: Table,
    updates_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    progress: dict | None = None,
    *,
    moving_key: str | None = None,
) -> set[date]:
    """Merge new rows into their target partitions, and return the affected partitions.

    ``combine`` receives the union of those partitions' existing rows and the new rows, and reduces it to
    the rows to write. If an update can move a key to another partition, pass the key column as ``moving_key``
    so that the partitions currently holding those keys are merged too. Other partitions are not modified.
    """
    if table.is_empty():
        table.overwrite(combine(updates_df), progress)
        return set(table.partition_folders())
    version = table.version()
    days = (
        _find_affected_partitions(table, updates_df, moving_key)
        if moving_key
        else table.layout.partitions_of(updates_df)
    )
    table.replace(
        days,
        combine(table.read(days).select(*updates_df.columns).union(updates_df)),
        progress,
        based_on=version,
    )
    return days


def _find_affected_partitions(table: Table, df: DataFrame, key: str) -> set[date]:
    """Return the target partitions of ``df``, plus the partitions that currently contain its keys."""
    layout = table.layout
    matched_partitions_df = _null_safe_join(table.read(), df, key, "left_semi").select(
        layout.partition
    )
    return layout.partitions_of(
        matched_partitions_df.union(layout.with_partition(df).select(layout.partition))
    )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str
) -> DataFrame:
    keys_df = right_df.select(F.col(key).alias("_key")).distinct()
    return left_df.join(keys_df, F.col(key).eqNullSafe(F.col("_key")), how)
