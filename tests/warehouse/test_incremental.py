"""Tests for date filters and upserts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import NOON, at
from tests.support import collect_by_key, evaluate
from tremorsight.frames import collect_distinct_dates, create_local_dataframe
from tremorsight.functions.hours import is_in_dates, parse_utc, utc_date
from tremorsight.warehouse import Layout
from tremorsight.warehouse.incremental import (
    read_changes_since,
    rewritten_partitions,
    upsert,
    within_days,
)

DAILY_LAYOUT = Layout("day", dated_by="ingest_time")


@pytest.fixture
def loads(spark):
    def make_df(*name_hour_pairs):
        return create_local_dataframe(
            spark,
            [(name, at(hour)) for name, hour in name_hour_pairs],
            "name STRING, ingest_time TIMESTAMP",
        )

    return make_df


def ingest_hours_by_name(df):
    return {
        name: (row["ingest_time"] - NOON) / timedelta(hours=1)
        for name, row in collect_by_key(df, "name").items()
    }


@pytest.mark.parametrize("offsets", [[], [0, 1, 2, 7], range(0, 99, 2)])
def test_within_days_matches_exactly_the_given_dates(spark, offsets):
    dates = {at(24 * offset).date() for offset in offsets}
    timestamps = [
        at(hour, microseconds=offset_us)
        for hour in range(-36, 2500, 24)
        for offset_us in (0, -1)
    ]
    matches = evaluate(
        spark, lambda timestamp: within_days(timestamp, dates), "TIMESTAMP", timestamps
    )
    assert matches == [timestamp.date() in dates for timestamp in timestamps]


def test_date_filters_keep_rows_with_extreme_dates(spark):
    df = create_local_dataframe(
        spark,
        [(NOON,), (parse_utc("0025-03-15"),), (parse_utc("9999-01-01"),)],
        "moment TIMESTAMP",
    )
    dates = collect_distinct_dates(df, utc_date("moment"))
    assert df.filter(within_days(F.col("moment"), dates)).count() == 3
    assert df.filter(is_in_dates(utc_date("moment"), dates)).count() == 3
    assert df.filter(is_in_dates(utc_date("moment"), {NOON.date()})).count() == 1


def test_upsert_inserts_moves_and_deletes_rewriting_only_affected_partitions(
    warehouse, loads
):
    table = warehouse.table("stage", "things", DAILY_LAYOUT)
    table.overwrite(
        loads(("stays", 0), ("moves", 0), ("goes", 24), (None, 24), ("far", 96))
    )
    updates_df = loads(("moves", 48), ("new", 48), (None, 25))
    upsert(table, updates_df, "name", updates_df.union(loads(("goes", 24))))
    assert ingest_hours_by_name(table.read()) == {
        "stays": 0,
        "moves": 48,
        "new": 48,
        None: 25,
        "far": 96,
    }
    assert rewritten_partitions(table, 1) == {at(hour).date() for hour in (0, 24, 48)}

    changes_df = read_changes_since(table, 1, lambda df: df.drop("day"))
    assert ingest_hours_by_name(changes_df.filter("is_current")) == {
        "moves": 48,
        "new": 48,
        None: 25,
    }
    assert ingest_hours_by_name(changes_df.filter("NOT is_current")) == {
        "moves": 0,
        "goes": 24,
        None: 24,
    }
