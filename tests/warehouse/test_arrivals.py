"""Tests for incremental detection of new rows in raw tables."""

import re
from pathlib import Path

import pytest

from tests.rows import at
from tests.support import get_physical_plan
from tremorsight.frames import create_local_dataframe
from tremorsight.warehouse import Layout
from tremorsight.warehouse.arrivals import INGEST_DATE, RawSnapshot, arrivals


@pytest.fixture
def loads(spark):
    """Return a DataFrame factory taking ``name=ingest_hour`` pairs, with ``hour_ts`` one hour before ingestion."""
    schema = "name STRING, ingest_time TIMESTAMP, hour_ts TIMESTAMP"
    return lambda **hours: create_local_dataframe(
        spark, [(name, at(hour), at(hour - 1)) for name, hour in hours.items()], schema
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "things", Layout(INGEST_DATE, dated_by="ingest_time"))


def names(df):
    return sorted(row.name for row in df.collect())


def test_returns_only_rows_after_watermark(loads):
    first = arrivals(RawSnapshot(loads(a=0)), None)
    second = arrivals(RawSnapshot(loads(a=0, b=1)), first.mark)
    assert (names(first.rows), first.from_scratch) == (["a"], True)
    assert (names(second.rows), second.from_scratch) == (["b"], False)
    assert not arrivals(RawSnapshot(loads(a=0, b=1)), second.mark).days


def test_detects_backdated_load(loads):
    watermark = arrivals(RawSnapshot(loads(a=0, b=24, c=48)), None).mark
    assert names(
        arrivals(RawSnapshot(loads(a=0, b=24, c=48, backdated=25)), watermark).rows
    ) == ["b", "backdated"]


def test_earlier_cutoff_does_not_rewind_watermark(loads):
    watermark = arrivals(RawSnapshot(loads(a=0, b=1)), None).mark
    increment = arrivals(RawSnapshot(loads(a=0, b=1), cutoff=at(1)), watermark)
    assert (increment.behind, increment.days, increment.mark) == (
        True,
        set(),
        watermark,
    )


def test_deleted_source_rows_trigger_full_refresh(loads, caplog):
    watermark = arrivals(RawSnapshot(loads(a=0, future=9000)), None).mark
    increment = arrivals(RawSnapshot(loads(a=0, b=1)), watermark)
    assert (names(increment.rows), increment.from_scratch) == (["a", "b"], True)
    assert "rebuilding" in caplog.text


def test_unchanged_partitions_are_pruned(table, loads):
    table.append(loads(a=0, b=24, c=48))
    watermark = arrivals(RawSnapshot(table.read()), None, about="hour_ts").mark
    table.append(loads(backdated=25, d=72))
    # Deliberately corrupt this partition so that any attempt to read it fails.
    for path in Path(table.location()).glob(f"{INGEST_DATE}={at(0).date()}/*.parquet"):
        path.write_bytes(b"not Parquet")

    increment = arrivals(RawSnapshot(table.read()), watermark, about="hour_ts")
    assert names(increment.rows) == ["b", "backdated", "d"]
    assert re.search(
        rf"PartitionFilters: \[.*{INGEST_DATE}", get_physical_plan(increment.rows)
    )
    assert names(increment.all_about("hour_ts", {at(48).date(), at(72).date()})) == [
        "c",
        "d",
    ]
    assert names(increment.raw.until(at(50))) == ["b", "backdated", "c"]


def test_cutoff_within_partition_defers_remaining_rows(table, loads):
    table.append(loads(a=-24, b=0, c=2, d=24))
    first = arrivals(RawSnapshot(table.read(), cutoff=at(1)), None)
    second = arrivals(RawSnapshot(table.read()), first.mark)
    assert (names(first.rows), names(second.rows), second.from_scratch) == (
        ["a", "b"],
        ["c", "d"],
        False,
    )


def test_partition_rewrite_with_same_row_count_triggers_full_refresh(table, loads):
    table.overwrite(loads(wrong=0))
    watermark = arrivals(RawSnapshot(table.read()), None).mark
    table.overwrite(loads(right=0))
    assert arrivals(RawSnapshot(table.read()), watermark).from_scratch
