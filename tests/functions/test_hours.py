"""Tests for hour and date arithmetic, formatting and parsing."""

from datetime import date

from pyspark.sql import functions as F

from tests.rows import NOON, at
from tests.support import evaluate
from tremorsight.functions.hours import (
    format_hour,
    format_instant,
    hour_of,
    parse_hour,
    parse_instant,
    parse_utc,
    utc_date,
    whole_hours_between,
    whole_seconds_between,
)

NOON_HOUR = int(NOON.timestamp()) // 3600


def test_hour_bucket_includes_start_and_excludes_end(spark):
    timestamps = [
        at(0),
        at(1, microseconds=-1),
        at(1),
        at(0, microseconds=-1),
        parse_utc("1969-12-31 23:59:59.5"),
        None,
    ]
    expected = [NOON_HOUR, NOON_HOUR, NOON_HOUR + 1, NOON_HOUR - 1, -1, None]
    assert evaluate(spark, hour_of, "TIMESTAMP", timestamps) == expected


def test_whole_hours_are_truncated_toward_zero_and_whole_seconds_are_floored(spark):
    timestamps = [at(-1.5), at(-1), at(-0.5), at(0.5), at(1.5)]
    assert evaluate(
        spark,
        lambda end: whole_hours_between(F.lit(NOON), end),
        "TIMESTAMP",
        timestamps,
    ) == [-1, -1, 0, 0, 1]
    timestamps = [at(seconds=-0.5), at(seconds=0.5)]
    assert evaluate(
        spark,
        lambda end: whole_seconds_between(F.lit(NOON), end),
        "TIMESTAMP",
        timestamps,
    ) == [-1, 0]


def test_utc_date_ignores_session_time_zone(spark):
    assert evaluate(spark, utc_date, "TIMESTAMP", [at(11.99), at(12)]) == [
        date(2025, 3, 15),
        date(2025, 3, 16),
    ]


def test_hour_format_round_trips(spark):
    texts = ["2025031500", "2024022923", "1969123123"]
    assert (
        evaluate(spark, lambda text: format_hour(parse_hour(text)), "STRING", texts)
        == texts
    )


def test_parse_hour_returns_null_for_invalid_input(spark):
    texts = [
        "2025031524",
        "2025022900",
        "2025130100",
        "202503151",
        "20250315120",
        "2025031512\n",
        "２025031512",
        "",
    ]
    assert set(evaluate(spark, parse_hour, "STRING", texts)) == {None}


def test_instant_format_round_trips(spark):
    timestamps = [
        at(0),
        at(11, minutes=59, seconds=59, microseconds=1),
        parse_utc("1960-05-22 19:11:14.5"),
    ]
    assert evaluate(spark, format_instant, "TIMESTAMP", timestamps[:1]) == [
        "2025-03-15T12:00:00Z"
    ]
    assert (
        evaluate(
            spark, lambda ts: parse_instant(format_instant(ts)), "TIMESTAMP", timestamps
        )
        == timestamps
    )


def test_parse_instant_defaults_to_utc(spark):
    texts = [
        "2025-03-15T12:00:00",
        "2025-03-15T14:00:00+02:00",
        "2025-03-15",
        "now",
        "2025-02-30T12:00:00Z",
    ]
    assert evaluate(spark, parse_instant, "STRING", texts) == [
        NOON,
        NOON,
        None,
        None,
        None,
    ]
