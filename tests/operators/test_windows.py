"""Tests for event window boundaries and the split between baseline and response hours."""

import itertools
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import at, make_dataframe
from tests.support import collect_records
from tremorsight.frames import create_local_dataframe
from tremorsight.functions.hours import hour_of
from tremorsight.operators.events import build_event_windows
from tremorsight.operators.windows import (
    ARTICLE_SLOT_KEY,
    align_articles,
    align_totals,
    get_article_slots,
    filter_events_covering_hours,
    join_scores_to_events,
    hours_from_event,
    in_baseline,
    with_slot,
)

HOUR = timedelta(hours=1)


def make_events(spark, event_times):
    df = create_local_dataframe(
        spark, enumerate(event_times), "event_id INT, event_time TIMESTAMP"
    )
    return with_slot(df).withColumn("article", F.lit("Valdoria"))


def make_hourly_series(spark, hours, articles=("Valdoria",)):
    df = create_local_dataframe(
        spark,
        itertools.product(articles, map(at, hours)),
        "article STRING, hour_ts TIMESTAMP",
    )
    return df.withColumn("hour", hour_of("hour_ts"))


@pytest.mark.parametrize(
    ("event_time", "offsets", "n_baseline"),
    [
        (at(0), [*range(-72, 73)], 72),
        (at(0, microseconds=1), [*range(-71, 1), *range(72)], 71),
    ],
)
def test_window_has_145_hours_only_for_event_on_hour_boundary(
    spark, event_time, offsets, n_baseline
):
    aligned_df = align_totals(
        make_events(spark, [event_time]), make_hourly_series(spark, range(-99, 99))
    )
    assert [
        offset
        for (offset,) in aligned_df.orderBy("hour").select(hours_from_event()).collect()
    ] == offsets
    assert aligned_df.filter(in_baseline()).count() == n_baseline


@pytest.mark.parametrize("after", [6, 72])
def test_slots_join_matching_article_hours_across_block_boundaries(spark, after):
    event_times = [at(hour + fraction) for hour in range(600) for fraction in (0, 0.5)]
    events_df = make_events(spark, event_times)
    hours = range(-50, 640, 3)
    aligned_df = align_articles(
        get_article_slots(events_df),
        make_hourly_series(spark, hours, ["Valdoria", "Other"]),
        after,
    )
    actual = collect_records(
        join_scores_to_events(events_df, aligned_df, ARTICLE_SLOT_KEY).select(
            "event_time", "hour_ts"
        )
    )
    expected = [
        (time, at(hour))
        for time in event_times
        for hour in hours
        if -72 * HOUR <= at(hour) - time <= after * HOUR
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_filter_keeps_only_events_whose_window_contains_hour(spark):
    inside = [at(-72), at(-71.5), at(72)]
    outside = [at(-72, microseconds=-1), at(72, microseconds=1), None]
    matched_df = filter_events_covering_hours(
        make_events(spark, inside + outside), make_hourly_series(spark, [0])
    )
    assert sorted(row["event_time"] for row in collect_records(matched_df)) == inside


def test_rejects_negative_window_size(spark):
    with pytest.raises(ValueError, match="negative"):
        build_event_windows(make_dataframe(spark, "seismic_events", []), -1)
