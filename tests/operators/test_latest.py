"""Tests for latest-revision deduplication, top-k selection and peak-hour aggregation."""

from pyspark.sql import functions as F

from tests.rows import NOON, at, make_dataframe, quake
from tests.support import get_physical_plan, collect_records
from tremorsight.frames import create_local_dataframe
from tremorsight.operators.events import get_latest_revisions
from tremorsight.operators.latest import earliest_peak_hour, top_k


def get_latest_record(spark, *rows):
    (latest,) = collect_records(
        get_latest_revisions(make_dataframe(spark, "seismic_events", rows))
    )
    return latest


def test_late_arriving_stale_revision_is_ignored(spark):
    newer = quake("a", NOON, magnitude=6.1, updated_time=at(2), ingest_time=at(3))
    stale = quake("a", NOON, magnitude=5.8, updated_time=at(1), ingest_time=at(90))
    null_updated_time = quake(
        "a", NOON, magnitude=5.0, updated_time=None, ingest_time=at(99)
    )
    assert get_latest_record(spark, stale, newer, null_updated_time)["magnitude"] == 6.1


def test_ties_are_broken_by_ingest_time_then_payload(spark):
    rows = [quake("a", NOON, magnitude=9.0, ingest_time=at(1))]
    rows += [
        quake("a", NOON, magnitude=magnitude, ingest_time=at(2))
        for magnitude in (2.0, 3.0)
    ]
    assert (
        get_latest_record(spark, *rows)["magnitude"]
        == get_latest_record(spark, *reversed(rows))["magnitude"]
        == 3.0
    )


def test_nulls_in_latest_revision_are_not_filled_from_older_revisions(spark):
    assert (
        get_latest_record(
            spark, quake("a", NOON), quake("a", None, updated_time=at(5))
        )["event_time"]
        is None
    )


def test_null_event_ids_are_deduplicated_as_one_event(spark):
    assert get_latest_record(spark, quake(None, at(0)), quake(None, at(1)))[
        "event_time"
    ] == at(1)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_k(df, ["key"], [F.desc("id")], 2)
    assert {(row.id, row.rank_no) for row in top_df.collect()} == {
        (99, 1),
        (97, 2),
        (98, 1),
        (96, 2),
    }
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_tied_peaks_resolve_to_earliest_hour(spark):
    df = create_local_dataframe(
        spark, [(1, None), (2, 5), (4, 9), (3, 9)], "hour BIGINT, views BIGINT"
    )
    assert df.agg(earliest_peak_hour("views")).first()[0] == 3
