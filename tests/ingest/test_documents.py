"""Tests for ingesting feed snapshots and API responses. The malformed bodies are synthetic."""

import functools
import json
from collections import Counter

import pytest

from tests.by_hand import parse_json_array, parse_item_hour
from tests.rows import (
    NOON,
    at,
    make_dataframe,
    quake,
    read_rows,
    response,
    make_snapshot,
    view,
)
from tests.stops import FailingWarehouse
from tests.support import collect_by_key, list_files_recursive, collect_records
from tremorsight.functions.hours import parse_utc
from tremorsight.plans.ingest.api import api_response_ingest, load_responses
from tremorsight.plans.ingest.feed import load_feed, seismic_feed_ingest
from tremorsight.sources.tables import get_or_create_raw_table
from tremorsight.warehouse.loading import DocumentReport, get_ledger


def canonicalize_json(document):
    """Serialise to canonical JSON with sorted keys, treating 1 and 1.0 as the same number."""
    return json.dumps(json.loads(json.dumps(document), parse_int=float), sort_keys=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_ingests_one_row_per_feature_from_valid_snapshots(spark, folders, data):
    rows = collect_records(seismic_feed_ingest(spark, folders[data]))
    snapshots = read_rows(folders[data], "feed_snapshots")
    expected = [
        (snapshot["fetched_at"], canonicalize_json(feature))
        for snapshot in snapshots
        for feature in parse_json_array(snapshot["body"], "features")
    ]
    assert expected
    assert Counter(
        (row["ingest_time"], canonicalize_json(json.loads(row["raw_payload"])))
        for row in rows
    ) == Counter(expected)


def test_event_round_trips_through_feed_ingest(spark, tables):
    original = quake(
        "a",
        at(0, milliseconds=7),
        {"felt": 3},
        place_description='"Téhu"\n',
        ingest_time=at(1),
    )
    (row,) = collect_records(
        seismic_feed_ingest(
            spark, tables(feed_snapshots=[make_snapshot(1, at(1), [original])])
        )
    )
    assert json.loads(row.pop("raw_payload")) == json.loads(original.pop("raw_payload"))
    assert row == original


def test_missing_feature_fields_are_null(spark, tables):
    features = [
        {"id": "bare", "properties": None, "geometry": None},
        {
            "id": "short",
            "properties": {"time": 0, "updated": -1000},
            "geometry": {"coordinates": [20]},
        },
    ]
    snapshot = {
        "snapshot_id": 1,
        "fetched_at": NOON,
        "body": json.dumps({"features": features}),
    }
    rows = collect_by_key(
        seismic_feed_ingest(spark, tables(feed_snapshots=[snapshot])).drop(
            "raw_payload"
        ),
        "event_id",
    )
    non_null_fields = {
        key: {name: value for name, value in row.items() if value is not None}
        for key, row in rows.items()
    }
    assert non_null_fields["bare"] == {"event_id": "bare", "ingest_time": NOON}
    assert non_null_fields["short"] == {
        "event_id": "short",
        "ingest_time": NOON,
        "updated_time": parse_utc("1969-12-31 23:59:59"),
        "longitude": 20.0,
    }


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_ingests_items_with_valid_timestamps_from_successful_responses(
    spark, folders, data
):
    rows = collect_records(api_response_ingest(spark, folders[data]))
    for row in rows:
        row.update(
            {
                name: canonicalize_json(json.loads(row[name]))
                for name in ("request_params", "raw_payload")
            }
        )
    expected = [
        view(
            api_response["article"],
            parse_item_hour(item),
            item.get("views"),
            ingest_time=api_response["fetched_at"],
            request_params=canonicalize_json(
                dict(
                    start=api_response["start_hour"],
                    end=api_response["end_hour"],
                    article=api_response["article"],
                )
            ),
            raw_payload=canonicalize_json(item),
        )
        for api_response in read_rows(folders[data], "api_responses")
        for item in parse_json_array(api_response["body"], "items")
        if api_response["http_status"] == 200 and parse_item_hour(item)
    ]
    assert expected
    assert Counter(tuple(row.items()) for row in rows) == Counter(
        tuple(row.items()) for row in expected
    )


def test_failed_responses_and_bad_items_are_reported_and_recorded_in_ledger(
    spark, warehouse
):
    responses = [
        response(1, "Valdoria", 0, [4, None]),
        response(2, "Valdoria", 0, [4], http_status=429),
        response(
            3,
            "Valdoria",
            0,
            [4],
            body='{"items": [{"timestamp": "2025031512", "views": 4}',
        ),
        response(4, "Valdoria", 0, [], body='{"items": [{"views": 4}]}'),
    ]
    target = get_or_create_raw_table(warehouse, "api_pageviews")
    report = load_responses(make_dataframe(spark, "api_responses", responses), target)
    assert report == DocumentReport(
        {"loaded": 2, "failed": 1, "unreadable": 1}, n_rows=2, n_bad_items=1
    )
    assert (
        collect_by_key(get_ledger(target).read(), "response_id")[3]["outcome"]
        == "unreadable"
    )


def test_empty_feed_succeeds_without_writing_rows(spark, warehouse):
    target = get_or_create_raw_table(warehouse, "seismic_events")
    report = load_feed(
        make_dataframe(spark, "feed_snapshots", [make_snapshot(1, NOON, [])]), target
    )
    assert not report.troubled and target.is_empty()


def test_ingests_snapshots_exactly_once_despite_failure_at_every_commit(
    spark, tables, tmp_path
):
    warehouse = FailingWarehouse(spark, str(tmp_path / "warehouse"))
    event = quake("a", NOON)
    for snapshot_id in (1, 2):
        data_dir = tables(
            feed_snapshots=[make_snapshot(snapshot_id, NOON, [event, event])]
        )
        loaded_df = warehouse.finish(
            functools.partial(seismic_feed_ingest, spark, data_dir, warehouse)
        )
        assert loaded_df.count() == 2 * snapshot_id
    files_before_rerun = list_files_recursive(warehouse.root)
    seismic_feed_ingest(spark, data_dir, warehouse)
    assert list_files_recursive(warehouse.root) == files_before_rerun
