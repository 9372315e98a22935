"""Tests for planning and sending HTTP requests. The services and their responses are mocked."""

import gzip
import io
import json
from urllib.error import HTTPError

import pytest

from tests.rows import (
    NOON,
    at,
    dump_file_name,
    make_dataframe,
    manifest,
    quake,
    response,
    make_snapshot,
)
from tests.support import collect_by_key, collect_records
from tremorsight.functions.hours import parse_utc
from tremorsight.plans.ingest.api import api_response_ingest, plan_requests
from tremorsight.plans.ingest.dumps import load_manifests
from tremorsight.plans.ingest.feed import seismic_feed_ingest
from tremorsight.plans.ingest.fetching import fetch_pageviews, poll_feeds
from tremorsight.sources.tables import read_table
from tremorsight.sources.web import WebClient


def make_mock_client(responses_by_url):
    """Create a client that serves bodies and error statuses from a dictionary, without network access."""

    class MockWebClient(WebClient):
        def open(self, url, method="GET"):
            mock_response = responses_by_url.get(url, 404)
            mock_response = (
                mock_response.pop(0)
                if isinstance(mock_response, list)
                else mock_response
            )
            if isinstance(mock_response, int):
                raise (
                    HTTPError(url, mock_response, "made up", None, None)
                    if mock_response
                    else TimeoutError()
                )
            return io.BytesIO(mock_response if method == "GET" else b"")

    return MockWebClient(pause_seconds=0)


def test_request_covers_last_published_day(spark):
    articles_df = make_dataframe(
        spark, "tracked_articles", [{"article": "a b*~", "added_at": None}] * 2
    )
    (request,) = collect_records(
        plan_requests(articles_df, parse_utc("2025-03-01 01:59:59"))
    )
    assert request["url"].endswith(
        "/en.pedia/all-access/user/a%20b%2A~/hourly/2025022723/2025022823"
    )
    assert json.loads(request["request_params"]) == {
        "start": "2025022723",
        "end": "2025022823",
        "article": "a b*~",
    }


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        ([429, 0, b"ok"], (200, "ok")),
        ([404, b"ok"], (404, None)),
        ([503] * 3, (503, None)),
        ([0] * 3, (0, None)),
    ],
)
def test_client_retries_only_transient_errors(answers, expected):
    assert make_mock_client({"page": answers}).ask("page") == expected


def test_client_reads_url(tmp_path):
    (tmp_path / "page").write_text("Téhu", encoding="utf-8")
    assert WebClient(pause_seconds=0).ask((tmp_path / "page").as_uri()) == (200, "Téhu")


def test_planned_requests_are_fetched_landed_and_loaded(spark, tmp_path):
    articles_df = make_dataframe(
        spark,
        "tracked_articles",
        [{"article": name, "added_at": None} for name in ("Valdoria", "Gone")],
    )
    requests_df = plan_requests(articles_df, at(26))
    url = collect_by_key(requests_df, "article")["Valdoria"]["url"]
    client = make_mock_client(
        {url: response(0, "Valdoria", 0, [3, 4])["body"].encode()}
    )
    for _ in range(2):
        assert fetch_pageviews(requests_df, str(tmp_path), client=client) == {
            "n_calls": 2,
            "n_failed": 1,
        }
    assert (
        len(
            collect_by_key(
                read_table(spark, str(tmp_path), "api_responses"), "response_id"
            )
        )
        == 4
    )
    assert sorted(
        row.views for row in api_response_ingest(spark, str(tmp_path)).collect()
    ) == [3, 3, 4, 4]


def test_feed_snapshots_are_landed_and_loaded(spark, tmp_path):
    client = make_mock_client(
        {
            "feed/1": make_snapshot(0, NOON, [quake("a", NOON)])["body"].encode(),
            "feed/2": 500,
        }
    )
    assert poll_feeds(spark, str(tmp_path), ["feed/1", "feed/2"], client) == {
        "n_calls": 2,
        "n_failed": 1,
    }
    assert [
        row.event_id for row in seismic_feed_ingest(spark, str(tmp_path)).collect()
    ] == ["a"]


def test_streams_dump_files_from_manifest_base_url(spark, warehouse):
    available_file = dump_file_name(at(0))
    missing_file = dump_file_name(at(1))
    client = make_mock_client(
        {
            f"https://dumps.example/hourly/{available_file}": gzip.compress(
                b"de.pedia Beben 3 0\nen.pedia Q 1"
            )
        }
    )
    report = load_manifests(
        make_dataframe(
            spark, "manifests", [manifest("m", [available_file, missing_file])]
        ),
        warehouse,
        client=client,
    )
    assert (report.loaded_files, report.missing_files) == (
        [available_file],
        [missing_file],
    )
    assert [
        row.article for row in warehouse.table("raw", "dump_pageviews").read().collect()
    ] == ["Beben"]
