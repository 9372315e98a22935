"""Tests for data quality checks, audits and reports. The malformed requests are synthetic test data."""

import itertools
import re

import pytest

from tests.rows import NOON, at, make_dump_row, view
from tests.support import collect_records
from tremorsight.plans.quality.audits import dump_load_audit
from tremorsight.plans.quality.fetches import api_fetch_audit


def test_load_audit_flags_low_volume_missing_and_reloaded_hours(spark, tables):
    titles_by_hour = {0: "ABCDE", 1: "AB", 3: "ABC", 4: "ABC"}
    rows = [
        make_dump_row("de", title, at(hour), 1)
        for hour, titles in titles_by_hour.items()
        for title in titles
    ]
    rows.append(make_dump_row("de", "A", at(3), 1, ingested_at=at(4)))
    audit = (
        dump_load_audit(spark, tables(dump_pageviews=rows))
        .orderBy("hour_ts")
        .toArrow()
        .to_pydict()
    )
    assert audit["status"] == ["ok", "thin", "missing", "repeated", "ok"]
    assert audit["n_partial_loads"] == [0, 0, 0, 1, 0]


def test_fetch_audit_excludes_malformed_requests(spark, tables):
    malformed_requests = ["{", "{}", '{"start": "2025031500", "end": "2025031524"}']
    rows = [
        view("A", NOON, 1),
        *[view("B", NOON, 1, request_params=request) for request in malformed_requests],
    ]
    (fetch,) = collect_records(api_fetch_audit(spark, tables(api_pageviews=rows)))
    assert (fetch["article"], fetch["hours_requested"], fetch["hours_returned"]) == (
        "A",
        25,
        1,
    )
