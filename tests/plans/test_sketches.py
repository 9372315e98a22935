"""Tests that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from tests.rows import NOON, make_dump_row
from tests.support import assert_same_rows, collect_by_key, run_sql
from tremorsight.plain_sql import with_definitions
from tremorsight.plans.analysis.sketches import (
    approx_distinct_articles,
    approx_heavy_titles,
    approx_view_quantiles,
    approx_window_breadth,
)

parametrize_large_and_edge_cases = pytest.mark.parametrize("data", ["large", "awkward"])


def query_reference_rows(data_dir, query):
    return run_sql(data_dir, with_definitions(query)).to_pylist()


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@parametrize_large_and_edge_cases
def test_distinct_articles(spark, folders, data):
    actual = collect_by_key(
        approx_distinct_articles(spark, folders[data]), "project", "view_date"
    )
    expected = query_reference_rows(
        folders[data],
        """SELECT project, view_date, count(*) AS n_rows, count(DISTINCT article) AS n_articles
           FROM dump_pageviews GROUP BY project, ROLLUP (view_date)""",
    )
    assert len(actual) == len(expected)
    for group in expected:
        row = actual[group["project"], group["view_date"]]
        assert row["n_rows"] == group["n_rows"] and is_within_tolerance(
            row["approx_articles"], group["n_articles"]
        )


def test_distinct_estimate_ignores_duplicates_and_row_order(spark, tables):
    rows = [
        make_dump_row(f"{size} titles", f"T{n}", NOON, 1)
        for size in (5, 900, 2000, 30_000)
        for n in range(size)
    ]
    original, with_duplicates = (
        approx_distinct_articles(spark, tables(dump_pageviews=batch))
        .drop("n_rows")
        .toArrow()
        for batch in (rows, rows[::-1])
    )
    assert_same_rows(with_duplicates, original)


@parametrize_large_and_edge_cases
def test_window_breadth(spark, folders, data):
    actual = collect_by_key(approx_window_breadth(spark, folders[data]), "event_id")
    hourly_pages = query_reference_rows(
        folders[data],
        "SELECT hour_ts, list(hash(project, article)) AS pages FROM raw_dump GROUP BY 1",
    )
    for event in query_reference_rows(
        folders[data], "SELECT * FROM quakes WHERE event_time IS NOT NULL"
    ):
        window = [
            hour
            for hour in hourly_pages
            if event["window_start"] <= hour["hour_ts"] <= event["window_end"]
        ]
        row = actual.pop(event["event_id"], None)
        assert bool(row) == bool(window)
        for period, is_baseline in (
            {"baseline": True, "response": False}.items() if window else ()
        ):
            page_lists = [
                hour["pages"]
                for hour in window
                if (hour["hour_ts"] <= event["baseline_end"]) == is_baseline
            ]
            assert row[f"{period}_hours"] == len(page_lists)
            assert (
                is_within_tolerance(
                    row[f"{period}_pages"], len(set().union(*page_lists))
                )
                if page_lists
                else row[f"{period}_pages"] == 0
            )
    assert not actual


@parametrize_large_and_edge_cases
def test_view_quantiles(spark, folders, data):
    actual = collect_by_key(approx_view_quantiles(spark, folders[data]), "project")
    expected = query_reference_rows(
        folders[data],
        "SELECT project, list(views) AS views FROM counts GROUP BY project",
    )
    assert len(actual) == len(expected)
    for group in expected:
        row = actual[group["project"]]
        views = np.array(group["views"])
        assert (row["n_counts"], row["max_views"]) == (len(views), views.max())
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in views
            assert (
                np.mean(views < row[column]) - 0.002
                <= quantile
                <= np.mean(views <= row[column]) + 0.002
            )


@parametrize_large_and_edge_cases
def test_heavy_hitter_titles(spark, folders, data):
    actual = collect_by_key(
        approx_heavy_titles(spark, folders[data]), "view_date", "article"
    )
    exact_totals = query_reference_rows(
        folders[data],
        """SELECT view_date, article, sum(views)::BIGINT AS views,
                  (sum(sum(views)) OVER (PARTITION BY view_date))::BIGINT AS day_views
           FROM dump_pageviews WHERE views > 0 GROUP BY view_date, article""",
    )
    for exact in exact_totals:
        share = exact["views"] / exact["day_views"]
        if row := actual.pop((exact["view_date"], exact["article"]), None):
            assert share >= 0.004 and row["day_views"] == exact["day_views"]
            assert (
                0 <= exact["views"] - row["approx_views"] <= 0.001 * exact["day_views"]
            )
        else:
            assert share < 0.005
    assert not actual
