"""Tests that incrementally refreshed tables match a full build despite failures or data changes between runs."""

import functools
from datetime import date

import pytest

from tests.rows import at, make_dump_row, hourly, view
from tests.stops import FailingWarehouse
from tests.support import assert_same_rows, submit_test_cases
from tremorsight.plans.mart.rollups import pageviews_daily_rollup
from tremorsight.registry import all_jobs
from tremorsight.warehouse import Warehouse
from tremorsight.warehouse.incremental import rewritten_partitions


def get_table_versions(warehouse):
    return {(name, table.version()) for (_, name), table in warehouse.tables().items()}


@pytest.fixture(scope="module")
def after_stops(request, spark, folders, tmp_path_factory):
    root = tmp_path_factory.mktemp("stopped")

    def run_with_failures(job_name):
        failing_warehouse = FailingWarehouse(spark, str(root / job_name))
        warehouse = Warehouse(spark, str(root / job_name))
        refresh = functools.partial(all_jobs()[job_name], spark, folders["awkward"])
        failing_warehouse.finish(lambda: refresh(failing_warehouse))
        recovered_versions = get_table_versions(warehouse)
        return (
            failing_warehouse,
            refresh(warehouse),
            {table for table, _ in get_table_versions(warehouse) - recovered_versions},
        )

    return submit_test_cases(request, run_with_failures)


@pytest.mark.parametrize("build", [pageviews_daily_rollup])
def test_rebuilding_changed_partitions_matches_full_build(
    spark, tables, warehouse, build
):
    initial_rows = [make_dump_row("en.pedia", "A", at(hour), 1) for hour in (0, 24, 48)]
    build(
        spark,
        tables(dump_pageviews=initial_rows, api_pageviews=hourly("A", 11, [5, 6])),
        warehouse,
    )
    data_dir = tables(
        dump_pageviews=[
            make_dump_row("en.pedia", "A", at(hour), 2, ingested_at=at(99))
            for hour in (0, 72)
        ]
    )
    changed_dates = [at(0).date(), at(72).date()]
    build(spark, data_dir, warehouse, changed_dates)

    (table,) = [
        table
        for (_, name), table in warehouse.tables().items()
        if name == build.__name__
    ]
    full_build_df = build(spark, data_dir)
    assert rewritten_partitions(table, 1) == set(changed_dates)
    assert_same_rows(table.read().select(*full_build_df.columns), full_build_df)
