"""Tests that compaction rewrites a table's files without changing its data."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import at, dump_file_name, make_dump_row, make_dataframe, write_dumps
from tests.stops import SimulatedCrash, FailingWarehouse
from tests.support import assert_same_rows, list_files_recursive, run_sql
from tremorsight.plans.ingest.dumps import load_folder
from tremorsight.plans.ingest.lifecycle import dump_table_compaction
from tremorsight.sources.tables import get_or_create_raw_table
from tremorsight.warehouse import ConcurrentWriteError
from tremorsight.warehouse.compaction import compact

TODAY, TOMORROW = at(0).date(), at(24).date()


def load(table, hour, articles):
    rows = [
        make_dump_row("de.pedia", article, at(hour), views)
        for views, article in enumerate(articles)
    ]
    table.append(make_dataframe(table.spark, "dump_pageviews", rows))


def test_compacted_files_have_non_overlapping_key_ranges(warehouse):
    table = get_or_create_raw_table(warehouse, "dump_pageviews")
    for hour in (0, 1, 2, 24):
        load(
            table,
            hour,
            [f"{letter}{number}" for letter in "Aaé" for number in range(200)]
            + ["Hot"] * 600,
        )
    rows_before = table.read().toArrow()
    files_before = table.data_files()

    assert compact(table, target_file_bytes=sum(files_before[TODAY].values()) // 4) == [
        TODAY
    ]
    assert_same_rows(table.read(), rows_before)
    assert table.data_files()[TOMORROW] == files_before[TOMORROW]
    paths = Path(table.path, table.partition_folders()[TODAY]).glob("*.parquet")
    articles_per_file = sorted(
        pq.read_table(path, partitioning=None)["article"].to_pylist() for path in paths
    )
    assert len(articles_per_file) > 2 and max(map(len, articles_per_file)) < 1800
    assert list(itertools.chain(*articles_per_file)) == sorted(
        itertools.chain(*articles_per_file)
    )

    files_after = list_files_recursive(table.path)
    assert compact(table) == [] and list_files_recursive(table.path) == files_after


def test_loads_and_sql_queries_work_after_compaction(spark, warehouse, tmp_path):
    def write_and_load_dumps(*hours):
        files = {
            dump_file_name(at(hour)): [b"de.pedia Beben %d 0" % hour] for hour in hours
        }
        return load_folder(write_dumps(tmp_path / "dumps", files), warehouse)

    write_and_load_dumps(0)
    write_and_load_dumps(1)
    warehouse.register()
    table = get_or_create_raw_table(warehouse, "dump_pageviews")
    assert compact(table) == [TODAY]
    assert table.unused_folders(keep_versions=1) == [
        f"{table.location()}/view_date={TODAY}"
    ]
    assert len(write_and_load_dumps(2, 24).already_loaded) == 2
    for df in (table.read(), spark.table(f"{warehouse.prefix}raw.dump_pageviews")):
        assert sorted(row.views for row in df.collect()) == [0, 1, 2, 24]
    assert compact(table) == [TODAY]


def test_crash_or_concurrent_append_causes_no_data_loss(spark, warehouse):
    table = get_or_create_raw_table(warehouse, "dump_pageviews")
    load(table, 0, "AB")
    load(table, 1, "AB")
    with pytest.raises(SimulatedCrash):
        compact(
            get_or_create_raw_table(
                FailingWarehouse(spark, warehouse.root), "dump_pageviews"
            )
        )
    stale_files = table.data_files()
    stale_df = table.read()
    load(table, 2, "AB")
    with pytest.raises(ConcurrentWriteError):
        table.rearrange(stale_files, [stale_df], table.version())
    assert table.read().count() == 6


def test_compaction_job_writes_one_file_per_day_and_preserves_rows(spark, folders):
    expected_sql = """SELECT view_date, count(*) AS n_rows, count(DISTINCT (project, article)) AS n_pages,
                         count(DISTINCT (view_hour, ingested_at)) AS n_loads, sum(views)::BIGINT AS total_views,
                         count(DISTINCT hour(timezone('UTC', ingested_at)) // 6) AS files_before,
                         1::BIGINT AS files_after
                  FROM dump_pageviews GROUP BY ALL"""
    assert_same_rows(
        dump_table_compaction(spark, folders["awkward"]),
        run_sql(folders["awkward"], expected_sql),
    )
