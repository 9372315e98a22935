"""Tests that streaming results are independent of micro-batch boundaries and crash points."""

import bisect
import functools
from collections import Counter

import pytest

from tests.awkward import generate_edge_case_tables
from tests.rows import (
    NOON,
    at,
    dump_file_name,
    hourly,
    quake,
    make_snapshot,
    view,
    write_dumps,
    write_tables,
)
from tests.stops import FailingWarehouse
from tests.support import (
    assert_same_rows,
    collect_by_key,
    list_files_recursive,
    collect_records,
    run_sql,
    submit_test_cases,
)
from tremorsight.plain_sql import load_statements
from tremorsight.plans.ingest.feed import seismic_feed_ingest
from tremorsight.registry import all_jobs
from tremorsight.sources.tables import get_or_create_raw_table
from tremorsight.streaming.attention import stream_spike_alerts
from tremorsight.streaming.dumps import follow_dumps, summarise_dump_load
from tremorsight.streaming.events import EVENTS_WITHOUT_ID, stream_latest_events
from tremorsight.streaming.monitor import stream_load_monitor
from tremorsight.streaming.runner import MicroBatch, run_available_now
from tremorsight.streaming.scores import (
    LATE_ROWS,
    OPEN_EVENTS,
    PREMATURE_ROWS,
    stream_closed_window_scores,
)

STREAMED_TABLES = {
    "stream_region_event_join": ["seismic_events", "api_pageviews"],
    "stream_spike_alerts": ["api_pageviews"],
    "stream_hourly_attention": ["api_pageviews"],
    "stream_event_window_scores": ["api_pageviews"],
    "stream_closed_window_scores": ["api_pageviews"],
    "stream_latest_events": ["seismic_events"],
    "stream_feed_changes": ["feed_snapshots"],
    "stream_load_monitor": ["seismic_events", "api_pageviews"],
}
# This stream closes windows by ingest time, so its batches must be in that order. The others get unordered rows.
ORDER_SENSITIVE_STREAMS = {"stream_closed_window_scores"}
N_BATCHES = 3


def get_micro_batch(name, rows, batch_id):
    if name in ORDER_SENSITIVE_STREAMS:
        return [
            row
            for row in rows
            if bisect.bisect([at(-50), at(200)], row["ingest_time"]) == batch_id
        ]
    return rows[batch_id::N_BATCHES]


@pytest.fixture(scope="module")
def after_stops(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    input_tables = generate_edge_case_tables()

    def run_with_crashes(name):
        streamed_tables = STREAMED_TABLES[name]
        folder = root / name / "data"
        data_dir = write_tables(
            folder,
            **{
                table: rows
                for table, rows in input_tables.items()
                if table not in streamed_tables
            },
        )
        warehouse = FailingWarehouse(spark, str(root / name / "warehouse"))
        run_stream = functools.partial(all_jobs()[name], spark, data_dir, warehouse)
        for batch_id in range(N_BATCHES):
            write_tables(
                folder,
                **{
                    table: get_micro_batch(name, input_tables[table], batch_id)
                    for table in streamed_tables
                },
            )
            warehouse.finish(run_stream)
        # A restart without new files must be a no-op: any write would trigger a simulated crash.
        return len(warehouse.stops), run_stream()

    return submit_test_cases(request, run_with_crashes)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_is_exactly_once_with_crash_at_every_commit(after_stops, folders, name):
    n_crashes, result = after_stops(name=name)
    assert n_crashes >= N_BATCHES
    assert_same_rows(result, run_sql(folders["awkward"], load_statements()[name]))


def test_rows_without_an_id_are_quarantined_once(spark, tables, tmp_path):
    warehouse = FailingWarehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        data_dir = tables(
            seismic_events=[quake(None, NOON), quake(None, NOON), quake("a", NOON)]
        )
        warehouse.finish(
            functools.partial(stream_latest_events, spark, data_dir, warehouse)
        )
    assert Counter(
        row.batch_no for row in EVENTS_WITHOUT_ID.read(warehouse).collect()
    ) == {0: 2, 1: 2}


def test_alert_is_retracted_when_late_data_widens_baseline(spark, tables, warehouse):
    data_dir = tables(
        api_pageviews=[
            row
            for article in "AB"
            for row in hourly(article, -60, [10, 12] * 30 + [50])
        ]
    )
    assert collect_by_key(
        stream_spike_alerts(spark, data_dir, warehouse), "article"
    ).keys() == {"A", "B"}
    tables(api_pageviews=[view("A", at(-72), 400, ingest_time=at(500))])
    assert collect_by_key(
        stream_spike_alerts(spark, data_dir, warehouse), "article"
    ).keys() == {"B"}


def test_closed_window_score_is_final_and_late_rows_are_quarantined(
    spark, tables, warehouse
):
    def ingest_and_get_peaks(*rows):
        scores_df = stream_closed_window_scores(
            spark, tables(api_pageviews=rows), warehouse, lateness_hours=10
        )
        return [row.peak_views for row in scores_df.collect()]

    tables(seismic_events=[quake("a", NOON)])
    assert (
        ingest_and_get_peaks(
            *hourly("A", -2, [1, 3, 2]), view("A", at(72), 7, ingest_time=at(82.9))
        )
        == []
    )
    assert ingest_and_get_peaks(view("A", at(80), 1, ingest_time=at(83))) == [7]
    assert ingest_and_get_peaks(view("A", at(5), 99, ingest_time=at(30))) == [7]
    assert [
        (row["views"], row["deadline"])
        for row in collect_records(LATE_ROWS.read(warehouse))
    ] == [(99, at(83))]


def test_single_future_dated_row_does_not_close_windows(spark, tables, warehouse):
    def ingest_and_get_peaks(*rows):
        scores_df = stream_closed_window_scores(
            spark, tables(api_pageviews=rows), warehouse, lateness_hours=10
        )
        return [row.peak_views for row in scores_df.collect()]

    tables(seismic_events=[quake("a", NOON), quake("later", at(50))])
    assert (
        ingest_and_get_peaks(
            *hourly("A", -2, [1, 3, 2]), view("A", at(1), 4, ingest_time=at(8760))
        )
        == []
    )
    assert ingest_and_get_peaks(
        view("A", at(5), 99, ingest_time=at(30)),
        view("A", at(80), 1, ingest_time=at(83)),
    ) == [99]
    assert [row.views for row in PREMATURE_ROWS.read(warehouse).collect()] == [4]
    assert [row.event_id for row in OPEN_EVENTS.read(warehouse).collect()] == ["later"]


def test_monitor_counts_loads_backdated_by_months(spark, tables, warehouse):
    stream_load_monitor(
        spark,
        tables(api_pageviews=[view("A", at(2399), 1, ingest_time=at(2400))]),
        warehouse,
    )
    for _ in range(2):
        data_dir = tables(api_pageviews=hourly("A", -39, [1] * 5, ingest_time=NOON))
        metrics = collect_by_key(
            stream_load_monitor(spark, data_dir, warehouse), "window_start"
        )
    counts = {start: (row["n_rows"], row["n_late"]) for start, row in metrics.items()}
    assert counts == {at(2400): (1, 0), NOON: (10, 6)}
    assert (metrics[NOON]["avg_delay_seconds"], metrics[NOON]["max_delay_seconds"]) == (
        37 * 3600,
        39 * 3600,
    )


def test_accumulating_table_rejects_batch_from_different_checkpoint(spark, warehouse):
    table = warehouse.table("stage", "sums")
    table.overwrite(spark.range(1), MicroBatch(None, 4, "first").progress)
    assert [
        MicroBatch(None, batch_id, "first").is_new_to(table) for batch_id in (4, 5)
    ] == [False, True]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        MicroBatch(None, 0, "second").is_new_to(table)


def test_stream_reads_rows_appended_by_batch_loader(spark, tables, warehouse):
    get_or_create_raw_table(warehouse, "seismic_events")
    assert stream_latest_events(spark, f"{warehouse.root}/raw", warehouse).isEmpty()
    for snapshot_id, event_id in enumerate("ab"):
        snapshot = make_snapshot(
            snapshot_id, at(30 * snapshot_id), [quake(event_id, NOON)]
        )
        seismic_feed_ingest(spark, tables(feed_snapshots=[snapshot]), warehouse)
        assert (
            stream_latest_events(spark, f"{warehouse.root}/raw", warehouse).count()
            == snapshot_id + 1
        )


def test_each_new_dump_file_is_loaded_exactly_once(spark, tmp_path, caplog):
    folder = tmp_path / "dumps"
    warehouse = FailingWarehouse(spark, str(tmp_path / "warehouse"))

    def write_and_load_dumps(*file_names):
        write_dumps(
            folder,
            dict.fromkeys(
                file_names, [b"de.pedia Beben 3 0"] * 2 + [b"en.pedia Quake 1 0"]
            ),
        )
        warehouse.finish(
            lambda: run_available_now(
                follow_dumps(str(folder), warehouse, files_per_batch=2)
            )
        )
        summary_df = summarise_dump_load(
            warehouse.table("raw", "dump_pageviews").read()
        )
        return {
            row.view_hour: (row.n_rows, row.n_articles, row.total_views)
            for row in summary_df.collect()
        }

    assert write_and_load_dumps(
        dump_file_name(at(1)), dump_file_name(at(2)), "stray file.gz"
    ) == dict.fromkeys([13, 14], (2, 1, 6))
    assert "stray file.gz" in caplog.text
    assert write_and_load_dumps(dump_file_name(at(0))) == dict.fromkeys(
        [12, 13, 14], (2, 1, 6)
    )
    files_before = list_files_recursive(f"{warehouse.root}/raw")
    write_and_load_dumps()
    assert list_files_recursive(f"{warehouse.root}/raw") == files_before
    warehouse.table("raw", "dump_pageviews").drop()
    assert write_and_load_dumps() == dict.fromkeys([12, 13, 14], (2, 1, 6))
