"""Earthquake scores from a page view stream, either updated continuously or emitted once at window close."""

import itertools
import time
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremorsight.frames import (
    broadcast_if_small,
    cached,
    materialize,
    collect_distinct_dates,
    join_summary,
)
from tremorsight.functions.hours import (
    SECONDS_PER_HOUR,
    hour_to_date,
    hour_of,
    hour_to_timestamp,
)
from tremorsight.operators.events import get_latest_revisions, get_timed_events
from tremorsight.operators.pageviews import filter_human_traffic
from tremorsight.operators.spikes import (
    SCORE_COLUMNS,
    has_min_hours,
    score_on_totals,
    run_spike_test,
)
from tremorsight.operators.windows import (
    HALF_WINDOW_HOURS,
    SLOT_KEY,
    filter_events_covering_hours,
    window_end_hour,
    window_hours,
    with_slot,
)
from tremorsight.plans.layouts import BY_EVENT_MONTH, BY_HOUR_MONTH, BY_INGEST_MONTH
from tremorsight.registry import job
from tremorsight.sources.tables import (
    SCHEMAS,
    get_raw_snapshot,
    read_table,
    stream_table,
)
from tremorsight.streaming.runner import (
    MicroBatch,
    OutputTable,
    run_available_now,
    foreach_batch_writer,
)
from tremorsight.warehouse import Layout, Table, Warehouse
from tremorsight.warehouse.arrivals import RawSnapshot, arrivals
from tremorsight.warehouse.incremental import merge, upsert

_SCORE_SCHEMA = (
    "baseline_hours BIGINT, response_hours BIGINT, baseline_avg DOUBLE, spike_threshold DOUBLE, "
    "peak_views BIGINT, spike_detected BOOLEAN"
)

LIVE_SCORES = OutputTable(
    "mart",
    "live_event_scores",
    f"event_id STRING, event_time TIMESTAMP, {_SCORE_SCHEMA}",
    BY_EVENT_MONTH,
)
FINAL_SCORES = OutputTable(
    "mart",
    "final_event_scores",
    f"event_id STRING, event_time TIMESTAMP, closed_at TIMESTAMP, {_SCORE_SCHEMA}, data_completeness_flag BOOLEAN",
    BY_EVENT_MONTH,
)
LATE_ROWS = OutputTable(
    "raw",
    "late_pageviews",
    f"{SCHEMAS['api_pageviews']}, deadline TIMESTAMP, batch_no BIGINT",
    BY_INGEST_MONTH,
)
PREMATURE_ROWS = OutputTable(
    "raw",
    "premature_pageviews",
    f"{SCHEMAS['api_pageviews']}, batch_no BIGINT",
    BY_INGEST_MONTH,
)
OPEN_EVENTS = OutputTable(
    "stage", "events_with_open_windows", SCHEMAS["seismic_events"], Layout()
)

# Articles are fetched roughly daily with a two-hour lag, so 36 hours of allowed lateness covers a regular fetch.
LATENESS_HOURS = 36
# A larger jump in ingest time is more likely to be clock skew than recovery from an outage.
MAX_CLOCK_STEP_HOURS = 7 * 24


def _sum_views(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop("views").columns).agg(F.sum("views").alias("views"))


def _filter_non_null_human_views(pageviews: DataFrame) -> DataFrame:
    return filter_human_traffic(pageviews).filter(F.col("views").isNotNull())


def stream_live_scores(
    pageviews: DataFrame, raw_events: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain known earthquakes' scores by adding each batch to the hourly totals and rescoring affected events."""
    totals_table = warehouse.table("stage", "live_hour_totals", BY_HOUR_MONTH)
    scores_table = LIVE_SCORES.table(warehouse)
    events = materialize(get_timed_events(raw_events))

    def process_batch(batch: MicroBatch) -> None:
        with cached(_sum_views(batch.rows)) as batch_totals:
            if batch.is_new_to(totals_table):
                merge(totals_table, batch_totals, _sum_views, batch.progress)
            affected_events = filter_events_covering_hours(events, batch_totals)
            updated_scores = score_on_totals(
                affected_events, totals_table.read().select("hour", "views")
            )
            upsert(
                scores_table,
                updated_scores.select("event_id", "event_time", *SCORE_COLUMNS),
                "event_id",
                affected_events,
            )

    view_counts = _filter_non_null_human_views(pageviews).select(
        "hour", "hour_ts", "views"
    )
    return foreach_batch_writer(
        view_counts, warehouse.checkpoint(LIVE_SCORES.name), process_batch
    )


def stream_final_scores(
    pageviews: DataFrame,
    read_events: Callable[[], RawSnapshot],
    warehouse: Warehouse,
    lateness_hours: int = LATENESS_HOURS,
) -> DataStreamWriter:
    """Emit each earthquake's score once, when its window closes, and route late rows to a side output.

    The stream clock is the latest plausible ``ingest_time`` so far, so a replay matches the live run.
    A window closes when the clock is ``lateness_hours`` past the end of its last hour. Its score includes
    the rows ingested before then and is immutable. A row that is late for any window containing its hour
    is written to ``LATE_ROWS``, but still contributes to open windows. A row timestamped ahead of the clock
    does not close any window and is recorded in ``PREMATURE_ROWS``.

    ``read_events`` returns a current snapshot of the raw events. An earthquake that arrives after its window
    has closed is scored in the next batch. Each batch reads the open windows and the affected monthly
    partitions. If there are new raw events, it also reads those and the IDs that are already scored.
    """
    arrivals_table = warehouse.table("stage", "live_hour_arrivals", BY_HOUR_MONTH)
    outputs = (FINAL_SCORES, LATE_ROWS, PREMATURE_ROWS, OPEN_EVENTS)
    scores_table, late_table, premature_table, open_events_table = (
        output.table(warehouse) for output in outputs
    )
    closing_hour = window_end_hour() + 1 + lateness_hours

    def process_batch(batch: MicroBatch) -> None:
        # The open events table stores the clock and is written last, so a replayed batch starts from the same state.
        if not batch.is_new_to(open_events_table):
            return
        state = open_events_table.progress()
        new_events = arrivals(read_events(), state.get("events"))
        unscored_events = new_events.rows.dropna(subset="event_id").join(
            scores_table.read(), "event_id", "left_anti"
        )
        candidate_events = (
            unscored_events
            if new_events.from_scratch
            else unscored_events.unionByName(OPEN_EVENTS.read(warehouse))
        )
        events = with_slot(materialize(get_latest_revisions(candidate_events)))
        batch_totals = materialize(
            _sum_views(batch.rows.select("hour", "hour_ts", "arrival", "views"))
        )
        arrival_hours = {
            *state.get("arrivals", ()),
            *(hour for (hour,) in batch_totals.select("arrival").distinct().collect()),
        }
        clock_hour = _latest_plausible_hour(arrival_hours)

        if batch.is_new_to(arrivals_table):
            merge(arrivals_table, batch_totals, _sum_views, batch.progress)
        windows = events.select(*SLOT_KEY).union(
            with_slot(
                _read_window_partitions(scores_table, batch_totals, "hour")
            ).select(*SLOT_KEY)
        )
        batch.set_aside(
            late_table,
            _find_late_rows(batch.rows, windows, closing_hour, state.get("clock")),
        )
        pending_hours = sorted(
            hour for hour in arrival_hours if clock_hour is None or hour >= clock_hour
        )
        if premature_hours := [hour for hour in pending_hours if hour != clock_hour]:
            batch.set_aside(
                premature_table,
                batch.rows.filter(F.col("arrival").isin(premature_hours)).drop(
                    "hour", "arrival"
                ),
            )

        is_closed = F.coalesce(closing_hour <= F.lit(clock_hour), F.lit(False))
        closed_events = events.filter(is_closed)
        events_to_score = materialize(
            closed_events.join(
                _read_window_partitions(scores_table, closed_events, "event_hour"),
                "event_id",
                "left_anti",
            )
        )
        if not events_to_score.isEmpty():
            final_scores = _compute_final_scores(
                events_to_score,
                _read_window_partitions(arrivals_table, events_to_score, "event_hour"),
                closing_hour,
            )
            merge(scores_table, materialize(final_scores), lambda rows: rows)
        state = {
            **batch.progress,
            "events": new_events.mark,
            "clock": clock_hour,
            "arrivals": pending_hours,
        }
        open_events_table.overwrite(events.filter(~is_closed).drop(*SLOT_KEY), state)

    views_with_arrival = _filter_non_null_human_views(pageviews).withColumn(
        "arrival", hour_of("ingest_time")
    )
    return foreach_batch_writer(
        views_with_arrival, warehouse.checkpoint(FINAL_SCORES.name), process_batch
    )


def _latest_plausible_hour(arrival_hours: Collection[int]) -> int | None:
    """Return the latest non-future hour that is the first or within ``MAX_CLOCK_STEP_HOURS`` of its predecessor.

    After a real outage, the jump is accepted once a second fetch confirms it.
    """
    hours = sorted(
        hour for hour in arrival_hours if hour * SECONDS_PER_HOUR <= time.time()
    )
    plausible_hours = [
        later
        for earlier, later in itertools.pairwise(hours)
        if later - earlier <= MAX_CLOCK_STEP_HOURS
    ]
    return max([*hours[:1], *plausible_hours], default=None)


def _read_window_partitions(
    table: Table, rows: DataFrame, hour_column: str
) -> DataFrame:
    """Read the monthly partitions of ``table`` that are within half a window of the hours in ``rows``."""
    window_bounds = F.explode(
        F.array(
            F.col(hour_column) - HALF_WINDOW_HOURS,
            F.col(hour_column) + HALF_WINDOW_HOURS,
        )
    )
    days = collect_distinct_dates(
        rows.select(window_bounds.alias("hour")), hour_to_date("hour")
    )
    return table.read({day.replace(day=1) for day in days})


def _find_late_rows(
    rows: DataFrame, events: DataFrame, closing_hour: Column, clock_hour: int | None
) -> DataFrame:
    """Return rows that missed their ``deadline``, the earliest closing time of any window containing their hour."""
    deadlines = (
        window_hours(events).groupBy("hour").agg(F.min(closing_hour).alias("deadline"))
    )
    return (
        rows.join(broadcast_if_small(deadlines), "hour")
        .filter(F.greatest("arrival", F.lit(clock_hour)) >= F.col("deadline"))
        .withColumn("deadline", hour_to_timestamp("deadline"))
        .drop("hour", "arrival")
    )


def _compute_final_scores(
    events: DataFrame, views_by_arrival: DataFrame, closing_hour: Column
) -> DataFrame:
    """Score events using on-time views. Those lacking baseline or response hours get nulls, so they still close."""
    on_time_views = (
        window_hours(events)
        .hint("merge")
        .join(views_by_arrival, "hour")
        .filter(F.col("arrival") < closing_hour)
        .groupBy(*SLOT_KEY, "hour")
        .agg(F.sum("views").alias("views"))
    )
    return join_summary(events, run_spike_test(on_time_views), SLOT_KEY, "left").select(
        "event_id",
        "event_time",
        hour_to_timestamp(closing_hour).alias("closed_at"),
        *SCORE_COLUMNS,
        F.coalesce(has_min_hours(), F.lit(False)).alias("data_completeness_flag"),
    )


@job
def stream_event_window_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available API rows and return each earthquake's score. Late rows are never dropped."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_events = read_table(spark, data_dir, "seismic_events")
    run_available_now(
        stream_live_scores(
            stream_table(spark, data_dir, "api_pageviews"), raw_events, warehouse
        )
    )
    return LIVE_SCORES.read(warehouse).drop("event_time")


@job
def stream_closed_window_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    lateness_hours: int = LATENESS_HOURS,
) -> DataFrame:
    """Process all available API rows and return the final score of every earthquake whose window has closed."""
    warehouse = warehouse or Warehouse.scratch(spark)
    pageviews = stream_table(spark, data_dir, "api_pageviews")
    run_available_now(
        stream_final_scores(
            pageviews,
            lambda: get_raw_snapshot(spark, data_dir, "seismic_events"),
            warehouse,
            lateness_hours,
        )
    )
    return FINAL_SCORES.read(warehouse)
