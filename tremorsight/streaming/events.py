"""Streaming jobs for the earthquake feed."""

import functools
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremorsight.frames import cached
from tremorsight.functions.hours import whole_seconds_between
from tremorsight.plans.layouts import BY_EVENT_MONTH, BY_INGEST_MONTH
from tremorsight.plans.stage.event_updates import absorb_revisions
from tremorsight.plans.stage.events import canonical_columns
from tremorsight.registry import job
from tremorsight.sources.feed import feature_rows, parse_snapshots
from tremorsight.sources.tables import SCHEMAS, stream_table
from tremorsight.streaming.runner import (
    MicroBatch,
    OutputTable,
    run_available_now,
    foreach_batch_writer,
)
from tremorsight.warehouse import Layout, Warehouse
from tremorsight.warehouse.incremental import merge
from tremorsight.warehouse.loading import LOADED

log = logging.getLogger(__name__)

LIVE_EVENTS = OutputTable(
    "stage", "live_events", SCHEMAS["seismic_events"], BY_EVENT_MONTH
)
EVENTS_WITHOUT_ID = OutputTable(
    "raw",
    "events_without_id",
    f"{SCHEMAS['seismic_events']}, batch_no BIGINT",
    BY_INGEST_MONTH,
)
NOTICES = OutputTable(
    "stage",
    "feed_notices",
    "event_id STRING, updated_time TIMESTAMP, first_seen TIMESTAMP, n_polls BIGINT, magnitude DOUBLE",
    Layout(
        "updated_month", dated_by="updated_time", monthly=True, cluster_by=("event_id",)
    ),
)
UNREADABLE_POLLS = OutputTable(
    "raw",
    "unreadable_polls",
    "snapshot_id BIGINT, ingest_time TIMESTAMP, batch_no BIGINT",
    BY_INGEST_MONTH,
)


def stream_events(raw_events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert a stream of raw events into a table of latest revisions, quarantining rows with a null ``event_id``."""
    events_table = LIVE_EVENTS.table(warehouse)
    quarantine_table = EVENTS_WITHOUT_ID.table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        batch.set_aside(quarantine_table, batch.rows.filter(F.col("event_id").isNull()))
        absorb_revisions(events_table, batch.rows.filter(F.col("event_id").isNotNull()))

    return foreach_batch_writer(
        raw_events, warehouse.checkpoint(LIVE_EVENTS.name), process_batch
    )


def stream_feed_notices(snapshots: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate a stream of overlapping polls into one notice per earthquake and revision.

    Each poll belongs to exactly one batch, so a revision's distinct poll counts can be summed across batches.
    """
    notices_table = NOTICES.table(warehouse)
    quarantine_table = UNREADABLE_POLLS.table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(notices_table):
            return
        with cached(parse_snapshots(batch.rows)) as polls:
            unreadable_polls = polls.filter(F.col("outcome") != LOADED)
            if n_unreadable := unreadable_polls.count():
                log.warning(
                    "%d polls are unreadable; they are listed in %s",
                    n_unreadable,
                    quarantine_table.path,
                )
                batch.set_aside(
                    quarantine_table,
                    unreadable_polls.select(
                        "snapshot_id", F.col("fetched_at").alias("ingest_time")
                    ),
                )
            revisions = feature_rows(polls).dropna(subset=["event_id", "updated_time"])
            batch_notices = _aggregate_notices(
                revisions,
                first_seen="ingest_time",
                n_polls=F.count_distinct("snapshot_id"),
            )
            combine_notices = functools.partial(
                _aggregate_notices, first_seen="first_seen", n_polls=F.sum("n_polls")
            )
            merge(notices_table, batch_notices, combine_notices, batch.progress)

    return foreach_batch_writer(
        snapshots, warehouse.checkpoint(NOTICES.name), process_batch
    )


def _aggregate_notices(rows: DataFrame, first_seen: str, n_polls: Column) -> DataFrame:
    return rows.groupBy("event_id", "updated_time").agg(
        F.min(first_seen).alias("first_seen"),
        n_polls.alias("n_polls"),
        F.max("magnitude").alias("magnitude"),
    )


@job
def stream_latest_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available raw events and return the latest revision of each earthquake.

    Late rows are never dropped: revisions are ranked by their update time, regardless of arrival order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        stream_events(stream_table(spark, data_dir, "seismic_events"), warehouse)
    )
    return canonical_columns(LIVE_EVENTS.read(warehouse))


@job
def stream_feed_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available feed polls and return each distinct revision with the delay until it was first seen."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        stream_feed_notices(stream_table(spark, data_dir, "feed_snapshots"), warehouse)
    )
    return NOTICES.read(warehouse).withColumn(
        "delay_seconds", whole_seconds_between("updated_time", "first_seen")
    )
