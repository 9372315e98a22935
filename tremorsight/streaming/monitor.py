"""Streaming metrics for ingestion volume and latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremorsight.frames import cached, union_all
from tremorsight.functions.columns import floor_div
from tremorsight.functions.hours import (
    SECONDS_PER_HOUR,
    hour_of,
    hour_to_timestamp,
    whole_seconds_between,
)
from tremorsight.registry import job
from tremorsight.sources.tables import DATA_TIME_COLUMNS, stream_table
from tremorsight.streaming.runner import (
    MicroBatch,
    OutputTable,
    run_available_now,
    foreach_batch_writer,
)
from tremorsight.streaming.scores import LATENESS_HOURS
from tremorsight.warehouse import Layout, Warehouse
from tremorsight.warehouse.incremental import merge

LOAD_METRICS = OutputTable(
    "mart",
    "load_figures",
    "source_table STRING, window_start TIMESTAMP, n_rows BIGINT, n_late BIGINT, n_timed BIGINT, "
    "total_delay_seconds DECIMAL(38,0), max_delay_seconds BIGINT",
    Layout("window_month", dated_by="window_start", monthly=True),
)


def stream_load_metrics(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    window_hours: int = 6,
    lateness_hours: int = LATENESS_HOURS,
) -> DataStreamWriter:
    """Maintain row counts and ingestion delay metrics per raw table and ingest-time window.

    Each batch's metrics are merged into the stored totals, so every row is counted regardless of load order.
    """
    ingest_delays = union_all(
        df.select(
            F.lit(name).alias("source_table"),
            hour_to_timestamp(
                floor_div(hour_of("ingest_time"), window_hours) * window_hours
            ).alias("window_start"),
            whole_seconds_between(DATA_TIME_COLUMNS[name], "ingest_time").alias(
                "delay"
            ),
        )
        for name, df in sources.items()
    )
    delay = F.col("delay")
    row_metrics = ingest_delays.withColumns(
        {
            "n_rows": F.lit(1),
            "n_late": F.when(delay > lateness_hours * SECONDS_PER_HOUR, 1).otherwise(0),
            "n_timed": delay.isNotNull().cast("int"),
            "total_delay_seconds": delay.cast("decimal(38,0)"),
            "max_delay_seconds": delay,
        }
    )
    metrics_table = LOAD_METRICS.table(warehouse)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(metrics_table):
            with cached(_aggregate_metrics(batch.rows)) as batch_metrics:
                merge(metrics_table, batch_metrics, _aggregate_metrics, batch.progress)

    return foreach_batch_writer(
        row_metrics, warehouse.checkpoint(LOAD_METRICS.name), process_batch
    )


def _aggregate_metrics(figures: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_late", "n_timed", "total_delay_seconds")
    ]
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return figures.groupBy("source_table", "window_start").agg(*sums, max_delay)


@job
def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    window_hours: int = 6,
) -> DataFrame:
    """Process all available rows of both raw streams and return row counts and delays per source and window."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        stream_load_metrics(
            {name: stream_table(spark, data_dir, name) for name in DATA_TIME_COLUMNS},
            warehouse,
            window_hours,
        )
    )
    mean_delay = F.try_divide(
        F.col("total_delay_seconds").cast("double"), "n_timed"
    ).alias("avg_delay_seconds")
    metrics = LOAD_METRICS.read(warehouse)
    return metrics.select(
        "source_table",
        "window_start",
        "n_rows",
        "n_late",
        mean_delay,
        "max_delay_seconds",
    )
