"""Load earthquake feed snapshots into the raw event table."""

from pyspark.sql import DataFrame, SparkSession

from tremorsight.registry import job
from tremorsight.sources.feed import feature_rows, parse_snapshots
from tremorsight.sources.tables import (
    get_table_columns,
    get_or_create_raw_table,
    read_table,
)
from tremorsight.warehouse import Table, Warehouse
from tremorsight.warehouse.loading import DocumentReport, load_documents


def load_feed(snapshots: DataFrame, target: Table) -> DocumentReport:
    """Append one row per feature from each snapshot not yet loaded into ``target``."""
    return load_documents(
        snapshots, "snapshot_id", parse_snapshots, feature_rows, target
    )


@job
def seismic_feed_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the landed GeoJSON snapshots into the raw event table, and return that table.

    The raw layer preserves the feed as received: an earthquake in ten snapshots produces ten rows, each
    with the full feature as its payload. Snapshots with invalid JSON are skipped and reported.
    """
    target = get_or_create_raw_table(
        warehouse or Warehouse.scratch(spark), "seismic_events"
    )
    load_feed(read_table(spark, data_dir, "feed_snapshots"), target)
    return target.read().select(*get_table_columns("seismic_events"))
