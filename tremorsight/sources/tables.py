"""Input tables and their declared schemas.

A data directory stores each table as ``<name>.parquet``, either a file or a directory. A warehouse's
raw layer is also a valid data directory, so every job can run on the loaders' output.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tremorsight.files import Folder, escape_glob
from tremorsight.warehouse import Layout, Table, Warehouse
from tremorsight.warehouse.arrivals import INGEST_DATE, RawSnapshot
from tremorsight.warehouse.catalog import register_folder

SCHEMAS = {
    "dump_pageviews": (
        "project STRING, article STRING, views BIGINT, view_date DATE, view_hour BIGINT, "
        "ingested_at TIMESTAMP"
    ),
    "seismic_events": (
        "event_id STRING, event_time TIMESTAMP, updated_time TIMESTAMP, ingest_time TIMESTAMP, "
        "latitude DOUBLE, longitude DOUBLE, depth_km DOUBLE, magnitude DOUBLE, magnitude_type STRING, "
        "place_description STRING, status STRING, raw_payload STRING"
    ),
    "api_pageviews": (
        "project STRING, article STRING, hour_ts TIMESTAMP, views BIGINT, agent STRING, access STRING, "
        "ingest_time TIMESTAMP, request_params STRING, response_complete BOOLEAN, raw_payload STRING"
    ),
    "dump_lines": "file_name STRING, line BINARY",
    "manifests": "manifest_name STRING, body STRING",
    "feed_snapshots": "snapshot_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "api_responses": (
        "response_id BIGINT, article STRING, start_hour STRING, end_hour STRING, fetched_at TIMESTAMP, "
        "http_status INT, body STRING"
    ),
    "tracked_articles": "article STRING, added_at TIMESTAMP",
}

RAW_LAYOUTS = {
    "dump_pageviews": Layout("view_date", cluster_by=("project", "article")),
    "seismic_events": Layout(
        INGEST_DATE, dated_by="ingest_time", cluster_by=("event_id",)
    ),
    "api_pageviews": Layout(
        INGEST_DATE, dated_by="ingest_time", cluster_by=("hour_ts", "article")
    ),
}

# The event-time column of each fetched table, as opposed to its ingest time.
DATA_TIME_COLUMNS = {"seismic_events": "updated_time", "api_pageviews": "hour_ts"}

# The lineage column of each raw table, which identifies a row's source file or document.
LINEAGE_COLUMNS = {
    "dump_pageviews": "file_name STRING",
    "seismic_events": "snapshot_id BIGINT",
    "api_pageviews": "response_id BIGINT",
}


def get_table_columns(name: str) -> list[str]:
    """Return the declared column names of an input table."""
    return StructType.fromDDL(SCHEMAS[name]).names


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists in the data directory."""
    return (
        Folder(spark, data_dir).has(f"{name}.parquet")
        or _find_warehouse_table(spark, data_dir, name) is not None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if warehouse_table := _find_warehouse_table(spark, data_dir, name):
        return warehouse_table.read().select(*get_table_columns(name))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_dump(spark: SparkSession, data_dir: str, days: Collection[date]) -> DataFrame:
    """Read the raw dump rows for the given days, or all rows if ``days`` is empty."""
    dump = read_table(spark, data_dir, "dump_pageviews")
    return dump.filter(F.col("view_date").isin(sorted(days))) if days else dump


def get_raw_snapshot(
    spark: SparkSession, data_dir: str, name: str, cutoff: datetime | None = None
) -> RawSnapshot:
    """Return a snapshot of a fetched raw table as of ingest time ``cutoff``, or its current state if None."""
    if warehouse_table := _find_warehouse_table(spark, data_dir, name):
        return RawSnapshot(
            warehouse_table.read().select(*get_table_columns(name), INGEST_DATE), cutoff
        )
    return RawSnapshot(read_table(spark, data_dir, name), cutoff)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark skips files over a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an append-only input table as a file stream, with its declared schema."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    warehouse_table = _find_warehouse_table(spark, data_dir, name)
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = (
        f"{escape_glob(warehouse_table.location())}/*=*"
        if warehouse_table
        else f"{escape_glob(data_dir)}/{{{name}}}.parquet"
    )
    return reader.option("recursiveFileLookup", True).parquet(pattern)


def register_table(
    spark: SparkSession, data_dir: str, name: str, sql_name: str
) -> None:
    """Register an input table in the catalog as an external table, so that permanent views can read it."""
    if warehouse_table := _find_warehouse_table(spark, data_dir, name):
        warehouse_table.register(sql_name)
        return
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    register_folder(spark, sql_name, folder.uri())
    if any("=" in entry for entry in folder.names()):
        spark.catalog.recoverPartitions(sql_name)


def get_or_create_raw_table(
    warehouse: Warehouse, kind: str, name: str | None = None, layer: str = "raw"
) -> Table:
    """Return the table that loads of ``kind`` append to, creating it if needed. ``name`` defaults to ``kind``."""
    table = warehouse.table(layer, name or kind, RAW_LAYOUTS[kind])
    table.create(f"{SCHEMAS[kind]}, {LINEAGE_COLUMNS[kind]}")
    return table


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    table = Table(spark, f"{data_dir}/{name}")
    return table if table.exists() else None
