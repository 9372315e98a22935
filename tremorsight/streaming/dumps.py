"""Streaming ingestion of hourly dump files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremorsight.files import escape_glob
from tremorsight.plans.ingest.dumps import DUMP_TABLE, FILES_PER_COMMIT, DumpLoader
from tremorsight.sources.dumps import DumpFolder, source_file_name
from tremorsight.sources.tables import (
    create_file_stream_reader,
    get_or_create_raw_table,
)
from tremorsight.streaming.runner import MicroBatch, foreach_batch_writer
from tremorsight.warehouse import Warehouse

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def follow_dumps(
    source_dir: str,
    warehouse: Warehouse,
    table_name: str = DUMP_TABLE,
    *,
    projects: Collection[str] | None = None,
    files_per_batch: int = FILES_PER_COMMIT,
) -> DataStreamWriter:
    """Append each new gzip file in ``source_dir`` to the raw dump table, exactly once.

    Each stream record is a file name. Micro-batches go through the batch loader, so streaming and batch
    loads share one ledger and can alternate. Files with invalid names are reported without being opened.
    """
    spark = warehouse.spark
    target_table = get_or_create_raw_table(warehouse, DUMP_TABLE, table_name)
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    files = reader.load(escape_glob(source_dir)).select(source_file_name())

    def process_batch(batch: MicroBatch) -> None:
        loader = DumpLoader(spark, target_table, projects)
        loader.load(
            DumpFolder(spark, source_dir), [name for (name,) in batch.rows.collect()]
        )
        loader.report.log()

    # Store the checkpoint with the table's data so that resetting the table reloads all files.
    return foreach_batch_writer(
        files, f"{target_table.location()}/_checkpoint", process_batch
    )


def summarise_dump_load(dump: DataFrame) -> DataFrame:
    """Return the row count, distinct article count and total views per hour and project of a raw dump table."""
    return dump.groupBy("view_date", "view_hour", "project").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("article").alias("n_articles"),
        F.sum("views").alias("total_views"),
    )
