"""Quarantine malformed dump lines that a load would silently drop."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small
from tremorsight.registry import job
from tremorsight.sources.dumps import parse_file_hour, parse_lines
from tremorsight.sources.tables import read_table
from tremorsight.warehouse import Layout, Warehouse

log = logging.getLogger(__name__)


@job
def dump_line_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write malformed landed lines to a quarantine table, along with their rejection reasons.

    Each line is stored with its occurrence count in the file, hex-encoded because it may not be valid text.
    Counts per file and reason go to a separate table, to identify which files to refetch.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "dump_lines")
    # Validate the file name once per file rather than once per line.
    file_hours = lines.groupBy("file_name").agg(
        parse_file_hour("file_name").alias("hour")
    )
    reason = (
        F.when(F.col("hour").isNull(), "bad_file_name")
        .when(F.col("is_short"), "too_few_fields")
        .when(F.col("views").isNull(), "bad_views")
    )
    malformed = (
        parse_lines(lines.join(broadcast_if_small(file_hours), "file_name"))
        .filter(reason.isNotNull())
        .groupBy("file_name", F.hex("line").alias("line_hex"), reason.alias("reason"))
        .agg(F.count("*").alias("n_lines"))
    )
    quarantined = warehouse.table(
        "raw", "dump_line_quarantine", Layout(cluster_by=("file_name",))
    ).save(malformed)
    counts_table = warehouse.table("raw", "dump_line_quarantine_counts")
    counts_table.overwrite(
        quarantined.groupBy("file_name", "reason").agg(
            F.sum("n_lines").alias("n_lines")
        )
    )
    log.info(
        "The numbers of malformed lines per file and reason are in %s",
        counts_table.path,
    )
    return quarantined
