"""Create, drop, reset and compact the raw dump table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import create_local_dataframe
from tremorsight.functions.hours import HOURS_PER_DAY, hour_of, hour_of_day
from tremorsight.plans.ingest.dumps import DUMP_TABLE
from tremorsight.registry import job
from tremorsight.session import unique_name
from tremorsight.sources.tables import get_or_create_raw_table, read_table
from tremorsight.warehouse import Table, Warehouse
from tremorsight.warehouse.compaction import TARGET_FILE_BYTES, compact

_HOURS_PER_LOAD = 6


def create_table(
    warehouse: Warehouse, layer: str = "raw", name: str = DUMP_TABLE
) -> Table:
    """Create the table if it does not exist, partitioned by day and clustered by project and article."""
    table = get_or_create_raw_table(warehouse, DUMP_TABLE, name, layer)
    table.register(warehouse.sql_name(layer, name))
    return table


def drop_table(
    warehouse: Warehouse, layer: str = "raw", name: str = DUMP_TABLE
) -> None:
    """Drop the table and its load ledger if they exist."""
    warehouse.table(layer, name).drop()


def reset_table(
    warehouse: Warehouse, layer: str = "raw", name: str = DUMP_TABLE
) -> Table:
    """Drop the table and recreate it empty."""
    drop_table(warehouse, layer, name)
    return create_table(warehouse, layer, name)


@job
def dump_table_reset(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Test a rebuild on a copy of the raw dump table: create, load, create again, reset, reload.

    Returns one row per phase with the table's size after that phase. Creating again must preserve existing
    rows, a reset must empty the table, and the reload must match the initial load.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pageviews = read_table(spark, data_dir, DUMP_TABLE)
    name = unique_name(f"{DUMP_TABLE}_rehearsal")
    phase_stats = []

    def record_stats(phase: str, table: Table) -> None:
        stats = table.read().agg(
            F.count("*"), F.count_distinct("view_date"), F.zeroifnull(F.sum("views"))
        )
        phase_stats.append((len(phase_stats) + 1, phase, *stats.first()))

    table = create_table(warehouse, name=name)
    record_stats("create", table)
    table.append(pageviews)
    record_stats("load", table)
    record_stats("create_again", create_table(warehouse, name=name))
    record_stats("reset", reset_table(warehouse, name=name))
    table.append(pageviews)
    record_stats("reload", table)
    return create_local_dataframe(
        spark,
        phase_stats,
        "phase_no INT, phase STRING, n_rows BIGINT, n_dates BIGINT, total_views BIGINT",
    )


@job
def dump_table_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Test compaction on a copy of the raw dump table that is loaded in four appends.

    Returns daily statistics for the compacted table, with file counts before and after compaction.
    """
    table = get_or_create_raw_table(
        warehouse or Warehouse.scratch(spark),
        DUMP_TABLE,
        unique_name(f"{DUMP_TABLE}_rehearsal"),
    )
    pageviews = read_table(spark, data_dir, DUMP_TABLE)
    ingest_hour = hour_of_day(hour_of("ingested_at"))
    for start_hour in range(0, HOURS_PER_DAY, _HOURS_PER_LOAD):
        table.append(
            pageviews.filter(
                ingest_hour.between(start_hour, start_hour + _HOURS_PER_LOAD - 1)
            )
        )
    files_before = table.data_files()
    compact(table, target_file_bytes)
    file_counts = [
        (day, len(files_before[day]), len(files))
        for day, files in table.data_files().items()
    ]
    daily_stats = (
        table.read()
        .groupBy("view_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("project", "article").alias("n_pages"),
            F.count_distinct("view_hour", "ingested_at").alias("n_loads"),
            F.sum("views").alias("total_views"),
        )
    )
    file_counts_df = create_local_dataframe(
        spark, file_counts, "view_date DATE, files_before BIGINT, files_after BIGINT"
    )
    return daily_stats.join(file_counts_df, "view_date")
