"""Dry-run, audit and generate manifests."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import (
    broadcast_if_small,
    materialize,
    collect_distinct_dates,
    repartition_distinct,
    join_summary,
)
from tremorsight.functions.hours import (
    is_in_dates,
    format_instant,
    hour_of,
    parse_instant,
)
from tremorsight.operators.events import get_timed_events
from tremorsight.operators.pageviews import get_loaded_hours
from tremorsight.registry import job
from tremorsight.session import unique_name
from tremorsight.sources.dumps import (
    parse_file_date,
    file_name_for_hour,
    filter_landed_lines,
    line_outcome,
    parse_lines,
    format_file_name,
)
from tremorsight.sources.manifests import parse_manifests, filter_usable_manifests
from tremorsight.sources.tables import read_table
from tremorsight.warehouse import Warehouse

log = logging.getLogger(__name__)

DUMP_BASE_URL = "https://dumps.example/hourly/"

# Maps each line outcome to its count column in the dry-run output.
_OUTCOME_COUNTS = {
    "short": "n_short",
    "other_project": "n_english",
    "bad_views": "n_bad_views",
    "kept": "n_rows",
}


@job
def dump_ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load of each manifest, returning file counts and line counts by outcome.

    Nothing is written. Each file is parsed once, even if several manifests list it. Manifests that a load
    would reject have ``accepted`` set to false and null counts.
    """
    manifests = parse_manifests(read_table(spark, data_dir, "manifests"))
    manifests = manifests.withColumn("accepted", F.col("rejection").isNull())
    files_to_load = F.when(F.col("accepted"), F.array_distinct("files"))
    listed_files = manifests.select(
        "manifest_name", "accepted", F.explode_outer(files_to_load).alias("file_name")
    )

    lines = parse_lines(
        filter_landed_lines(read_table(spark, data_dir, "dump_lines"), listed_files)
    )
    file_stats = (
        lines.select("file_name", line_outcome())
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(name)
                for outcome, name in _OUTCOME_COUNTS.items()
            ],
        )
    )
    count_exprs = {
        "n_files": F.count("file_name"),
        "n_missing": F.count("file_name") - F.count("n_lines"),
        **{
            name: F.zeroifnull(F.sum(name))
            for name in ("n_lines", *_OUTCOME_COUNTS.values())
        },
    }
    return (
        listed_files.join(file_stats, "file_name", "left")
        .groupBy("manifest_name", "accepted")
        .agg(
            *[
                F.when(F.col("accepted"), expr).alias(name)
                for name, expr in count_exprs.items()
            ]
        )
    )


@job
def manifest_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each manifest's file list against the files expected for its event time and window.

    Returns one row per manifest and expected or listed file, with the number of times it is listed and its
    landed line and loaded row counts. This exposes omitted, duplicate and unexpected files.
    """
    has_window = (
        F.col("event_time").isNotNull()
        & (F.col("pre_hours") >= 0)
        & (F.col("post_hours") >= 0)
    )
    manifests = filter_usable_manifests(
        read_table(spark, data_dir, "manifests"), has_window
    )
    event_hour = hour_of("event_time")
    hours = F.explode(
        F.sequence(event_hour - F.col("pre_hours"), event_hour + F.col("post_hours"))
    )
    expected_files = manifests.select("manifest_name", hours.alias("hour")).select(
        "manifest_name",
        file_name_for_hour("hour").alias("file_name"),
        F.lit(True).alias("expected"),
    )
    listed_files = manifests.select(
        "manifest_name", F.explode(F.array_compact("files")), F.lit(False)
    )
    files = materialize(
        expected_files.union(listed_files)
        .groupBy("manifest_name", "file_name")
        .agg(
            F.bool_or("expected").alias("expected"),
            F.count_if(~F.col("expected")).alias("times_listed"),
        )
    )

    landed_counts = (
        read_table(spark, data_dir, "dump_lines")
        .groupBy("file_name")
        .agg(F.count("*").alias("landed"))
    )
    file_dates = collect_distinct_dates(files, parse_file_date("file_name"))
    loaded_counts = (
        read_table(spark, data_dir, "dump_pageviews")
        .filter(
            is_in_dates("view_date", file_dates) & F.col("view_hour").between(0, 99)
        )
        .groupBy("view_date", "view_hour")
        .agg(F.count("*").alias("loaded"))
        .select(format_file_name("view_date", "view_hour").alias("file_name"), "loaded")
    )
    return (
        files.join(landed_counts, "file_name", "left")
        .join(loaded_counts, "file_name", "left")
        .select(
            *files.columns,
            F.zeroifnull("landed").alias("n_landed_lines"),
            F.zeroifnull("loaded").alias("n_loaded_rows"),
        )
    )


def event_manifests(
    raw_events: DataFrame,
    dump_pageviews: DataFrame,
    pre_hours: int,
    post_hours: int,
    base_url: str,
) -> DataFrame:
    """Build one manifest row per event, with a column for each JSON field plus ``files_to_load``."""
    events = get_timed_events(raw_events, "magnitude")
    event_hour = F.col("event_hour")
    hours = F.explode(F.sequence(event_hour - pre_hours, event_hour + post_hours))
    loaded_hours = broadcast_if_small(
        get_loaded_hours(dump_pageviews).withColumn("loaded", F.lit(True))
    )

    def collect_file_names(hour: Column) -> Column:
        return F.transform(
            F.sort_array(F.collect_list(hour)), lambda h: file_name_for_hour(h)
        )

    file_lists = (
        repartition_distinct(events.select("event_hour"))
        .withColumn("hour", hours)
        .join(loaded_hours, "hour", "left")
        .groupBy("event_hour")
        .agg(
            collect_file_names(F.col("hour")).alias("files"),
            collect_file_names(F.when(F.col("loaded").isNull(), F.col("hour"))).alias(
                "files_to_load"
            ),
        )
    )
    event_struct = F.struct(
        F.col("event_id").alias("name"),
        "magnitude",
        format_instant("event_time").alias("event_time_utc"),
    )
    return join_summary(events, file_lists, ["event_hour"]).select(
        event_struct.alias("event"),
        F.struct(
            F.lit(pre_hours).alias("pre_hours"), F.lit(post_hours).alias("post_hours")
        ).alias("window"),
        F.lit(base_url).alias("base_url"),
        "files",
        "files_to_load",
    )


@job
def manifests_for_events(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pre_hours: int = 6,
    post_hours: int = 24,
    base_url: str = DUMP_BASE_URL,
) -> DataFrame:
    """Write a manifest for each earthquake and report which of its files are not yet loaded.

    The manifests are written as JSON Lines to a new folder in the stage layer, using the schema that
    the dump loader expects.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_events = read_table(spark, data_dir, "seismic_events")
    dump_pageviews = read_table(spark, data_dir, "dump_pageviews")
    manifests = event_manifests(
        raw_events, dump_pageviews, pre_hours, post_hours, base_url
    )
    path = warehouse.path("stage", unique_name("event_manifests"))
    manifests.write.json(path, ignoreNullFields=False)
    log.info("The manifests are in %s", path)
    saved_manifests = spark.read.schema(manifests.schema).json(path)
    return saved_manifests.select(
        F.col("event.name").alias("event_id"),
        parse_instant(F.col("event.event_time_utc")).alias("event_time"),
        "event.magnitude",
        "files",
        "files_to_load",
    )
