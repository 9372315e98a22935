"""Ingestion audits for gaps, duplicates, late-arriving rows and mismatches between sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize, join_summary, union_all
from tremorsight.functions.hours import (
    hour_to_timestamp,
    utc_date,
    whole_seconds_between,
)
from tremorsight.operators.events import get_events_with_id
from tremorsight.operators.latest import earliest_peak_hour
from tremorsight.operators.pageviews import (
    article_series,
    dump_counts,
    filter_valid_dump_rows,
    filter_human_traffic,
    in_hours,
    get_loaded_hours,
)
from tremorsight.operators.spikes import has_min_hours
from tremorsight.operators.windows import (
    SLOT_KEY,
    window_start_hour,
    in_baseline,
    window_hours,
    with_slot,
)
from tremorsight.registry import job
from tremorsight.sources.api import ENGLISH_PROJECT
from tremorsight.sources.tables import DATA_TIME_COLUMNS, read_table


@job
def dump_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dump hours that were never loaded, loaded more than once or partially loaded by an interrupted run.

    An hour is ``thin`` if it has fewer than half as many pages as the larger of its two adjacent hours.
    """
    dump = filter_valid_dump_rows(read_table(spark, data_dir, "dump_pageviews"))
    hour = F.col("hour")
    n_pages = F.count_distinct("project", "article")
    load_stats = materialize(
        dump.groupBy(hour).agg(
            F.count_distinct("ingested_at").alias("n_loads"),
            F.count("*").alias("n_rows"),
            F.min("ingested_at").alias("first_loaded_at"),
        )
    )
    key_counts = materialize(dump.groupBy(hour).agg(n_pages.alias("n_keys")))
    # A single load contains every page seen for its hour, so only check the few reloaded hours for partial loads.
    reloaded = F.collect_list(F.when(F.col("n_loads") > 1, hour))
    start, end, reloaded = load_stats.agg(
        F.zeroifnull(F.min(hour)), F.zeroifnull(F.max(hour) + 1), reloaded
    ).first()
    partial_loads = (
        dump.filter(in_hours(reloaded))
        .groupBy(hour, "ingested_at")
        .agg(n_pages.alias("load_keys"))
        .join(key_counts, "hour")
        .groupBy(hour)
        .agg(F.count_if(F.col("load_keys") < F.col("n_keys")).alias("n_partial_loads"))
    )
    previous_counts, next_counts = (
        key_counts.select((hour + offset).alias("hour"), F.col("n_keys").alias(name))
        for name, offset in (("keys_before", 1), ("keys_after", -1))
    )

    hours = spark.range(start, end).toDF("hour")
    for metrics in (
        load_stats,
        key_counts,
        partial_loads,
        previous_counts,
        next_counts,
    ):
        hours = hours.join(metrics, "hour", "left")
    status = (
        F.when(F.col("n_loads").isNull(), "missing")
        .when(F.col("n_loads") > 1, "repeated")
        .when(F.col("n_keys") * 2 < F.greatest("keys_before", "keys_after"), "thin")
        .otherwise("ok")
    )
    return hours.select(
        hour_to_timestamp(hour).alias("hour_ts"),
        *[
            F.zeroifnull(name).alias(name)
            for name in ("n_loads", "n_rows", "n_keys", "n_partial_loads")
        ],
        "first_loaded_at",
        status.alias("status"),
    )


@job
def dump_api_reconciliation(
    spark: SparkSession, data_dir: str, project: str = ENGLISH_PROJECT
) -> DataFrame:
    """Reconcile API and dump view counts per article, over the hours that both sources cover."""
    dump = read_table(spark, data_dir, "dump_pageviews")
    counts = dump_counts(dump.filter(F.col("project") == project)).withColumnRenamed(
        "views", "count"
    )
    joined = (
        article_series(read_table(spark, data_dir, "api_pageviews"))
        .join(broadcast_if_small(get_loaded_hours(dump)), "hour", "left_semi")
        .join(counts, ["hour", "article"], "left")
    )
    abs_diff = F.abs(F.col("views") - F.zeroifnull("count"))
    return joined.groupBy("article").agg(
        F.count("*").alias("n_hours"),
        F.count_if(abs_diff == 0).alias("n_equal"),
        F.count_if(F.col("count").isNull() & (F.col("views") != 0)).alias("n_absent"),
        F.sum("views").alias("api_views"),
        F.zeroifnull(F.sum("count")).alias("dump_views"),
        F.max(abs_diff).alias("max_abs_diff"),
        hour_to_timestamp(earliest_peak_hour(F.nullifzero(abs_diff))).alias(
            "worst_hour"
        ),
    )


@job
def event_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each earthquake's window has enough observed hours to be scored.

    Includes events that are missing from the spike table, along with the reason.
    """
    events = with_slot(
        get_events_with_id(read_table(spark, data_dir, "seismic_events"), "event_time")
    )
    observed = (
        filter_human_traffic(read_table(spark, data_dir, "api_pageviews"))
        .select("hour")
        .distinct()
    )
    hours = window_hours(events).join(
        broadcast_if_small(observed.withColumn("seen", F.col("hour"))), "hour", "left"
    )
    last_seen = F.max("seen").over(Window.partitionBy(*SLOT_KEY).orderBy("hour"))
    gap = F.col("gap")
    coverage = (
        hours.withColumn(
            "gap", F.col("hour") - F.coalesce(last_seen, window_start_hour() - 1)
        )
        .groupBy(*SLOT_KEY)
        .agg(
            F.count_if((gap == 0) & in_baseline()).alias("baseline_hours"),
            F.count_if((gap == 0) & ~in_baseline()).alias("response_hours"),
            F.count_if(gap > 0).alias("missing_hours"),
            F.max(gap).alias("longest_gap_hours"),
        )
    )
    no_baseline = F.col("baseline_hours") == 0
    no_response = F.col("response_hours") == 0
    verdict = (
        F.when(F.col("event_time").isNull(), "no_time")
        .when(no_baseline & no_response, "no_hours")
        .when(no_baseline, "no_baseline")
        .when(no_response, "no_response")
        .when(~has_min_hours(), "incomplete")
        .otherwise("complete")
    )
    return (
        join_summary(events, coverage, SLOT_KEY, "left")
        .withColumn("verdict", verdict)
        .drop(*SLOT_KEY, "event_time")
    )


@job
def high_water_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a daily load would skip or reload if it used the data's own timestamps as a high-water mark.

    Rows below the mark would be lost permanently, which is why incremental refreshes use ingest time instead.
    """
    records = union_all(
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source_table"),
            utc_date("ingest_time").alias("load_date"),
            F.col(ts_col).alias("value"),
        )
        for name, ts_col in DATA_TIME_COLUMNS.items()
    )
    load_key = ["source_table", "load_date"]
    value = F.col("value")
    watermark = F.col("high_water")
    prior_days = (
        Window.partitionBy("source_table")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = records.groupBy(*load_key).agg(
        F.max(F.max(value)).over(prior_days).alias("high_water")
    )
    return (
        records.join(broadcast_if_small(watermarks), load_key)
        .groupBy(*load_key, watermark)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(value < watermark).alias("n_below"),
            F.count_if(value == watermark).alias("n_at_mark"),
            whole_seconds_between(
                F.min(F.when(value < watermark, value)), watermark
            ).alias("max_late_seconds"),
        )
    )
