"""Streaming page view jobs: hourly totals, spike alerts, and views of earthquake region articles."""

import math
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremorsight.functions.hours import (
    HOURS_PER_DAY,
    hour_to_date,
    hour_of,
    hour_to_timestamp,
)
from tremorsight.functions.stats import Moments
from tremorsight.functions.text import region_title
from tremorsight.operators.latest import latest_by
from tremorsight.operators.pageviews import API_KEY, filter_human_traffic
from tremorsight.operators.spikes import find_spike_hours
from tremorsight.operators.windows import HALF_WINDOW_HOURS
from tremorsight.plans.layouts import BY_HOUR_DATE, BY_HOUR_MONTH
from tremorsight.registry import job
from tremorsight.sources.tables import stream_table
from tremorsight.streaming.runner import (
    MicroBatch,
    OutputTable,
    run_available_now,
    foreach_batch_writer,
)
from tremorsight.warehouse import Layout, Warehouse
from tremorsight.warehouse.incremental import merge, replace_days

_ARTICLES_BY_DAY = Layout("hour_date", dated_by="hour_ts", cluster_by=("article",))

HOURLY_ATTENTION = OutputTable(
    "mart",
    "live_hourly_attention",
    "project STRING, agent STRING, hour_ts TIMESTAMP, total_views BIGINT, n_articles BIGINT, n_restated BIGINT",
    BY_HOUR_MONTH,
)
ALERTS = OutputTable(
    "mart",
    "spike_alerts",
    "article STRING, hour_ts TIMESTAMP, views BIGINT, baseline_hours BIGINT, baseline_avg DOUBLE, "
    "spike_threshold DOUBLE",
    _ARTICLES_BY_DAY,
)
REGION_MATCHES = OutputTable(
    "mart",
    "region_event_views",
    "event_id STRING, article STRING, hour_ts TIMESTAMP, max_views BIGINT, max_magnitude DOUBLE",
    _ARTICLES_BY_DAY,
)


def follow_hourly_attention(
    pageviews: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain hourly totals from a stream in which hours can be refetched and restated.

    A restatement replaces the previous count, so the latest count of every series is staged and used to
    recompute the totals for the days affected by each batch.
    """
    counts_table = warehouse.table("stage", "live_counts", BY_HOUR_DATE)
    totals_table = HOURLY_ATTENTION.table(warehouse)

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return latest_by(
            df,
            API_KEY,
            ["ingest_time", "views"],
            lowest=F.min("lowest"),
            highest=F.max("highest"),
        )

    def process_batch(batch: MicroBatch) -> None:
        affected_days = merge(counts_table, batch.rows, get_latest_counts)
        hourly_totals = (
            counts_table.read(affected_days)
            .groupBy("project", "agent", "hour_ts")
            .agg(
                F.sum("views").alias("total_views"),
                F.count_distinct("article").alias("n_articles"),
                F.count_if(F.col("lowest") < F.col("highest")).alias("n_restated"),
            )
        )
        replace_days(totals_table, affected_days, hourly_totals)

    views = F.col("views")
    view_counts = pageviews.filter(views.isNotNull()).select(
        *API_KEY, "ingest_time", views
    )
    counts_with_bounds = view_counts.withColumns({"lowest": views, "highest": views})
    return foreach_batch_writer(
        counts_with_bounds, warehouse.checkpoint(HOURLY_ATTENTION.name), process_batch
    )


def _shift_days(days: Collection[date], offsets: range) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in offsets}


def stream_alerts(pageviews: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a table of the hours in which an article's views spike above its trailing baseline.

    A late or restated hour also changes the baselines of the next three days. Those days are recomputed
    for the articles in the batch, which can insert, update or delete alerts.
    """
    series_table = warehouse.table("stage", "live_article_series", _ARTICLES_BY_DAY)
    alerts_table = ALERTS.table(warehouse)
    baseline_days = math.ceil(HALF_WINDOW_HOURS / HOURS_PER_DAY)

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return latest_by(df, ["hour_ts", "article"], ["ingest_time", "views"])

    def process_batch(batch: MicroBatch) -> None:
        affected_days = _shift_days(
            merge(series_table, batch.rows, get_latest_counts), range(baseline_days + 1)
        )
        articles = batch.rows.select("article").distinct()
        history = series_table.read(
            _shift_days(affected_days, range(-baseline_days, 1))
        ).join(articles, "article", "left_semi")
        baseline = Moments.unpack("baseline")
        recomputed_alerts = (
            find_spike_hours(history.withColumn("hour", hour_of("hour_ts")))
            .filter(hour_to_date("hour").isin(list(affected_days)))
            .select(
                "article",
                "hour_ts",
                "views",
                baseline.n.alias("baseline_hours"),
                baseline.mean.alias("baseline_avg"),
                baseline.threshold().alias("spike_threshold"),
            )
        )
        unchanged_alerts = (
            alerts_table.read(affected_days)
            .join(articles, "article", "left_anti")
            .select(*recomputed_alerts.columns)
        )
        alerts_table.replace(affected_days, unchanged_alerts.union(recomputed_alerts))

    view_counts = (
        filter_human_traffic(pageviews)
        .filter(F.col("views").isNotNull())
        .select("hour_ts", "article", "ingest_time", "views")
    )
    return foreach_batch_writer(
        view_counts, warehouse.checkpoint(ALERTS.name), process_batch
    )


def stream_region_matches(
    raw_events: DataFrame,
    pageviews: DataFrame,
    warehouse: Warehouse,
    min_magnitude: float = 4.0,
    window_hours: int = HOURS_PER_DAY,
) -> DataStreamWriter:
    """Join a stream of earthquake reports with a stream of views of their regions' articles.

    Matching rows can arrive days apart, so each side is staged in a table, pre-aggregated to one row per
    key and hour. The join is then recomputed for the days that a batch affects on either side.
    """
    event_hours_table = warehouse.table("stage", "live_watched_hours", _ARTICLES_BY_DAY)
    max_views_table = warehouse.table("stage", "live_highest_views", _ARTICLES_BY_DAY)
    matches_table = REGION_MATCHES.table(warehouse)

    def aggregate_max_by_key(df: DataFrame) -> DataFrame:
        *key_columns, value_column = df.columns
        return df.groupBy(*key_columns).agg(F.max(value_column).alias(value_column))

    def process_batch(batch: MicroBatch) -> None:
        is_report = F.col("event_id").isNotNull()
        start_hour = hour_of("hour_ts")
        event_hours = (
            batch.rows.filter(is_report)
            .groupBy("event_id", "article", "hour_ts")
            .agg(F.max("max_magnitude").alias("max_magnitude"))
            .withColumn(
                "hour", F.explode(F.sequence(start_hour, start_hour + window_hours))
            )
            .select(
                "event_id",
                "article",
                hour_to_timestamp("hour").alias("hour_ts"),
                "max_magnitude",
            )
        )
        affected_days = merge(event_hours_table, event_hours, aggregate_max_by_key)
        affected_days |= merge(
            max_views_table,
            batch.rows.filter(~is_report).select("article", "hour_ts", "max_views"),
            aggregate_max_by_key,
        )
        joined = event_hours_table.read(affected_days).join(
            max_views_table.read(affected_days), ["article", "hour_ts"]
        )
        matches_table.replace(
            affected_days,
            joined.select(
                "event_id", "article", "hour_ts", "max_views", "max_magnitude"
            ),
        )

    reports = raw_events.filter(F.col("magnitude") >= min_magnitude).select(
        "event_id",
        region_title("place_description").alias("article"),
        hour_to_timestamp(hour_of("event_time")).alias("hour_ts"),
        F.col("magnitude").alias("max_magnitude"),
    )
    views = filter_human_traffic(pageviews).select(
        "article", "hour_ts", F.col("views").alias("max_views")
    )
    combined_stream = reports.dropna().unionByName(
        views.dropna(), allowMissingColumns=True
    )
    return foreach_batch_writer(
        combined_stream, warehouse.checkpoint(REGION_MATCHES.name), process_batch
    )


@job
def stream_hourly_attention(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available API rows and return the current totals per project, agent and hour."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        follow_hourly_attention(
            stream_table(spark, data_dir, "api_pageviews"), warehouse
        )
    )
    return HOURLY_ATTENTION.read(warehouse)


@job
def stream_spike_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available API rows and return the alerts that remain valid given all data so far."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        stream_alerts(stream_table(spark, data_dir, "api_pageviews"), warehouse)
    )
    return ALERTS.read(warehouse)


@job
def stream_region_event_join(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available events and API rows and return region views in the day after each notable earthquake."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_events, pageviews = (
        stream_table(spark, data_dir, name)
        for name in ("seismic_events", "api_pageviews")
    )
    run_available_now(stream_region_matches(raw_events, pageviews, warehouse))
    return REGION_MATCHES.read(warehouse)
