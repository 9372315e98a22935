"""Plan page view API requests and load the responses."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.functions.hours import (
    format_hour,
    hour_of,
    hour_to_timestamp,
    parse_utc,
)
from tremorsight.functions.text import region_title
from tremorsight.operators.events import get_events_with_id
from tremorsight.operators.pageviews import filter_human_traffic
from tremorsight.registry import job
from tremorsight.sources.api import (
    DEFAULT_ENDPOINT,
    Endpoint,
    item_rows,
    parse_responses,
    request_params,
)
from tremorsight.sources.tables import (
    get_table_columns,
    get_or_create_raw_table,
    read_table,
)
from tremorsight.warehouse import Table, Warehouse
from tremorsight.warehouse.loading import DocumentReport, load_documents

# Jobs never read the system clock, which keeps results reproducible. Scheduled commands pass the current time.
DEFAULT_RUN_TIME = parse_utc("2025-04-07 09:41:27")

# Delay between the start of an hour and the API publishing its data.
PUBLICATION_LAG_HOURS = 2
# Request ranges are inclusive at both ends, so a request covers REQUEST_SPAN_HOURS + 1 hours.
REQUEST_SPAN_HOURS = 24


def plan_requests(
    articles: DataFrame, run_time: datetime, endpoint: Endpoint = DEFAULT_ENDPOINT
) -> DataFrame:
    """Build one request per distinct article, covering the latest day of data published as of ``run_time``."""
    end_hour = hour_of(F.lit(run_time)) - PUBLICATION_LAG_HOURS
    range_columns = {
        "start_hour": format_hour(end_hour - REQUEST_SPAN_HOURS),
        "end_hour": format_hour(end_hour),
    }
    requests = articles.select("article").distinct().withColumns(range_columns)
    return requests.withColumns(
        {"url": endpoint.url(), "request_params": request_params()}
    )


def plan_backfill(articles: DataFrame, api_pageviews: DataFrame) -> DataFrame:
    """Build backfill requests that cover each missing hour of the given articles exactly once.

    Each article is expected to have a view count for every hour in the time range of the whole
    table. Gaps are detected between consecutive observations, which avoids enumerating the missing hours.
    """
    tracked = articles.select("article").distinct()
    observed_hours = (
        filter_human_traffic(api_pageviews)
        .filter(F.col("views").isNotNull())
        .select("article", "hour")
        .distinct()
    )
    # Sentinel hours just outside the range turn a late start, an early end or an empty series into ordinary gaps.
    bounds = api_pageviews.agg(
        F.array(hour_of(F.min("hour_ts")) - 1, hour_of(F.max("hour_ts")) + 1)
    ).scalar()
    sentinels = tracked.withColumn("fence", bounds).select(
        "article", F.explode("fence").alias("hour")
    )

    next_hour = F.lead("hour").over(Window.partitionBy("article").orderBy("hour"))
    gaps = (
        observed_hours.join(tracked, "article", "left_semi")
        .unionByName(sentinels)
        .select(
            "article", (F.col("hour") + 1).alias("first"), (next_hour - 1).alias("last")
        )
        .filter(F.col("first") <= F.col("last"))
    )
    start_hour = F.col("start")
    end_hour = F.least(start_hour + REQUEST_SPAN_HOURS, "last")
    return gaps.withColumn(
        "start", F.explode(F.sequence("first", "last", F.lit(REQUEST_SPAN_HOURS + 1)))
    ).select(
        "article",
        hour_to_timestamp(start_hour).alias("start_ts"),
        hour_to_timestamp(end_hour).alias("end_ts"),
        (end_hour - start_hour + 1).alias("n_hours"),
        (F.col("last") - F.col("first") + 1).alias("gap_hours"),
    )


def load_responses(
    responses: DataFrame, target: Table, endpoint: Endpoint = DEFAULT_ENDPOINT
) -> DocumentReport:
    """Append one row per hourly item from each response not yet loaded into ``target``."""
    flatten = functools.partial(item_rows, endpoint=endpoint)
    return load_documents(responses, "response_id", parse_responses, flatten, target)


@job
def api_request_plan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the daily request plan, one URL per tracked article, and save it as a table for the fetcher."""
    plan = plan_requests(read_table(spark, data_dir, "tracked_articles"), run_time)
    return (
        (warehouse or Warehouse.scratch(spark))
        .table("stage", "api_request_plan")
        .save(plan)
    )


@job
def api_response_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten the landed API responses into hourly rows in the raw table, and return that table.

    Each row retains its request and source item as JSON, and duplicates are preserved. Failed or
    unparseable responses and items without a valid hour are skipped and reported.
    """
    target = get_or_create_raw_table(
        warehouse or Warehouse.scratch(spark), "api_pageviews"
    )
    load_responses(read_table(spark, data_dir, "api_responses"), target)
    return target.read().select(*get_table_columns("api_pageviews"))


@job
def api_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests needed to backfill every gap in the tracked articles' time series."""
    return plan_backfill(
        read_table(spark, data_dir, "tracked_articles"),
        read_table(spark, data_dir, "api_pageviews"),
    )


@job
def seed_articles_from_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest articles to track based on earthquake regions, flagging those already tracked."""
    events = get_events_with_id(
        read_table(spark, data_dir, "seismic_events"),
        "place_description",
        "magnitude",
        "event_time",
    )
    regions = (
        events.withColumn("article", region_title("place_description"))
        .filter(F.col("article") != "")
        .groupBy("article")
        .agg(
            F.count("*").alias("n_events"),
            F.max("magnitude").alias("max_magnitude"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    tracked = read_table(spark, data_dir, "tracked_articles").select(
        "article", F.lit(True).alias("is_tracked")
    )
    return regions.join(tracked.distinct(), "article", "left").fillna(
        {"is_tracked": False}
    )
