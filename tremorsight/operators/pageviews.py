"""Hourly time series built from raw page view rows that contain duplicates and restatements.

All series have an integer ``hour`` and ``views``. An hour without data has no row.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import aggregate_matching_keys
from tremorsight.functions.columns import alias_columns
from tremorsight.functions.hours import HOURS_PER_DAY, make_epoch_hour, hour_of
from tremorsight.functions.stats import has_multiple_values
from tremorsight.operators.grouping import reduce_by_key
from tremorsight.operators.latest import latest_by
from tremorsight.sources.api import HUMAN_AGENT

# Default watch list: the articles tracked for the Tessaly Ridge earthquake.
WATCHED_ARTICLES = (
    "Tessaly_Ridge_earthquake",
    "Earthquake",
    "Valdoria",
    "Seismology",
    "Orrin_Vale_County,_Valdoria",
)

# Natural key of an API view count.
API_KEY = ("hour_ts", "project", "article", "access", "agent")

HOUR_COLUMNS = tuple(f"views_{hour:02d}" for hour in range(HOURS_PER_DAY))


def filter_human_traffic(api: DataFrame) -> DataFrame:
    """Filter API rows to human traffic, excluding crawlers, and add ``hour``."""
    return api.filter(F.col("agent") == HUMAN_AGENT).withColumn(
        "hour", hour_of("hour_ts")
    )


def get_hourly_totals(api: DataFrame) -> DataFrame:
    """Return total human views and row counts per hour across all articles, without deduplicating repeated fetches.

    An hour whose rows all have null views is kept, with a null total.
    """
    return (
        filter_human_traffic(api)
        .groupBy("hour")
        .agg(F.sum("views").alias("views"), F.count("*").alias("n_rows"))
    )


def get_non_null_hourly_totals(api: DataFrame) -> DataFrame:
    """Like :func:`get_hourly_totals`, but only for hours with non-null views and without the row count."""
    return get_hourly_totals(api.filter(F.col("views").isNotNull())).drop("n_rows")


def get_latest_counts(api: DataFrame) -> DataFrame:
    """Return the most recently fetched non-null count for each series and hour."""
    return latest_by(
        api.filter(F.col("views").isNotNull()), API_KEY, ["ingest_time", "views"]
    )


def article_series(api: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most recently fetched human views per ``article`` and hour, plus any ``aggregates``."""
    non_null_views = filter_human_traffic(api).filter(F.col("views").isNotNull())
    return latest_by(
        non_null_views, ["hour", "article"], ["ingest_time", "views"], **aggregates
    ).drop("ingest_time")


def get_series_for_articles(api: DataFrame, articles: DataFrame) -> DataFrame:
    """Return :func:`article_series` for the given articles only."""
    return aggregate_matching_keys(api, articles.select("article"), article_series)


def sum_by_hour(series: DataFrame, *extra_columns: str) -> DataFrame:
    """Sum ``views`` and ``extra_columns`` per hour across all articles."""
    return series.groupBy("hour").agg(
        *[F.sum(name).alias(name) for name in ("views", *extra_columns)]
    )


def has_valid_hour() -> Column:
    """Check whether a dump row's ``view_hour`` is a valid hour of the day."""
    return F.col("view_hour").between(0, HOURS_PER_DAY - 1)


def filter_valid_dump_rows(dump: DataFrame) -> DataFrame:
    """Keep dump rows with a valid ``view_hour`` and add the epoch ``hour``."""
    return dump.filter(has_valid_hour()).withColumn(
        "hour", make_epoch_hour("view_date", "view_hour")
    )


def in_hours(hours: Collection[int]) -> Column:
    """Check whether a dump row falls in one of ``hours``. Also filters on ``view_date`` so the scan prunes other days."""
    if not hours:
        return F.lit(False)
    dates_sql = ", ".join(
        f"date_from_unix_date({day})"
        for day in sorted({hour // HOURS_PER_DAY for hour in hours})
    )
    return F.expr(
        f"view_date IN ({dates_sql}) AND hour IN ({', '.join(map(str, sorted(hours)))})"
    )


def dump_counts(dump: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the most recently loaded views per ``project``, ``article`` and hour, plus any ``aggregates``."""
    return latest_by(
        filter_valid_dump_rows(dump),
        ["hour", "project", "article"],
        ["ingested_at", "views"],
        **aggregates,
    )


def pivot_dump_by_day(dump: DataFrame) -> DataFrame:
    """Return the counts of :func:`dump_counts`, pivoted to :data:`HOUR_COLUMNS` with one row per page and ``view_date``.

    Duplicates within a single load resolve to the maximum count, so one aggregation can deduplicate and pivot.
    Only the few reloaded hours need a separate deduplication shuffle first. They are detected from three
    columns that are constant within a load, and only their days are rescanned.
    """
    valid_rows = filter_valid_dump_rows(dump)
    page_day_keys = ["view_date", "project", "article"]
    reload_flags = valid_rows.groupBy("hour").agg(
        has_multiple_values("ingested_at").alias("several")
    )
    is_reloaded = in_hours(
        [hour for hour, _ in reload_flags.filter("several").collect()]
    )
    latest_reloaded = latest_by(
        valid_rows.filter(is_reloaded),
        ["view_hour", *page_day_keys],
        ["ingested_at", "views"],
    )
    pivot_input = (
        valid_rows.filter(~is_reloaded)
        .select(*latest_reloaded.columns)
        .union(latest_reloaded)
    )
    hourly_aggs = {
        name: F.max(F.when(F.col("view_hour") == hour, F.col("views")))
        for hour, name in enumerate(HOUR_COLUMNS)
    }
    return reduce_by_key(
        pivot_input,
        page_day_keys,
        lambda subset: subset.groupBy(*page_day_keys).agg(*alias_columns(hourly_aggs)),
    )


def day_total() -> Column:
    """Sum a row's :data:`HOUR_COLUMNS`, treating nulls as zero."""
    return sum(map(F.zeroifnull, HOUR_COLUMNS))


def get_loaded_hours(dump: DataFrame) -> DataFrame:
    """Return the hours whose dump is loaded. In these hours, an article without a row had zero views."""
    return filter_valid_dump_rows(dump).select("hour").distinct()
