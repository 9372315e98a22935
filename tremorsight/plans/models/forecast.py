"""Pageview forecasts per article, assuming no new events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.functions.hours import (
    hour_of,
    hour_of_day,
    hour_to_timestamp,
    parse_utc,
)
from tremorsight.operators.pageviews import article_series
from tremorsight.registry import job
from tremorsight.sources.tables import read_table

DEFAULT_FORECAST_ORIGIN = parse_utc("2025-03-28")

# One week, which gives about seven observations for each hour of day.
MIN_TRAINING_HOURS = 168
# Lookback window for measuring the current excess, and the assumed half-life of its decay.
RECENT_HOURS = 6
HALF_LIFE_HOURS = 8.0


def forecast(series: DataFrame, origin: datetime, horizon_hours: int) -> DataFrame:
    """Return ``forecast_views`` per article and ``hour`` starting at ``origin``, using only earlier data.

    The forecast is the article's median for that hour of day, which is robust to past spikes, plus
    any excess observed just before the origin, decayed exponentially.
    """
    origin_hour = hour_of(F.lit(origin))
    hour = F.col("hour")
    # One row per hour and article, so group size is bounded by the time range. All steps reuse this shuffle.
    train_data = (
        series.filter(hour < origin_hour)
        .repartition("article")
        .withColumn("hour_of_day", hour_of_day(hour))
    )
    seasonal_median = F.median("views").over(
        Window.partitionBy("article", "hour_of_day")
    )
    recent_excess = F.when(
        hour >= origin_hour - RECENT_HOURS, F.col("views") - F.col("usual")
    )
    models = (
        train_data.withColumn("usual", seasonal_median)
        .groupBy("article")
        .agg(
            F.count("*").alias("n_hours"),
            F.map_from_entries(F.collect_set(F.struct("hour_of_day", "usual"))).alias(
                "rhythm"
            ),
            F.zeroifnull(F.median(recent_excess)).alias("excess"),
        )
        .filter(F.col("n_hours") >= MIN_TRAINING_HOURS)
    )
    decay_factor = F.pow(0.5, (hour - origin_hour + RECENT_HOURS / 2) / HALF_LIFE_HOURS)
    predicted_views = (
        F.zeroifnull(F.try_element_at("rhythm", hour_of_day(hour)))
        + F.col("excess") * decay_factor
    )
    forecast_grid = models.withColumn(
        "hour", F.explode(F.sequence(origin_hour, origin_hour + horizon_hours - 1))
    )
    return forecast_grid.select(
        "article", hour, F.greatest(predicted_views, F.lit(0.0)).alias("forecast_views")
    )


@job
def article_views_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = DEFAULT_FORECAST_ORIGIN,
    horizon_hours: int = 48,
) -> DataFrame:
    """Return forecast and actual hourly views for every article with at least a week of history."""
    pageviews = read_table(spark, data_dir, "api_pageviews")
    origin_hour = hour_of(F.lit(origin))
    history = pageviews.filter(F.col("hour_ts") < hour_to_timestamp(origin_hour))
    actuals = pageviews.filter(
        F.col("hour_ts").between(
            hour_to_timestamp(origin_hour),
            hour_to_timestamp(origin_hour + horizon_hours - 1),
        )
    )
    return (
        forecast(article_series(history), origin, horizon_hours)
        .join(article_series(actuals), ["hour", "article"], "left")
        .select(
            "article",
            hour_to_timestamp("hour").alias("hour_ts"),
            F.col("views").alias("actual_views"),
            "forecast_views",
        )
    )
