"""Time series of total attention around each earthquake."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.functions.hours import hour_to_date, hour_to_timestamp
from tremorsight.functions.stats import Moments
from tremorsight.operators.events import get_timed_events
from tremorsight.operators.pageviews import (
    get_non_null_hourly_totals,
    get_hourly_totals,
)
from tremorsight.operators.spikes import get_responses_with_peak
from tremorsight.operators.windows import (
    SLOT_KEY,
    align_totals_per_event,
    align_totals,
    when_baseline,
    join_scores_to_events,
    hours_from_event,
)
from tremorsight.registry import job
from tremorsight.sources.tables import read_table


@job
def event_hourly_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total views for each observed hour around each earthquake, for charts and lag analysis.

    Offsets are truncated toward zero, so the hours on either side of an earthquake both have offset 0.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    hourly_totals = get_hourly_totals(read_table(spark, data_dir, "api_pageviews"))
    return align_totals_per_event(events, hourly_totals).select(
        "event_id",
        hour_to_timestamp("hour").alias("hour_ts"),
        hours_from_event().alias("hours_from_event"),
        F.col("views").alias("total_views"),
        "n_rows",
    )


@job
def event_daily_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views in each earthquake's window by UTC day, and compare each day with the baseline.

    The first and last days are partial, so the comparison uses mean hourly views.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    daily_stats = (
        align_totals(
            events,
            get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews")),
        )
        .groupBy(*SLOT_KEY, hour_to_date("hour").alias("view_date"))
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("views").alias("total_views"),
            F.max("views").alias("peak_views"),
            F.count(when_baseline()).alias("baseline_hours"),
            F.sum(when_baseline()).alias("baseline_views"),
        )
    )
    window = Window.partitionBy(*SLOT_KEY)
    baseline_avg = F.try_divide(
        F.sum("baseline_views").over(window), F.sum("baseline_hours").over(window)
    )
    ratio = F.try_divide(F.col("total_views") / F.col("n_hours"), baseline_avg)
    return join_scores_to_events(
        events, daily_stats.withColumn("ratio_to_baseline", ratio)
    ).select(
        "event_id",
        "view_date",
        F.datediff("view_date", hour_to_date("event_hour")).alias("days_from_event"),
        "n_hours",
        "total_views",
        "peak_views",
        "ratio_to_baseline",
    )


@job
def event_peak_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each event's attention first reached the threshold, peaked and returned to baseline."""
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    baseline = Moments.unpack("baseline")
    hour = F.col("hour")
    peak_hour = F.col("peak")
    is_recovered = (hour > peak_hour) & (baseline.excess("views") <= 0)
    timing = (
        get_responses_with_peak(
            events,
            get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews")),
        )
        .filter(baseline.n >= 2)
        .groupBy(*SLOT_KEY)
        .agg(
            F.max("views").alias("peak_views"),
            hour_to_timestamp(F.min(peak_hour)).alias("peak_hour"),
            F.min(F.when(hour == peak_hour, hours_from_event())).alias(
                "true_peak_hours_from_event"
            ),
            hour_to_timestamp(F.min(F.when(baseline.reached_by("views"), hour))).alias(
                "onset_hour"
            ),
            hour_to_timestamp(F.min(F.when(is_recovered, hour))).alias("recovery_hour"),
        )
    )
    return join_scores_to_events(events, timing).drop(*SLOT_KEY, "event_time")
