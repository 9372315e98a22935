"""Earthquake feed audits for polling gaps and catalogue completeness."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import materialize
from tremorsight.functions.documents import parse_document
from tremorsight.functions.hours import SECONDS_PER_HOUR, hour_of, whole_seconds_between
from tremorsight.operators.events import has_plausible_magnitude, get_events_with_id
from tremorsight.operators.running import RunningAggregate, with_running_aggregates
from tremorsight.registry import job
from tremorsight.sources.feed import FEED_SCHEMA, parse_payload_extras
from tremorsight.sources.tables import read_table

# The feed's lookback window, in hours.
FEED_HOURS = 24
# Slope (b-value) estimates from fewer events than this are unreliable.
MIN_EVENTS_FOR_SLOPE = 10

_BINS_PER_MAGNITUDE = 10


@job
def feed_poll_gaps(
    spark: SparkSession, data_dir: str, feed_hours: int = FEED_HOURS
) -> DataFrame:
    """List the valid polls of each feed, with the time since the previous poll.

    Events expire from the feed after ``feed_hours``. If polls are further apart, events in the first
    ``unseen_seconds`` of the gap are missed, and no later poll recovers them. Polls that cannot be
    parsed or have no feed URL are ignored.
    """
    document = parse_document("body", f"metadata STRUCT<url: STRING>, {FEED_SCHEMA}")
    feed_url = F.when(
        F.col("document.features").isNotNull(), F.col("document.metadata.url")
    )
    polls = materialize(
        read_table(spark, data_dir, "feed_snapshots")
        .withColumn("document", document)
        .groupBy(feed_url.alias("feed_url"), "fetched_at")
        .agg(
            F.count("*").alias("n_copies"),
            F.max(F.size("document.features")).cast("long").alias("n_features"),
        )
    ).dropna(subset="feed_url")
    polls_with_previous = with_running_aggregates(
        polls,
        ["feed_url"],
        "fetched_at",
        hour_of("fetched_at"),
        previous_poll=RunningAggregate(F.max, "fetched_at"),
    )
    gap = whole_seconds_between("previous_poll", "fetched_at")
    return polls_with_previous.withColumns(
        {
            "gap_seconds": gap,
            "unseen_seconds": F.greatest(gap - feed_hours * SECONDS_PER_HOUR, F.lit(0)),
        }
    )


@job
def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's magnitude of completeness, below which it misses earthquakes.

    Event counts fall by a constant factor per unit of magnitude, so the modal magnitude marks where a
    network starts to miss events (Wiemer and Wyss, 2000). Spike rates below it are based on a biased
    sample. ``b_value`` is the base-10 logarithm of that factor (Aki, 1965), about 1 in a reliable catalogue.
    """
    raw_events = read_table(spark, data_dir, "seismic_events")
    events = get_events_with_id(raw_events, "magnitude", "raw_payload").filter(
        has_plausible_magnitude()
    )
    magnitude_bin, n = F.col("step"), F.col("n")
    histogram = events.groupBy(
        parse_payload_extras("raw_payload").net.alias("network"),
        F.floor(F.col("magnitude") * _BINS_PER_MAGNITUDE + 0.5).alias("step"),
    ).agg(F.count("*").alias("n"))

    # Window partitions stay small: a network has at most 101 bins.
    modal_bin = F.max_by(magnitude_bin, F.struct(n, magnitude_bin)).over(
        Window.partitionBy("network")
    )
    bin_offset = magnitude_bin - F.col("fullest")
    n_complete = F.sum(F.when(bin_offset >= 0, n))
    mean_excess = (
        F.sum(F.when(bin_offset >= 0, (bin_offset + 0.5) * n))
        / n_complete
        / _BINS_PER_MAGNITUDE
    )
    return (
        histogram.withColumn("fullest", modal_bin)
        .groupBy("network")
        .agg(
            F.sum(n).alias("n_events"),
            (F.max("fullest") / _BINS_PER_MAGNITUDE).alias("complete_from_magnitude"),
            n_complete.alias("n_complete"),
            F.when(
                n_complete >= MIN_EVENTS_FOR_SLOPE, math.log10(math.e) / mean_excess
            ).alias("b_value"),
        )
    )
