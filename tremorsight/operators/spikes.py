"""Spike detection: test whether pageviews rise well above their baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorsight.functions.columns import alias_columns
from tremorsight.functions.stats import SIGMA_THRESHOLD, Moments
from tremorsight.operators.latest import earliest_peak_hour
from tremorsight.operators.windows import (
    ARTICLE_SLOT_KEY,
    HALF_WINDOW_HOURS,
    SLOT_KEY,
    align_articles,
    align_totals,
    get_article_slots,
    when_baseline,
    join_scores_to_events,
    in_baseline,
    when_response,
)

# Minimum hours of data on each side of a window for a reliable result.
MIN_HOURS = 48

SPIKE_RESULT_COLUMNS = (
    "baseline_avg",
    "spike_threshold",
    "peak_views",
    "spike_detected",
)
SCORE_COLUMNS = ("baseline_hours", "response_hours", *SPIKE_RESULT_COLUMNS)


def with_baseline(aligned: DataFrame, keys: Sequence[str] = SLOT_KEY) -> DataFrame:
    """Add a ``baseline`` struct with the baseline moments of each aligned row's window.

    A window has one row per hour, so group size is bounded by the window length.
    """
    return aligned.withColumn(
        "baseline", Moments.of(when_baseline()).over(Window.partitionBy(*keys)).pack()
    )


def get_responses_with_peak(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each slot's response hours, with its ``baseline`` moments and earliest ``peak`` hour."""
    responses = with_baseline(align_totals(events, totals)).filter(~in_baseline())
    return responses.withColumn(
        "peak", earliest_peak_hour("views").over(Window.partitionBy(*SLOT_KEY))
    )


def run_spike_test(
    aligned: DataFrame,
    keys: Sequence[str] = SLOT_KEY,
    sigmas: float = SIGMA_THRESHOLD,
    **aggregates: Column
) -> DataFrame:
    """Compare each window's response peak with its baseline, and compute any additional ``aggregates``.

    Windows with no baseline or no response rows are dropped. Hours with null views are counted but excluded
    from the statistics. The threshold and spike flag are null with fewer than two baseline values.
    """
    window_stats = aligned.groupBy(*keys).agg(
        F.count_if(in_baseline()).alias("baseline_hours"),
        F.count_if(~in_baseline()).alias("response_hours"),
        Moments.of(when_baseline()).pack().alias("baseline"),
        F.max(when_response()).alias("peak_views"),
        *alias_columns(aggregates),
    )
    baseline = Moments.unpack("baseline")
    return window_stats.filter(has_min_hours(1)).withColumns(
        {
            "baseline_avg": baseline.mean,
            "spike_threshold": baseline.threshold(sigmas),
            "peak_ratio": baseline.ratio("peak_views"),
            "spike_detected": baseline.reached_by("peak_views", sigmas),
        }
    )


def has_min_hours(min_hours: int = MIN_HOURS) -> Column:
    """Return whether a scored window has at least ``min_hours`` in both its baseline and its response."""
    return (F.col("baseline_hours") >= min_hours) & (
        F.col("response_hours") >= min_hours
    )


def score_on_totals(
    events: DataFrame, totals: DataFrame, **aggregates: Column
) -> DataFrame:
    """Run the spike test for each event against a series with one row per hour."""
    return join_scores_to_events(
        events, run_spike_test(align_totals(events, totals), **aggregates)
    )


def score_on_regions(
    events: DataFrame,
    series: DataFrame,
    after: int = HALF_WINDOW_HOURS,
    **aggregates: Column
) -> DataFrame:
    """Run the spike test for each event against the series for its ``article``."""
    aligned = align_articles(get_article_slots(events), series, after)
    return join_scores_to_events(
        events,
        run_spike_test(aligned, ["block", *ARTICLE_SLOT_KEY], **aggregates),
        ARTICLE_SLOT_KEY,
    )


def with_trailing_baseline(
    series: DataFrame, lookback_hours: int = HALF_WINDOW_HOURS
) -> DataFrame:
    """Add a ``baseline`` struct with the moments of the article's views over the preceding ``lookback_hours``.

    The moments are the difference of two running totals, so the cost is independent of the lookback. A series
    has one row per hour, so group size is bounded by the time range, however often an article was fetched.
    """
    article_window = Window.partitionBy("article").orderBy("hour")
    moments = Moments.of("views")
    cumulative = moments.over(
        article_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    before_lookback = moments.over(
        article_window.rangeBetween(Window.unboundedPreceding, -lookback_hours - 1)
    )
    return series.withColumn("baseline", cumulative.without(before_lookback).pack())


def rises_above_baseline() -> Column:
    """Return whether a row's views reach its ``baseline`` threshold. Matching a constant baseline does not count."""
    baseline = Moments.unpack("baseline")
    return (baseline.excess("views") > 0) & baseline.reached_by("views")


def find_spike_hours(series: DataFrame) -> DataFrame:
    """Return the hours in which an article spikes above a trailing baseline of at least ``MIN_HOURS`` values."""
    return with_trailing_baseline(series).filter(
        (F.col("baseline.n") >= MIN_HOURS) & rises_above_baseline()
    )
