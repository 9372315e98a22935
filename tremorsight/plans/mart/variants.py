"""Spike test variants, each using a different series or baseline to remove one source of error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import aggregate_matching_keys
from tremorsight.functions.hours import hour_of, hour_of_day
from tremorsight.functions.stats import SIGMA_THRESHOLD, Moments
from tremorsight.operators.events import get_timed_events
from tremorsight.operators.pageviews import (
    article_series,
    get_latest_counts,
    dump_counts,
    get_non_null_hourly_totals,
    get_loaded_hours,
    sum_by_hour,
)
from tremorsight.operators.spikes import (
    SCORE_COLUMNS,
    SPIKE_RESULT_COLUMNS,
    has_min_hours,
    score_on_totals,
    run_spike_test,
)
from tremorsight.operators.windows import (
    SLOT_KEY,
    align_totals,
    when_baseline,
    join_scores_to_events,
    in_baseline,
    when_response,
)
from tremorsight.registry import job
from tremorsight.sources.api import ENGLISH_PROJECT
from tremorsight.sources.tables import read_table

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826


@job
def event_spike_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score earthquakes on views deduplicated by article and hour, and compare with the result on raw totals.

    Daily fetches overlap by an hour, which is double-counted in the raw totals. This can cause a false
    positive, or mask a real spike by inflating the baseline variance.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    series = article_series(
        read_table(spark, data_dir, "api_pageviews"), raw_views=F.sum("views")
    )
    raw_spike_detected = Moments.of(when_baseline("raw_views")).reached_by(
        F.max(when_response("raw_views"))
    )
    scores = score_on_totals(
        events, sum_by_hour(series, "raw_views"), raw_spike_detected=raw_spike_detected
    )
    return scores.filter(F.col("baseline_hours") >= 2).select(
        "event_id",
        *SPIKE_RESULT_COLUMNS,
        "raw_spike_detected",
        (F.col("spike_detected") != F.col("raw_spike_detected")).alias(
            "verdict_changed"
        ),
    )


@job
def event_spike_from_dumps(
    spark: SparkSession, data_dir: str, project: str = ENGLISH_PROJECT
) -> DataFrame:
    """Score earthquakes on the dump counts of the tracked articles, independently of the API.

    Dumps omit pages with no views, so a loaded hour without any tracked article counts as 0.
    """
    dump = read_table(spark, data_dir, "dump_pageviews")
    tracked_articles = read_table(spark, data_dir, "tracked_articles").select("article")
    counts = aggregate_matching_keys(
        dump.filter(F.col("project") == project), tracked_articles, dump_counts
    )
    totals = sum_by_hour(
        counts.select("hour", "views").union(
            get_loaded_hours(dump).select("hour", F.lit(0))
        )
    )
    scores = score_on_totals(
        get_timed_events(read_table(spark, data_dir, "seismic_events")), totals
    )
    return scores.select(
        "event_id", *SCORE_COLUMNS, has_min_hours().alias("data_completeness_flag")
    )


@job
def event_agent_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score earthquakes separately for each agent type: users, spiders and other automated traffic.

    Bots are not expected to respond to an earthquake. If their lift matches that of users, the cause
    is more likely a crawl or a change in how views are counted than public attention.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    counts = get_latest_counts(read_table(spark, data_dir, "api_pageviews"))
    totals = counts.groupBy(hour_of("hour_ts").alias("hour"), "agent").agg(
        F.sum("views").alias("views")
    )
    scores = run_spike_test(
        align_totals(events, totals),
        [*SLOT_KEY, "agent"],
        response_avg=F.avg(when_response()),
    )
    lift = F.try_divide("response_avg", "baseline_avg").alias("lift")
    return join_scores_to_events(events, scores).select(
        "event_id", "agent", "baseline_avg", "response_avg", lift, "spike_detected"
    )


@job
def seasonal_spike_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour after an earthquake with the baseline mean for the same hour of day.

    Traffic is higher in the evening than at night; against a flat baseline this seasonality looks like a response.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    totals = sum_by_hour(article_series(read_table(spark, data_dir, "api_pageviews")))
    by_hour_of_day = (
        align_totals(events, totals)
        .groupBy(*SLOT_KEY, hour_of_day("hour"))
        .agg(
            F.avg(when_baseline()).alias("usual"),
            F.count(when_response()).alias("n_hours"),
            F.sum(when_response()).alias("observed"),
            F.max(when_response()).alias("highest"),
        )
        .filter((F.col("usual") > 0) & (F.col("n_hours") > 0))
    )
    expected_views = F.sum(F.col("usual") * F.col("n_hours"))
    scores = by_hour_of_day.groupBy(*SLOT_KEY).agg(
        F.sum("n_hours").alias("n_hours"),
        F.sum("observed").alias("observed_views"),
        expected_views.alias("expected_views"),
        (F.sum("observed") / expected_views).alias("lift"),
        F.max(F.col("highest") / F.col("usual")).alias("peak_ratio"),
    )
    return join_scores_to_events(events, scores).drop(*SLOT_KEY, "event_time")


@job
def robust_spike_score(
    spark: SparkSession, data_dir: str, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Score earthquakes against the baseline median and median absolute deviation (MAD).

    Unlike the mean and standard deviation, these are robust to a foreshock spike or a double-counted hour.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    window = Window.partitionBy(*SLOT_KEY)
    median = F.col("baseline_median")
    mad = F.col("baseline_mad")
    scores = (
        align_totals(
            events,
            get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews")),
        )
        .withColumn("baseline_median", F.median(when_baseline()).over(window))
        .withColumn(
            "baseline_mad", F.median(F.abs(when_baseline() - median)).over(window)
        )
        .withColumn("robust_threshold", median + sigmas * MAD_TO_SIGMA * mad)
        .filter(median.isNotNull() & ~in_baseline())
        .groupBy(*SLOT_KEY, median, mad, "robust_threshold")
        .agg(
            F.max("views").alias("peak_views"),
            F.count_if(F.col("views") >= F.col("robust_threshold")).alias(
                "hours_above_threshold"
            ),
        )
        .withColumn("spike_detected", F.col("hours_above_threshold") > 0)
    )
    return join_scores_to_events(events, scores).drop(*SLOT_KEY, "event_time")
