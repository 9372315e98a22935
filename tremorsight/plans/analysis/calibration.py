"""Spike test calibration: detection rate, parameter sensitivity and false positives."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize
from tremorsight.functions.hours import hour_to_timestamp
from tremorsight.functions.stats import SIGMA_THRESHOLD, Moments
from tremorsight.operators.events import (
    STRONG_MAGNITUDE,
    strength,
    get_strong_events,
    get_timed_events,
)
from tremorsight.operators.pageviews import article_series, get_non_null_hourly_totals
from tremorsight.operators.ranks import summarise_with_median
from tremorsight.operators.spikes import (
    MIN_HOURS,
    has_min_hours,
    score_on_totals,
    find_spike_hours,
    with_trailing_baseline,
)
from tremorsight.operators.windows import (
    HALF_WINDOW_HOURS,
    SLOT_KEY,
    align_totals,
    when_baseline,
    window_start_hour,
    join_scores_to_events,
    window_end_hour,
    when_response,
    window_hours,
)
from tremorsight.registry import job
from tremorsight.sources.tables import read_table


@job
def spike_rate_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of earthquakes followed by a spike per integer magnitude, for complete windows."""
    events = get_timed_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude"
    )
    slots = events.groupBy(*SLOT_KEY, F.floor("magnitude").alias("magnitude_band")).agg(
        F.count("*").alias("weight")
    )
    scores = score_on_totals(
        slots, get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews"))
    ).filter(has_min_hours())
    band_scores = scores.select(
        "magnitude_band",
        "weight",
        F.when(F.col("baseline_avg") > 0, F.col("peak_ratio")).alias("ratio"),
        F.when(F.col("spike_detected"), F.col("weight")).otherwise(0).alias("spiked"),
    )
    band_stats = summarise_with_median(
        materialize(band_scores),
        ["magnitude_band"],
        "ratio",
        "weight",
        "median_peak_ratio",
        n_events="weight",
        n_spikes="spiked",
    )
    spike_rate = (F.col("n_spikes") / F.col("n_events")).alias("spike_rate")
    return band_stats.select(
        "magnitude_band", "n_events", "n_spikes", spike_rate, "median_peak_ratio"
    )


@job
def spike_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    half_windows: Sequence[int] = (24, 48, 72),
    sigmas: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count spikes for each window length and threshold, and the results that differ from the defaults.

    All parameter combinations are evaluated in one pass over the widest window.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    lengths = sorted({*half_windows, HALF_WINDOW_HOURS})
    aligned = align_totals(
        events,
        get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews")),
        max(lengths),
    )
    window_aggs = []
    for length in lengths:
        views = F.when(
            F.col("hour").between(window_start_hour(length), window_end_hour(length)),
            F.col("views"),
        )
        window_aggs.append(
            Moments.of(when_baseline(views)).pack().alias(f"baseline_{length}")
        )
        window_aggs.append(F.max(when_response(views)).alias(f"peak_{length}"))

    def is_spike(length: int, sigma: int) -> Column:
        return Moments.unpack(f"baseline_{length}").reached_by(f"peak_{length}", sigma)

    param_grid = list(itertools.product(sorted(set(half_windows)), sorted(set(sigmas))))
    spike_flags = (
        aligned.groupBy(*SLOT_KEY)
        .agg(*window_aggs)
        .select(
            *SLOT_KEY,
            is_spike(HALF_WINDOW_HOURS, SIGMA_THRESHOLD).alias("usual"),
            F.array(*[is_spike(*params) for params in param_grid]).alias("verdicts"),
        )
    )
    count_aggs = [
        F.struct(
            F.lit(length).alias("half_window_hours"),
            F.lit(sigma).alias("sigma"),
            F.count(F.col("verdicts")[index]).alias("n_scored"),
            F.count_if(F.col("verdicts")[index]).alias("n_spikes"),
            F.count_if(F.col("verdicts")[index] != F.col("usual")).alias("n_changed"),
        )
        for index, (length, sigma) in enumerate(param_grid)
    ]
    return (
        join_scores_to_events(events, spike_flags)
        .agg(F.array(*count_aggs).alias("tallies"))
        .select(F.inline("tallies"))
    )


@job
def placebo_spike_rate(
    spark: SparkSession, data_dir: str, min_magnitude: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Estimate each article's false positive rate by testing a placebo event at every hour.

    Trials are split by whether their response period contains a strong quake, making a detection a true positive.
    """
    strong_events = get_strong_events(
        read_table(spark, data_dir, "seismic_events"), min_magnitude
    )
    pre_event_hours = (
        window_hours(strong_events, after=0)
        .select("hour")
        .distinct()
        .withColumn("strong", F.lit(True))
    )
    response_window = (
        Window.partitionBy("article").orderBy("hour").rangeBetween(0, HALF_WINDOW_HOURS)
    )
    baseline = Moments.unpack("baseline")
    return (
        with_trailing_baseline(
            article_series(read_table(spark, data_dir, "api_pageviews"))
        )
        .withColumns(
            {
                "n_response": F.count("*").over(response_window),
                "peak": F.max("views").over(response_window),
            }
        )
        .filter((baseline.n >= MIN_HOURS) & (F.col("n_response") >= MIN_HOURS))
        .join(broadcast_if_small(pre_event_hours), "hour", "left")
        .groupBy("article", F.col("strong").isNotNull().alias("strong_quake"))
        .agg(
            F.count("*").alias("n_trials"),
            F.count_if(baseline.reached_by("peak")).alias("n_fired"),
        )
        .withColumn("fire_rate", F.col("n_fired") / F.col("n_trials"))
    )


@job
def spike_episodes_attribution(
    spark: SparkSession,
    data_dir: str,
    min_magnitude: float = 5.0,
    max_delay_hours: int = 6,
) -> DataFrame:
    """Find spike episodes in every article and attribute each to the strongest quake shortly before it, if any.

    Starting from spikes rather than events also reveals the episodes that no quake explains.
    """
    hour = F.col("hour")
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    run_id = hour - F.row_number().over(Window.partitionBy("article").orderBy(hour))
    episodes = (
        find_spike_hours(article_series(read_table(spark, data_dir, "api_pageviews")))
        .withColumn("run", run_id)
        .groupBy("article", "run")
        .agg(
            F.min(hour).alias("hour"),
            F.count("*").alias("n_hours"),
            F.max("views").alias("peak_views"),
        )
    )
    candidate_causes = (
        get_strong_events(read_table(spark, data_dir, "seismic_events"), min_magnitude)
        .withColumn(
            "hour",
            F.explode(F.sequence("event_hour", window_end_hour(max_delay_hours))),
        )
        .groupBy(hour)
        .agg(F.max(strength()).alias("cause"))
    )
    return episodes.join(broadcast_if_small(candidate_causes), "hour", "left").select(
        "article",
        hour_to_timestamp(hour).alias("start_ts"),
        hour_to_timestamp(hour + F.col("n_hours") - 1).alias("end_ts"),
        "n_hours",
        "peak_views",
        "cause.event_id",
        "cause.magnitude",
    )
