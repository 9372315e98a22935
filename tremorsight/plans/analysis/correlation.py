"""Correlation and lag analysis between earthquakes and pageviews."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize
from tremorsight.functions.stats import Moments, clamp_correlation, exact, pearson
from tremorsight.operators.events import (
    has_plausible_magnitude,
    get_regional_events,
    get_timed_events,
)
from tremorsight.operators.pageviews import (
    article_series,
    dump_counts,
    get_non_null_hourly_totals,
    get_loaded_hours,
    get_series_for_articles,
)
from tremorsight.operators.ranks import average_ranks
from tremorsight.operators.spikes import MIN_HOURS, score_on_regions
from tremorsight.operators.windows import SLOT_KEY, align_totals, join_scores_to_events
from tremorsight.registry import job
from tremorsight.sources.api import ENGLISH_PROJECT
from tremorsight.sources.tables import read_table

# By seismological convention, earthquakes at less than this depth are shallow.
SHALLOW_KM = 70

# Magnitudes are treated as constant if their variance is below this fraction of their mean square.
_ROUNDING_TOLERANCE = 1e-11


@job
def event_lag_correlation(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = (1, 2, 3, 6, 12, 24)
) -> DataFrame:
    """Compute the autocorrelation of pageviews in each earthquake's window at the given lags.

    A sustained response appears at short lags, and daily seasonality at lag 24. Lags are measured in hours
    rather than rows, so a missing hour produces no pair.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("hour")
    lagged_views = [
        F.struct(
            F.lit(lag).alias("lag_hours"),
            F.max("views").over(slot_window.rangeBetween(-lag, -lag)).alias("earlier"),
        )
        for lag in sorted(set(lags))
    ]
    correlations = (
        align_totals(
            events,
            get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews")),
        )
        .withColumn("lagged", F.array(*lagged_views))
        .select(*SLOT_KEY, "views", F.inline("lagged"))
        .filter(F.col("earlier").isNotNull())
        .groupBy(*SLOT_KEY, "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            pearson("views", "earlier").alias("correlation"),
        )
    )
    return join_scores_to_events(events, correlations).drop(*SLOT_KEY, "event_time")


@job
def seismicity_lag_correlation(
    spark: SparkSession, data_dir: str, min_lag: int = -6, max_lag: int = 24
) -> DataFrame:
    """Cross-correlate each article's hourly views with the maximum hourly magnitude at each lead and lag.

    A peak at a positive lag indicates a response and its delay. Negative lags serve as a control,
    since views cannot cause earthquakes.
    """
    activity = (
        get_timed_events(read_table(spark, data_dir, "seismic_events"), "magnitude")
        .filter(has_plausible_magnitude())
        .groupBy("event_hour")
        .agg(F.max("magnitude").alias("activity"))
    )
    lags = range(min_lag, max_lag + 1)
    lagged_activity = (
        activity.withColumn(
            "lag", F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag)))
        )
        .groupBy((F.col("event_hour") + F.col("lag")).alias("hour"))
        .agg(
            F.array(
                *[F.max(F.when(F.col("lag") == lag, F.col("activity"))) for lag in lags]
            ).alias("activities")
        )
    )

    def build_lag_sums(lag: int) -> Column:
        activity = F.zeroifnull(F.col("activities")[lag - min_lag])
        terms = {
            "total": activity,
            "squares": activity * activity,
            "products": activity * F.col("views"),
        }
        return F.struct(
            F.lit(lag).alias("lag_hours"),
            *[F.sum(term).alias(name) for name, term in terms.items()],
        )

    # Repartition by article first to avoid shuffling the partial sums for every lag.
    lag_stats = (
        article_series(read_table(spark, data_dir, "api_pageviews"))
        .repartition("article")
        .join(broadcast_if_small(lagged_activity), "hour", "left")
        .groupBy("article")
        .agg(
            Moments.of("views").pack().alias("views"),
            F.array(*map(build_lag_sums, lags)).alias("lags"),
        )
        .select("article", "views", F.inline("lags"))
    )
    views = Moments.unpack("views")
    total = F.col("total")
    sum_squares = F.col("squares")
    scatter = views.n * sum_squares - total * total
    can_correlate = (
        (views.n >= 3)
        & (views.scatter > 0)
        & (scatter > _ROUNDING_TOLERANCE * views.n * sum_squares)
    )
    correlation = (views.n * F.col("products") - total * views.total) / F.sqrt(
        scatter * views.scatter
    )
    correlation = F.when(can_correlate, clamp_correlation(correlation))
    return lag_stats.select(
        "article",
        "lag_hours",
        views.n.alias("n_pairs"),
        correlation.alias("correlation"),
    )


@job
def magnitude_attention_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate earthquake magnitude with the regional article's peak ratio, overall and by depth class.

    The peak ratio grows much faster than linearly, so the Spearman rank correlation is also reported.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude", "depth_km"
    )
    events = events.filter(has_plausible_magnitude())
    scores = score_on_regions(
        events,
        get_series_for_articles(read_table(spark, data_dir, "api_pageviews"), events),
    )
    depth = F.col("depth_km")
    event_depth_class = F.when(depth < SHALLOW_KM, "shallow").when(
        depth >= SHALLOW_KM, "deep"
    )
    depth_class = F.explode(
        F.array_compact(F.array(F.lit("all"), event_depth_class))
    ).alias("depth_class")
    pairs = materialize(
        scores.filter(F.col("baseline_avg") > 0).select(
            depth_class, "magnitude", "peak_ratio"
        )
    )
    ranked = pairs
    for name in ("magnitude", "peak_ratio"):
        ranked = ranked.join(
            average_ranks(pairs, ["depth_class"], name, f"{name}_rank"),
            ["depth_class", name],
        )
    return ranked.groupBy("depth_class").agg(
        F.count("*").alias("n_events"),
        pearson("magnitude", "peak_ratio").alias("pearson"),
        pearson("magnitude_rank", "peak_ratio_rank").alias("spearman"),
    )


@job
def related_articles(
    spark: SparkSession,
    data_dir: str,
    anchor_project: str = ENGLISH_PROJECT,
    anchor_article: str = "Earthquake",
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Correlate the hourly views of pages in all projects with an anchor article to find pages to monitor.

    A page missing from a loaded hour counts as 0 views. Zeros do not contribute to the sums or cross
    products, so the correlation over all loaded hours can be computed from the existing rows alone.
    """
    dump = read_table(spark, data_dir, "dump_pageviews")
    is_anchor = (F.col("project") == anchor_project) & (
        F.col("article") == anchor_article
    )
    anchor_counts = dump_counts(dump.filter(is_anchor)).select(
        "hour", F.col("views").alias("anchor_views")
    )
    anchor_counts = broadcast_if_small(anchor_counts)
    anchor_vector = get_loaded_hours(dump).join(anchor_counts, "hour", "left")
    anchor_moments = anchor_vector.agg(
        Moments.of(F.zeroifnull("anchor_views")).pack()
    ).scalar()

    page_stats = (
        dump_counts(dump.filter(~is_anchor))
        .join(anchor_counts, "hour", "left")
        .groupBy("project", "article")
        .agg(
            Moments.of("views").pack().alias("counted"),
            F.zeroifnull(F.sum(exact("views") * exact("anchor_views"))).alias(
                "products"
            ),
        )
        .filter(F.col("counted.n") >= min_hours)
        .withColumn("anchor", anchor_moments)
    )
    observed = Moments.unpack("counted")
    anchor = Moments.unpack("anchor")
    zero_filled = dataclasses.replace(observed, n=anchor.n)
    scaled_covariance = (
        anchor.n * F.col("products") - exact(zero_filled.total) * exact(anchor.total)
    ).cast("double")
    correlation = clamp_correlation(
        F.try_divide(scaled_covariance, F.sqrt(zero_filled.scatter * anchor.scatter))
    )
    return page_stats.select(
        "project",
        "article",
        observed.n.alias("n_hours"),
        observed.total.alias("total_views"),
        correlation.alias("correlation"),
    )
