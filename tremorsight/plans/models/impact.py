"""Causal impact of strong earthquakes on pageviews, estimated against a counterfactual."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize
from tremorsight.functions.hours import HOURS_PER_DAY, hour_to_date, hour_of_day
from tremorsight.operators.events import STRONG_MAGNITUDE, get_regional_events
from tremorsight.operators.pageviews import article_series
from tremorsight.operators.windows import (
    ARTICLE_SLOT_KEY,
    align_articles,
    get_article_slots,
    join_scores_to_events,
    in_baseline,
    window_hours,
)
from tremorsight.registry import job
from tremorsight.sources.tables import read_table

# Articles with a higher lift in the day after strong earthquakes are affected by them and cannot be controls.
MAX_CONTROL_LIFT = 1.15
# Cap a control's views at this multiple of its mean so that unrelated spikes do not distort the index.
MAX_CONTROL_SWING = 4.0
# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96


def compute_control_index(
    series: DataFrame, events: DataFrame, strong_events: DataFrame
) -> DataFrame:
    """Return the hourly views of the control articles as a multiple of their mean.

    An article is a control if it is not the region of any earthquake and shows no lift after strong ones.
    """
    post_event_hours = (
        window_hours(strong_events, after=HOURS_PER_DAY - 1)
        .filter(~in_baseline())
        .select("hour")
        .distinct()
    )
    candidate_series = series.join(
        events.select("article").distinct(), "article", "left_anti"
    )
    views = F.col("views")
    is_post_event = F.col("shaken").isNotNull()
    controls = (
        candidate_series.join(
            broadcast_if_small(post_event_hours.withColumn("shaken", F.lit(True))),
            "hour",
            "left",
        )
        .groupBy("article")
        .agg(
            F.avg(F.when(~is_post_event, views)).alias("level"),
            F.avg(F.when(is_post_event, views)).alias("shaken_level"),
        )
        .filter(
            (F.col("level") > 0)
            & (F.col("shaken_level") <= F.col("level") * MAX_CONTROL_LIFT)
        )
    )
    capped_views = F.least(views, F.col("level") * MAX_CONTROL_SWING)
    return (
        candidate_series.join(controls, "article")
        .groupBy("hour")
        .agg((F.sum(capped_views) / F.sum("level")).alias("index"))
    )


def with_counterfactual(
    series: DataFrame, control_index: DataFrame, strong_events: DataFrame
) -> DataFrame:
    """Return the series of the affected regions, with ``is_quiet`` and the counterfactual ``expected`` views.

    For each hour of day, an article's ratio to the control index is estimated from its quiet hours: those
    outside the response window of every strong earthquake in its region. An hour of day with no quiet
    observations falls back to the article's overall ratio. The index defaults to 1 where no control has data.
    """
    affected_hours = (
        window_hours(strong_events, ["article"])
        .filter(~in_baseline())
        .select("article", "hour")
        .distinct()
    )

    def compute_index_ratio(*partition_cols: Column) -> Column:
        window = Window.partitionBy("article", *partition_cols)
        views_sum, index_sum = (
            F.sum(F.when(F.col("is_quiet"), F.col(name))).over(window)
            for name in ("views", "index")
        )
        return F.try_divide(views_sum, index_sum)

    return (
        series.join(strong_events.select("article").distinct(), "article", "left_semi")
        .join(broadcast_if_small(control_index), "hour", "left")
        .join(
            affected_hours.withColumn("is_quiet", F.lit(False)).hint("merge"),
            ["article", "hour"],
            "left",
        )
        .fillna({"index": 1.0, "is_quiet": True})
        .withColumn("overall_ratio", compute_index_ratio())
        .withColumn(
            "expected",
            F.coalesce(compute_index_ratio(hour_of_day("hour")), "overall_ratio")
            * F.col("index"),
        )
        .filter(F.col("expected").isNotNull())
    )


def _estimate_hourly_error_variance(predictions: DataFrame) -> DataFrame:
    """Estimate, per article, the variance that each hour contributes to a sum of residuals.

    Hourly residuals are autocorrelated, so the variance is estimated from daily sums.
    """
    daily_residuals = (
        predictions.filter("is_quiet")
        .groupBy("article", hour_to_date("hour"))
        .agg(
            F.sum(F.col("views") - F.col("expected")).alias("error"),
            F.count("*").alias("n_hours"),
        )
    )
    degrees_of_freedom = F.count("*") - 1
    variance = (
        F.sum(F.pow("error", 2))
        / F.sum("n_hours")
        * F.try_divide(F.count("*"), degrees_of_freedom)
    )
    # First-order approximation of Student's t critical value, to correct for a small number of days.
    critical_value = Z_95 + F.try_divide(
        F.lit((Z_95**3 + Z_95) / 4), degrees_of_freedom
    )
    return daily_residuals.groupBy("article").agg(
        F.sum("n_hours").alias("n_training_hours"),
        variance.alias("variance"),
        critical_value.alias("critical"),
    )


@job
def event_counterfactual_impact(
    spark: SparkSession, data_dir: str, min_magnitude: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Estimate the extra views of the region article in the three days after each strong earthquake.

    ``extra_views`` is observed minus counterfactual views; ``extra_views_low`` and ``extra_views_high``
    bound its approximate 95% confidence interval. Two strong events in one region within three days are each
    credited with the full excess in their own window; use ``overlapping_event_attribution`` to split it. An
    event is omitted if its article has no pageview data after it, or no quiet hours to train on.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude"
    )
    strong_events = events.filter(F.col("magnitude") >= min_magnitude)
    series = materialize(
        article_series(read_table(spark, data_dir, "api_pageviews")).filter(
            F.col("views") >= 0
        )
    )
    predictions = materialize(
        with_counterfactual(
            series, compute_control_index(series, events, strong_events), strong_events
        )
    )

    response_totals = (
        align_articles(get_article_slots(strong_events), predictions)
        .filter(~in_baseline())
        .groupBy(*ARTICLE_SLOT_KEY)
        .agg(
            F.count("*").alias("n_hours"),
            F.sum("views").alias("observed_views"),
            F.sum("expected").alias("counterfactual_views"),
        )
        .join(_estimate_hourly_error_variance(predictions), "article")
    )
    extra_views = F.col("observed_views") - F.col("counterfactual_views")
    n_hours = F.col("n_hours")
    # The margin of error covers both residual noise in the predicted hours and parameter uncertainty.
    margin = F.col("critical") * F.sqrt(
        F.col("variance") * n_hours * (1 + n_hours / F.col("n_training_hours"))
    )
    return join_scores_to_events(
        strong_events, response_totals, ARTICLE_SLOT_KEY
    ).select(
        "event_id",
        "article",
        "magnitude",
        "n_training_hours",
        "n_hours",
        "observed_views",
        "counterfactual_views",
        extra_views.alias("extra_views"),
        (extra_views - margin).alias("extra_views_low"),
        (extra_views + margin).alias("extra_views_high"),
        F.try_divide(extra_views, "counterfactual_views").alias("relative_lift"),
    )
