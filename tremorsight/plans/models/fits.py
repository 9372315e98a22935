"""Least-squares fits of the size and decay rate of the pageview response to an earthquake."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.functions.hours import hour_to_timestamp
from tremorsight.functions.stats import Moments, has_multiple_values
from tremorsight.operators.events import (
    has_plausible_depth,
    has_plausible_magnitude,
    get_regional_events,
    get_timed_events,
)
from tremorsight.operators.pageviews import (
    get_non_null_hourly_totals,
    get_series_for_articles,
)
from tremorsight.operators.spikes import get_responses_with_peak, score_on_regions
from tremorsight.operators.windows import SLOT_KEY, join_scores_to_events
from tremorsight.registry import job
from tremorsight.sources.tables import read_table

# Two features are numerically collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12
# Hourly slopes at or above this are treated as no decay; the half-life would be a month or more.
_SLOWEST_DECAY = -0.001


def fit_two_feature_ols(
    df: DataFrame, target: str, feature_a: str, feature_b: str
) -> DataFrame:
    """Return one row with the ordinary least squares fit of ``target`` on two features and an intercept.

    The fit is solved in closed form from covariances computed in a single pass. It is null if the
    solution is not unique or the target is constant.
    """
    moments = df.agg(
        F.count("*").alias("n"),
        (
            has_multiple_values(feature_a)
            & has_multiple_values(feature_b)
            & has_multiple_values(target)
        ).alias("all_vary"),
        *[
            F.avg(name).alias(f"mean_{alias}")
            for alias, name in {"a": feature_a, "b": feature_b, "y": target}.items()
        ],
        *[
            F.var_pop(name).alias(alias)
            for alias, name in {"aa": feature_a, "bb": feature_b, "yy": target}.items()
        ],
        F.covar_pop(feature_a, feature_b).alias("ab"),
        F.covar_pop(feature_a, target).alias("ay"),
        F.covar_pop(feature_b, target).alias("by"),
    )
    var_a, var_b, var_y, cov_ab, cov_ay, cov_by = map(
        F.col, ("aa", "bb", "yy", "ab", "ay", "by")
    )
    determinant = var_a * var_b - cov_ab * cov_ab
    determinant = F.when(
        F.col("all_vary")
        & (F.col("n") >= 3)
        & (determinant > _COLLINEARITY_TOLERANCE * var_a * var_b),
        determinant,
    )
    coef_a = (var_b * cov_ay - cov_ab * cov_by) / determinant
    coef_b = (var_a * cov_by - cov_ab * cov_ay) / determinant
    return moments.select(
        "n",
        (F.col("mean_y") - coef_a * F.col("mean_a") - coef_b * F.col("mean_b")).alias(
            "intercept"
        ),
        coef_a.alias(f"coef_{feature_a}"),
        coef_b.alias(f"coef_{feature_b}"),
        F.try_divide(coef_a * cov_ay + coef_b * cov_by, var_y).alias("r_squared"),
    )


@job
def attention_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the region article's log peak ratio on earthquake magnitude and depth.

    The target is ``log((peak + 1) / (baseline mean + 1))``. Add-one smoothing keeps articles with zero views.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude", "depth_km"
    )
    events = events.filter(has_plausible_magnitude() & has_plausible_depth())
    series = get_series_for_articles(
        read_table(spark, data_dir, "api_pageviews"), events
    ).filter(F.col("views") >= 0)
    baseline = Moments.unpack("baseline")
    log_peak_ratio = F.log(
        (F.col("peak_views") + 1.0) * baseline.n / (baseline.total + baseline.n)
    )
    observations = score_on_regions(events, series).withColumn("rise", log_peak_ratio)
    return fit_two_feature_ols(
        observations, "rise", "magnitude", "depth_km"
    ).withColumnRenamed("n", "n_events")


@job
def attention_decay_fit(
    spark: SparkSession, data_dir: str, fit_hours: int = 24
) -> DataFrame:
    """Fit an exponential decay to the excess views after each earthquake's peak and estimate its half-life."""
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    hours_since_peak = F.col("hour") - F.col("peak")
    excess = Moments.unpack("baseline").excess("views")
    fits = (
        get_responses_with_peak(
            events,
            get_non_null_hourly_totals(read_table(spark, data_dir, "api_pageviews")),
        )
        .filter(hours_since_peak.between(0, fit_hours) & (excess > 0))
        .withColumns({"x": hours_since_peak, "y": F.log(excess)})
        .groupBy(*SLOT_KEY, hour_to_timestamp("peak").alias("peak_hour"))
        .agg(
            F.count("*").alias("n_points"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_slope("y", "x").alias("slope"),
        )
        .filter(F.col("n_points") >= 3)
        .withColumn(
            "half_life_hours",
            F.when(F.col("slope") < _SLOWEST_DECAY, -math.log(2) / F.col("slope")),
        )
    )
    return join_scores_to_events(events, fits).drop(*SLOT_KEY, "event_time")
