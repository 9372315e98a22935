"""Attribution of a region's excess views to earthquakes with overlapping responses.

An article's excess over its baseline is modelled as a sum of response curves, one per hour with
earthquakes in its region. Each rises as the news spreads and then decays exponentially. All amplitudes
are fitted jointly by non-negative least squares (NNLS), so an aftershock is credited only with the views
that the decaying main shock response does not explain.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import materialize
from tremorsight.functions.hours import MICROS_PER_HOUR, hour_of_day, hour_to_timestamp
from tremorsight.operators.events import has_plausible_magnitude, get_regional_events
from tremorsight.operators.pageviews import get_series_for_articles
from tremorsight.operators.windows import HALF_WINDOW_HOURS
from tremorsight.plans.models.nonnegative import solve_nonnegative
from tremorsight.registry import job
from tremorsight.session import ship_library
from tremorsight.sources.tables import read_table

HALF_LIVES_HOURS = (2.0, 4.0, 6.0, 8.0, 12.0, 24.0)
# Half-life of the ramp-up: the time for the news to reach half of the remaining audience.
SPREAD_HOURS = 0.5

_HEIGHTS_SCHEMA = "article STRING, event_hour BIGINT, half_life_hours DOUBLE, height DOUBLE, explained DOUBLE"


def response_shape(
    elapsed_hours: np.ndarray | Column, half_life: float | Column
) -> np.ndarray | Column:
    """Evaluate the unit-amplitude response curve at ``elapsed_hours`` after an earthquake."""
    return (1 - 0.5 ** (elapsed_hours / SPREAD_HOURS)) * 0.5 ** (
        elapsed_hours / half_life
    )


def fit_responses(
    excess: DataFrame,
    onsets: DataFrame,
    half_lives: Sequence[float],
    response_hours: int,
) -> DataFrame:
    """Return the fitted ``response`` per onset and observed hour, using each article's best-fitting half-life.

    Both inputs have at most one row per article and hour. ``exposure`` is the fraction of the first hour remaining
    after the onset. Onsets more than ``response_hours`` apart do not overlap, so an article's history is split into
    episodes at those gaps, and each episode is solved exactly and independently.
    """
    ship_library(excess.sparkSession)
    onset_window = Window.partitionBy("article").orderBy("event_hour")
    event_hour = F.col("event_hour")
    flagged_onsets = onsets.withColumn(
        "is_apart", event_hour - F.lag(event_hour).over(onset_window) > response_hours
    )
    episodes = flagged_onsets.withColumn(
        "episode", F.count_if("is_apart").over(onset_window)
    )
    episode_hours = episodes.withColumn(
        "hour", F.explode(F.sequence(event_hour, event_hour + response_hours))
    )
    observed = materialize(
        episode_hours.hint("merge").join(excess, ["article", "hour"])
    )

    def fit_episode(episode: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            [
                _fit_heights(episode, half_life, response_hours)
                for half_life in sorted(set(half_lives))
            ]
        )

    amplitudes = materialize(
        observed.groupBy("article", "episode").applyInPandas(
            fit_episode, _HEIGHTS_SCHEMA
        )
    )
    fit_scores = amplitudes.groupBy("article", "half_life_hours").agg(
        F.sum("explained").alias("explained")
    )
    best_half_life = F.max_by(
        "half_life_hours", F.struct("explained", F.negative("half_life_hours"))
    ).alias("half_life_hours")
    best_fits = amplitudes.join(
        fit_scores.groupBy("article").agg(best_half_life),
        ["article", "half_life_hours"],
    )
    unit_response = response_shape(
        F.col("hour") - event_hour + F.col("exposure"), F.col("half_life_hours")
    )
    responses = observed.join(best_fits, ["article", "event_hour"]).withColumn(
        "response", F.col("height") * unit_response
    )
    return responses.withColumn(
        "all_responses", F.sum("response").over(Window.partitionBy("article", "hour"))
    )


def _fit_heights(
    episode: pd.DataFrame, half_life: float, response_hours: int
) -> pd.DataFrame:
    """Return each onset's fitted amplitude (``height``) and its contribution to the explained sum of squares."""
    onset_hours, onset_idx = np.unique(episode.event_hour, return_inverse=True)
    lags = (episode.hour - episode.event_hour).to_numpy()
    unit_response = response_shape(lags + episode.exposure.to_numpy(), half_life)
    # One row per onset and one column per hourly lag, zero-padded beyond the response window.
    basis = np.zeros((len(onset_hours), 2 * response_hours + 2))
    basis[onset_idx, lags] = unit_response
    row_idx = np.arange(len(onset_hours))
    banded_gram = np.zeros(
        (
            len(onset_hours),
            (
                np.searchsorted(onset_hours, onset_hours + response_hours, "right")
                - row_idx
            ).max(),
        )
    )
    for offset in range(banded_gram.shape[1]):
        earlier_idx = row_idx[: len(onset_hours) - offset]
        shifted_lags = (onset_hours[offset:] - onset_hours[earlier_idx]).clip(
            max=response_hours + 1
        )[:, None] + np.arange(response_hours + 1)
        banded_gram[earlier_idx, offset] = (
            basis[earlier_idx[:, None], shifted_lags]
            * basis[offset:, : response_hours + 1]
        ).sum(axis=1)
    rhs = np.bincount(onset_idx, unit_response * episode.excess)
    amplitudes = solve_nonnegative(banded_gram, rhs)
    fitted = {
        "event_hour": onset_hours,
        "half_life_hours": float(half_life),
        "height": amplitudes,
        "explained": amplitudes * rhs,
    }
    return pd.DataFrame({"article": episode.article.iloc[0], **fitted})


@job
def overlapping_event_attribution(
    spark: SparkSession,
    data_dir: str,
    half_lives: Sequence[float] = HALF_LIVES_HOURS,
    response_hours: int = HALF_WINDOW_HOURS,
) -> DataFrame:
    """Attribute a region article's hourly excess views to the earthquakes whose response windows cover that hour.

    Returns one row per event and observed hour. ``excess_views`` is the view count above the article's
    median for that hour of day. Within an hour, ``share`` values are proportional to the fitted responses
    and sum to 1, or are all 0 if the fit finds no response. Hourly data cannot distinguish events in the
    same hour, so their share is split by ground motion, which grows tenfold per unit of magnitude.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude"
    ).select(
        "event_id",
        "article",
        "event_hour",
        F.pow(
            10.0, F.when(has_plausible_magnitude(), F.col("magnitude")).otherwise(0.0)
        ).alias("motion"),
        (
            1
            - F.pmod(F.unix_micros("event_time"), F.lit(MICROS_PER_HOUR))
            / MICROS_PER_HOUR
        ).alias("rest_of_hour"),
    )
    onsets = events.groupBy("article", "event_hour").agg(
        F.sum("motion").alias("onset_motion"),
        (F.sum(F.col("rest_of_hour") * F.col("motion")) / F.sum("motion")).alias(
            "exposure"
        ),
    )
    series = get_series_for_articles(
        read_table(spark, data_dir, "api_pageviews"), events
    ).where(F.col("views") >= 0)
    seasonal_median = F.median("views").over(
        Window.partitionBy("article", hour_of_day("hour"))
    )
    excess = series.repartition("article").select(
        "article", "hour", (F.col("views") - seasonal_median).alias("excess")
    )
    responses = fit_responses(excess, onsets, half_lives, response_hours)

    motion_share = F.col("motion") / F.col("onset_motion")
    excess_views = F.greatest("excess", F.lit(0.0))
    share = F.zeroifnull(F.try_divide("response", "all_responses")) * motion_share
    return events.join(responses.hint("merge"), ["article", "event_hour"]).select(
        "event_id",
        "article",
        hour_to_timestamp("hour").alias("hour_ts"),
        excess_views.alias("excess_views"),
        (F.col("response") * motion_share).alias("fitted_views"),
        share.alias("share"),
        (excess_views * share).alias("attributed_views"),
        "half_life_hours",
    )
