"""Classifier that predicts, when an earthquake is reported, whether its region article will spike."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import materialize
from tremorsight.functions.hours import hour_of, parse_utc
from tremorsight.operators.events import (
    has_plausible_depth,
    has_plausible_magnitude,
    get_regional_events,
)
from tremorsight.operators.pageviews import get_series_for_articles
from tremorsight.operators.spikes import score_on_regions
from tremorsight.operators.windows import window_end_hour
from tremorsight.registry import job
from tremorsight.sources.tables import read_table

DEFAULT_TRAIN_UNTIL = parse_utc("2025-03-20")

# Imputed when the feed value is missing or implausible; most earthquakes are small and shallow.
_USUAL_MAGNITUDE = 1.5
_USUAL_DEPTH_KM = 30.0
_RIDGE = 0.01


def predict_spikes(train_events: DataFrame, events: DataFrame) -> DataFrame:
    """Train on the ``spiked`` label of ``train_events`` and add a spike ``probability`` column to ``events``.

    The model is a logistic regression on squared magnitude and depth. Squaring keeps the curve flat at
    magnitudes too low to be felt, where spikes are noise, and steep at higher ones. If either class is missing
    from the training set, every event gets the Laplace-smoothed training spike rate.
    """
    n_events, n_spikes = train_events.agg(F.count("*"), F.count_if("spiked")).first()
    if n_spikes in (0, n_events):
        return events.withColumn("probability", F.lit((n_spikes + 1) / (n_events + 2)))

    magnitude = F.when(has_plausible_magnitude(), F.col("magnitude")).otherwise(
        _USUAL_MAGNITUDE
    )
    depth = F.when(has_plausible_depth(), F.col("depth_km")).otherwise(_USUAL_DEPTH_KM)
    # Scale the features so that L2 regularisation shrinks the depth coefficient but barely affects magnitude.
    features = [magnitude * magnitude, depth / 800]
    train_data = train_events.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("spiked").cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=_RIDGE, standardization=False, family="binomial"
    ).fit(train_data)
    # Avoid model.transform: it serialises the training summary, and with it the SparkSession, into the tasks.
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    ]
    return events.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


@job
def spike_classifier(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = DEFAULT_TRAIN_UNTIL,
    response_hours: int = 6,
) -> DataFrame:
    """Train on earthquakes before ``train_until`` and predict region article spikes for the later ones.

    Events whose response window extends past ``train_until`` are excluded from training to prevent data
    leakage from views recorded after a test event. The actual label is returned with each prediction.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude", "depth_km"
    )
    scores = score_on_regions(
        events,
        get_series_for_articles(read_table(spark, data_dir, "api_pageviews"), events),
        response_hours,
    )
    labelled_events = materialize(
        scores.filter(F.col("baseline_hours") >= 2).select(
            "event_id",
            "event_time",
            "event_hour",
            "magnitude",
            "depth_km",
            F.col("spike_detected").alias("spiked"),
        )
    )
    train_events = labelled_events.filter(
        window_end_hour(response_hours) < hour_of(F.lit(train_until))
    )
    test_events = labelled_events.filter(F.col("event_time") >= F.lit(train_until))
    return predict_spikes(train_events, test_events).select(
        "event_id", "spiked", "probability"
    )
