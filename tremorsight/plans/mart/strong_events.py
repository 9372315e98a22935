"""Pageview response to each strong earthquake, across all projects and articles in the dumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize, collect_distinct_dates
from tremorsight.functions.hours import is_in_dates, hour_to_date, hour_to_timestamp
from tremorsight.functions.stats import exact
from tremorsight.operators.events import STRONG_MAGNITUDE, get_strong_events
from tremorsight.operators.latest import top_k
from tremorsight.operators.pageviews import dump_counts, get_loaded_hours
from tremorsight.operators.spikes import (
    has_min_hours,
    rises_above_baseline,
    run_spike_test,
    with_baseline,
)
from tremorsight.operators.windows import (
    SLOT_KEY,
    align_totals,
    when_baseline,
    join_scores_to_events,
    in_baseline,
    when_response,
    window_hours,
)
from tremorsight.registry import job
from tremorsight.sources.tables import read_table


def _read_strong_events_and_dump(
    spark: SparkSession, data_dir: str, min_magnitude: float
) -> tuple[DataFrame, DataFrame]:
    """Return the strong earthquakes and the dump rows for the dates their windows overlap."""
    events = materialize(
        get_strong_events(read_table(spark, data_dir, "seismic_events"), min_magnitude)
    )
    window_dates = collect_distinct_dates(window_hours(events), hour_to_date("hour"))
    return events, read_table(spark, data_dir, "dump_pageviews").filter(
        is_in_dates("view_date", window_dates)
    )


@job
def strong_event_top_articles(
    spark: SparkSession,
    data_dir: str,
    min_magnitude: float = STRONG_MAGNITUDE,
    top: int = 20,
) -> DataFrame:
    """Return the pages with the largest gain in hourly views after each strong earthquake, across all projects.

    A page missing from a loaded hour had zero views, so means are computed over all loaded hours.
    """
    events, dump = _read_strong_events_and_dump(spark, data_dir, min_magnitude)
    window = Window.partitionBy(*SLOT_KEY)
    hour_counts = {
        "baseline_hours": F.count_if(in_baseline()),
        "response_hours": F.count_if(~in_baseline()),
    }
    slot_hours = align_totals(events, get_loaded_hours(dump)).withColumns(
        {name: agg.over(window) for name, agg in hour_counts.items()}
    )
    page_totals = (
        dump_counts(dump)
        .join(
            broadcast_if_small(materialize(slot_hours.filter(has_min_hours(1)))), "hour"
        )
        .groupBy(*SLOT_KEY, *hour_counts, "project", "article")
        .agg(
            F.zeroifnull(F.sum(when_baseline())).alias("before"),
            F.zeroifnull(F.sum(when_response())).alias("after"),
        )
    )
    baseline_hours = F.col("baseline_hours")
    response_hours = F.col("response_hours")
    # Cross-multiply to keep the gain an integer, so floating-point error cannot break ties.
    scaled_gain = exact("after") * baseline_hours.cast("int") - exact(
        "before"
    ) * response_hours.cast("int")
    pages_with_gain = page_totals.withColumn("scaled_gain", scaled_gain).filter(
        F.col("scaled_gain") > 0
    )
    return join_scores_to_events(
        events,
        top_k(
            pages_with_gain,
            SLOT_KEY,
            [F.desc("scaled_gain"), "project", "article"],
            top,
        ),
    ).select(
        "event_id",
        "rank_no",
        "project",
        "article",
        (F.col("before") / baseline_hours).alias("baseline_avg"),
        (F.col("after") / response_hours).alias("response_avg"),
        (F.col("scaled_gain").cast("double") / (baseline_hours * response_hours)).alias(
            "gain"
        ),
    )


@job
def strong_event_project_response(
    spark: SparkSession, data_dir: str, min_magnitude: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Return the baseline, peak views and spike onset hour per strong earthquake and language project."""
    events, dump = _read_strong_events_and_dump(spark, data_dir, min_magnitude)
    totals = materialize(
        dump_counts(dump).groupBy("hour", "project").agg(F.sum("views").alias("views"))
    )
    active_project_hours = window_hours(events).hint("merge").join(totals, "hour")
    zero_filled = (
        window_hours(active_project_hours, ["project"])
        .join(broadcast_if_small(totals.select("hour").distinct()), "hour")
        .join(totals, ["hour", "project"], "left")
        .fillna({"views": 0})
    )
    group_keys = [*SLOT_KEY, "project"]
    onset = hour_to_timestamp(
        F.min(F.when(rises_above_baseline(), when_response("hour")))
    )
    scores = run_spike_test(
        with_baseline(zero_filled, group_keys), group_keys, onset_hour=onset
    ).filter(F.col("baseline_hours") >= 2)
    return join_scores_to_events(events, scores).select(
        "event_id",
        "project",
        "baseline_avg",
        "spike_threshold",
        "peak_views",
        "onset_hour",
    )
