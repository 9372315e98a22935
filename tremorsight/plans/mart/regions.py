"""Pageview metrics for the article about the region where an earthquake occurred."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, materialize
from tremorsight.functions.hours import (
    hour_to_timestamp,
    add_hours,
    whole_seconds_between,
)
from tremorsight.operators.events import get_regional_events
from tremorsight.operators.pageviews import (
    article_series,
    get_series_for_articles,
    sum_by_hour,
)
from tremorsight.operators.ranks import summarise_with_median
from tremorsight.operators.spikes import (
    rises_above_baseline,
    score_on_regions,
    with_baseline,
)
from tremorsight.operators.windows import (
    ARTICLE_SLOT_KEY,
    align_articles,
    get_article_slots,
    when_baseline,
    join_scores_to_events,
    hours_from_event,
    in_baseline,
    when_response,
)
from tremorsight.registry import job
from tremorsight.sources.tables import read_table


@job
def event_region_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the spike test on each earthquake's region article, which limits interference from other events."""
    events = get_regional_events(read_table(spark, data_dir, "seismic_events"))
    series = get_series_for_articles(
        read_table(spark, data_dir, "api_pageviews"), events
    )
    return score_on_regions(events, series).select(
        "event_id",
        "article",
        "baseline_hours",
        "response_hours",
        "baseline_avg",
        "spike_threshold",
        "peak_views",
        "peak_ratio",
        "spike_detected",
    )


@job
def event_control_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the lift of a region article by the lift of all other articles over the same hours.

    This isolates the response to the earthquake by controlling for weekends, outages and site-wide trends.
    """
    events = get_regional_events(read_table(spark, data_dir, "seismic_events"))
    series = materialize(article_series(read_table(spark, data_dir, "api_pageviews")))
    site_totals = broadcast_if_small(
        sum_by_hour(series).withColumnRenamed("views", "site_views")
    )

    def compute_lift(views: Column) -> Column:
        return F.try_divide(F.avg(when_response(views)), F.avg(when_baseline(views)))

    lifts = score_on_regions(
        events,
        series.join(site_totals, "hour"),
        article_ratio=compute_lift(F.col("views")),
        control_ratio=compute_lift(F.col("site_views") - F.col("views")),
    )
    adjusted_lift = F.try_divide("article_ratio", "control_ratio").alias(
        "adjusted_lift"
    )
    return lifts.select(
        "event_id", "article", "article_ratio", "control_ratio", adjusted_lift
    )


@job
def attention_lead_time(
    spark: SparkSession, data_dir: str, response_hours: int = 6
) -> DataFrame:
    """Compute the lead time of pageviews over the feed for each earthquake whose region article spiked.

    ``lead_seconds`` is measured from the end of the first spike hour to the first poll that listed the event,
    so it is positive when the spike came first. ``first_magnitude`` is the magnitude reported by that poll.
    """
    raw_events = read_table(spark, data_dir, "seismic_events")
    events = get_regional_events(raw_events, "magnitude")
    series = get_series_for_articles(
        read_table(spark, data_dir, "api_pageviews"), events
    )
    group_keys = ["block", *ARTICLE_SLOT_KEY]
    onsets = (
        with_baseline(
            align_articles(get_article_slots(events), series, response_hours),
            group_keys,
        )
        .filter(~in_baseline() & rises_above_baseline())
        .groupBy(*group_keys)
        .agg(hour_to_timestamp(F.min("hour")).alias("onset_hour"))
    )
    earliest = F.min(F.struct("ingest_time", "updated_time", "magnitude"))
    first_reports = raw_events.groupBy("event_id").agg(
        earliest.magnitude.alias("first_magnitude"),
        earliest.ingest_time.alias("first_listed"),
    )
    lead_seconds = whole_seconds_between(
        add_hours("onset_hour", 1), "first_listed"
    ).alias("lead_seconds")
    spiked_events = join_scores_to_events(events, onsets, ARTICLE_SLOT_KEY).join(
        first_reports, "event_id"
    )
    return spiked_events.select(
        "event_id",
        "article",
        "magnitude",
        "first_magnitude",
        "first_listed",
        "onset_hour",
        lead_seconds,
    )


@job
def event_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average response curve of region articles for each integer magnitude band.

    Hourly views are normalised by each event's baseline, so high- and low-traffic regions have equal
    weight. Events with the same region, slot and band have the same curve, which is computed once
    and weighted by the event count.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude"
    ).dropna(subset="magnitude")
    series = get_series_for_articles(
        read_table(spark, data_dir, "api_pageviews"), events
    )
    slots = events.groupBy(
        *ARTICLE_SLOT_KEY, F.floor("magnitude").alias("magnitude_band")
    ).agg(F.count("*").alias("weight"))

    window = Window.partitionBy("block", *ARTICLE_SLOT_KEY, "magnitude_band")
    offset = F.col("hours_from_event")
    weight = F.col("weight")
    # The hours just before and after an event both have offset 0; count the event only once at that offset.
    is_duplicate_offset = (offset == 0) & (F.col("hour") > F.col("first_response_hour"))
    ratios = (
        align_articles(slots, series)
        .withColumns(
            {
                "hours_from_event": hours_from_event(),
                "baseline_avg": F.avg(when_baseline()).over(window),
                "first_response_hour": F.min(when_response("hour")).over(window),
            }
        )
        .filter(F.col("baseline_avg") > 0)
        .select(
            "magnitude_band",
            offset,
            weight,
            F.when(~is_duplicate_offset, weight).alias("event_weight"),
            (F.col("views") / F.col("baseline_avg")).alias("ratio"),
        )
    )
    curve = summarise_with_median(
        materialize(ratios),
        ["magnitude_band", "hours_from_event"],
        "ratio",
        weight,
        "median_ratio",
        n_events="event_weight",
        n_values=weight,
        ratio_sum=F.col("ratio") * weight,
    )
    mean_ratio = (F.col("ratio_sum") / F.col("n_values")).alias("mean_ratio")
    return curve.select(
        "magnitude_band", offset, "n_events", "n_values", mean_ratio, "median_ratio"
    )
