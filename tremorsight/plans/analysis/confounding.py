"""Identify earthquakes that share a pageview spike: overlapping windows, aftershock sequences and ID aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import materialize, join_summary
from tremorsight.functions.stats import Moments
from tremorsight.operators.components import with_connected_component
from tremorsight.operators.events import get_regional_events, get_timed_events
from tremorsight.operators.neighbours import with_neighbour_stats
from tremorsight.operators.pageviews import get_series_for_articles
from tremorsight.operators.proximity import (
    ProximityThreshold,
    find_linked_cells,
    with_grid_cell,
)
from tremorsight.operators.windows import (
    ARTICLE_SLOT_KEY,
    HALF_WINDOW_HOURS,
    align_articles,
    get_article_slots,
    when_baseline,
    join_scores_to_events,
    when_response,
    with_slot,
)
from tremorsight.registry import job
from tremorsight.sources.feed import parse_payload_extras, split_ids
from tremorsight.sources.tables import read_table

AFTERSHOCK_PROXIMITY = ProximityThreshold(km=50.0, hours=HALF_WINDOW_HOURS)


def assign_sequences(
    raw_events: DataFrame, proximity: ProximityThreshold = AFTERSHOCK_PROXIMITY
) -> DataFrame:
    """Assign each event with valid coordinates to a sequence: a connected component of nearby events."""
    located_events = get_timed_events(
        raw_events, "latitude", "longitude", "magnitude"
    ).filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    events = materialize(
        with_grid_cell(located_events, proximity).select(
            "event_id", "event_time", "magnitude", "point", "cell"
        )
    )
    members = with_connected_component(
        events, "cell", find_linked_cells(events, proximity)
    )

    mainshock_sort_key = F.struct(
        F.col("magnitude").isNull(), F.negative("magnitude"), "event_time", "event_id"
    )
    sequences = members.groupBy("component").agg(
        F.min("event_id").alias("sequence_id"),
        F.count("*").alias("n_events"),
        F.min("event_time").alias("sequence_start"),
        F.max("event_time").alias("sequence_end"),
        F.min(mainshock_sort_key).event_id.alias("main_event_id"),
    )
    return join_summary(
        members.select("event_id", "component"), sequences, ["component"]
    ).drop("component")


@job
def event_window_overlaps(
    spark: SparkSession, data_dir: str, half_window_hours: int = HALF_WINDOW_HOURS
) -> DataFrame:
    """Count the other earthquakes in each event's window and find the strongest, to flag confounded spikes.

    An event is dominant if no other event in its window is larger. No event pairs are generated, so the
    cost scales with the number of events, however many share a window.
    """
    events = get_timed_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude"
    )
    strongest = F.col("strongest")
    magnitude = F.col("magnitude")
    return with_neighbour_stats(events, half_window_hours).select(
        "event_id",
        "n_before",
        "n_after",
        strongest.event_id.alias("strongest_id"),
        strongest.magnitude.alias("strongest_magnitude"),
        F.coalesce(magnitude >= strongest.magnitude, magnitude.isNotNull()).alias(
            "is_dominant"
        ),
    )


@job
def aftershock_sequences(
    spark: SparkSession,
    data_dir: str,
    km: float = AFTERSHOCK_PROXIMITY.km,
    hours: int = AFTERSHOCK_PROXIMITY.hours,
) -> DataFrame:
    """Cluster earthquakes transitively by proximity in space and time, and identify each cluster's mainshock.

    A mainshock and its aftershocks cause a single pageview spike, which should be attributed only once.
    """
    return assign_sequences(
        read_table(spark, data_dir, "seismic_events"), ProximityThreshold(km, hours)
    )


@job
def sequence_attention_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the spike test once per aftershock sequence, on the article for its mainshock's region.

    When events are scored individually, aftershocks duplicate the mainshock's spike and foreshock responses inflate
    its baseline. Here the baseline precedes the sequence's first event, and the response follows the mainshock.
    """
    raw_events = read_table(spark, data_dir, "seismic_events")
    mainshocks = assign_sequences(raw_events).filter(
        F.col("event_id") == F.col("main_event_id")
    )
    mainshocks = materialize(
        mainshocks.join(get_regional_events(raw_events, "magnitude"), "event_id")
    )
    sequence_starts = with_slot(
        mainshocks.select(
            "sequence_id", "article", F.col("sequence_start").alias("event_time")
        )
    )

    slots = get_article_slots(
        mainshocks.unionByName(sequence_starts, allowMissingColumns=True)
    )
    window_stats = materialize(
        align_articles(
            slots,
            get_series_for_articles(
                read_table(spark, data_dir, "api_pageviews"), mainshocks
            ),
        )
        .groupBy(*ARTICLE_SLOT_KEY)
        .agg(
            Moments.of(when_baseline()).pack().alias("baseline"),
            F.max(when_response()).alias("peak_views"),
        )
    )
    sequence_baselines = join_scores_to_events(
        sequence_starts, window_stats, ARTICLE_SLOT_KEY
    ).select("sequence_id", "baseline")
    baseline = Moments.unpack("baseline")
    return (
        join_scores_to_events(
            mainshocks, window_stats.drop("baseline"), ARTICLE_SLOT_KEY
        )
        .join(sequence_baselines, "sequence_id")
        .filter((baseline.n >= 2) & F.col("peak_views").isNotNull())
        .select(
            "sequence_id",
            "n_events",
            "main_event_id",
            "magnitude",
            "article",
            baseline.mean.alias("baseline_avg"),
            baseline.threshold().alias("spike_threshold"),
            "peak_views",
            baseline.reached_by("peak_views").alias("spike_detected"),
        )
    )


@job
def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that seismic networks use for the same earthquake.

    Each revision lists the IDs known at the time, and these aliases are resolved transitively.
    IDs that appear only in alias lists are included, with ``has_rows`` set to false.
    """
    raw_events = read_table(spark, data_dir, "seismic_events").filter(
        F.col("event_id").isNotNull()
    )
    alias_lists = raw_events.select(
        "event_id", parse_payload_extras("raw_payload").ids.alias("ids")
    ).distinct()
    alias_id = F.explode(F.array_union(split_ids(F.col("ids")), F.array("event_id")))
    edges = materialize(
        alias_lists.select(F.col("event_id").alias("a"), alias_id.alias("b"))
    )

    ids = edges.groupBy(F.col("b").alias("event_id")).agg(
        F.bool_or(F.col("a") == F.col("b")).alias("has_rows")
    )
    members = with_connected_component(ids, "event_id", edges)
    groups = members.groupBy("component").agg(
        F.min("event_id").alias("canonical_id"), F.count("*").alias("n_ids")
    )
    return join_summary(members, groups, ["component"]).select(
        "event_id", "canonical_id", "n_ids", "has_rows"
    )
