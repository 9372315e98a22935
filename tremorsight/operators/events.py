"""Earthquake events, deduplicated from the append-only raw table where every poll repeats them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import materialize
from tremorsight.functions.hours import add_hours
from tremorsight.functions.text import region_title
from tremorsight.operators.latest import latest_by
from tremorsight.operators.windows import HALF_WINDOW_HOURS, with_slot

# Prefer the latest revision, then the latest poll; the payload is only a deterministic tie-breaker.
REVISION_ORDER = ("updated_time", "ingest_time", "raw_payload")
EVENT_COLUMNS = (
    "event_time",
    "latitude",
    "longitude",
    "depth_km",
    "magnitude",
    "magnitude_type",
    "place_description",
    "status",
)

# Minimum magnitude at which an earthquake is significant enough for per-article analysis.
STRONG_MAGNITUDE = 6.0


def get_latest_revisions(
    raw_events: DataFrame,
    columns: Sequence[str] = EVENT_COLUMNS,
    order: Sequence[str] = REVISION_ORDER,
) -> DataFrame:
    """Return the latest raw row for each ``event_id``. Rows with a null id are treated as one event."""
    return latest_by(raw_events, ["event_id"], order, columns)


def get_events_with_id(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and ``columns`` from the latest revision of each event with a non-null id."""
    return get_latest_revisions(
        raw_events.filter(F.col("event_id").isNotNull()), columns
    ).select("event_id", *columns)


def get_timed_events(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return events with a non-null id and ``event_time``, including that time and their window slot."""
    return with_slot(
        get_events_with_id(raw_events, "event_time", *columns).filter(
            F.col("event_time").isNotNull()
        )
    )


def get_strong_events(
    raw_events: DataFrame, min_magnitude: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Return timestamped events whose latest revision has a magnitude of at least ``min_magnitude``."""
    return get_timed_events(raw_events, "magnitude").filter(
        F.col("magnitude") >= min_magnitude
    )


def get_regional_events(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return timestamped events that have a place description, with the ``article`` for their region.

    The result is materialized because it is reused to select the series, build the windows and join the scores.
    """
    events = get_timed_events(raw_events, "place_description", *columns).filter(
        F.col("place_description").isNotNull()
    )
    return materialize(
        events.withColumn("article", region_title("place_description")).drop(
            "place_description"
        )
    )


def build_event_windows(
    events: DataFrame, half_window_hours: int = HALF_WINDOW_HOURS
) -> DataFrame:
    """Build a time window centred on each event. The bounds are null if ``event_time`` is null."""
    if half_window_hours < 0:
        raise ValueError("A window cannot have a negative length")
    return events.select(
        "event_id",
        "event_time",
        add_hours("event_time", -half_window_hours).alias("window_start"),
        add_hours("event_time", half_window_hours).alias("window_end"),
        F.lit(2 * half_window_hours).cast("long").alias("window_hours"),
        F.col("magnitude").alias("event_magnitude"),
        F.col("depth_km").alias("event_depth_km"),
    )


def strength() -> Column:
    """Return a sort key that orders events by magnitude, then time, then id; null if the magnitude is null."""
    return F.when(
        F.col("magnitude").isNotNull(), F.struct("magnitude", "event_time", "event_id")
    )


def has_plausible_magnitude() -> Column:
    """Check whether the magnitude is between 0 and 10.

    Feeds report sentinel values such as -9.99, which must be excluded from fits and correlations.
    """
    return F.col("magnitude").between(0, 10)


def has_plausible_depth() -> Column:
    """Check whether the depth is between -10 km (the highest mountains) and 800 km (the deepest earthquakes)."""
    return F.col("depth_km").between(-10, 800)
