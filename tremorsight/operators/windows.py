"""Align hourly time series with event windows.

A window's bounds depend only on the hour of its event and on whether the event falls exactly on the
hour. This pair is the event's *slot*. Statistics are computed once per slot and then joined back to
the events, so the cost scales with the time range rather than the event count: a swarm of a million
quakes in one hour is scored once.

Hours that start at least one hour before the event form its baseline. Later hours form its response,
which therefore includes the hour of the event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small, repartition_distinct, join_summary
from tremorsight.functions.columns import column, floor_div
from tremorsight.functions.hours import hour_of, is_on_hour

# Number of hours a window extends on each side of its event.
HALF_WINDOW_HOURS = 72

SLOT_KEY = ("event_hour", "on_hour")
ARTICLE_SLOT_KEY = ("article", *SLOT_KEY)

_BLOCK_HOURS = 504


def with_slot(events: DataFrame) -> DataFrame:
    """Add the slot key columns derived from ``event_time``."""
    return events.withColumns(
        {"event_hour": hour_of("event_time"), "on_hour": is_on_hour("event_time")}
    )


def _first_hour_from_event() -> Column:
    return F.col("event_hour") + (~F.col("on_hour")).cast("int")


def window_start_hour(before: int | Column = HALF_WINDOW_HOURS) -> Column:
    """Return the first whole hour of a slot's window."""
    return _first_hour_from_event() - before


def window_end_hour(after: int | Column = HALF_WINDOW_HOURS) -> Column:
    """Return the last whole hour of a slot's window."""
    return F.col("event_hour") + after


def in_baseline() -> Column:
    """Return whether an aligned row is in the baseline period."""
    return F.col("hour") < F.col("event_hour")


def when_baseline(values: Column | str = "views") -> Column:
    """Return ``values`` for baseline rows and null for response rows."""
    return F.when(in_baseline(), column(values))


def when_response(values: Column | str = "views") -> Column:
    """Return ``values`` for response rows and null for baseline rows."""
    return F.when(~in_baseline(), column(values))


def hours_from_event() -> Column:
    """Return an aligned row's offset from the event in hours, truncated toward zero."""
    hour = F.col("hour")
    event_hour = F.col("event_hour")
    return hour - F.when(hour > event_hour, _first_hour_from_event()).otherwise(
        event_hour
    )


def window_hours(
    events: DataFrame,
    extra_keys: Sequence[str] = (),
    before: int = HALF_WINDOW_HOURS,
    after: int = HALF_WINDOW_HOURS,
) -> DataFrame:
    """Explode each distinct combination of ``extra_keys`` and slot into one row per ``hour`` of its window."""
    slots = repartition_distinct(events.select(*extra_keys, *SLOT_KEY))
    return slots.withColumn(
        "hour", F.explode(F.sequence(window_start_hour(before), window_end_hour(after)))
    )


def align_totals(
    events: DataFrame, totals: DataFrame, half_window_hours: int = HALF_WINDOW_HOURS
) -> DataFrame:
    """Join each slot's window hours to a series with one row per hour."""
    return window_hours(events, (), half_window_hours, half_window_hours).join(
        broadcast_if_small(totals), "hour"
    )


def align_totals_per_event(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Like :func:`align_totals`, but per event instead of per slot. The result is never shuffled."""
    hours = events.withColumn(
        "hour", F.explode(F.sequence(window_start_hour(), window_end_hour()))
    )
    return hours.join(broadcast_if_small(totals), "hour")


def get_article_slots(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``article`` and slot in ``events``."""
    return events.select(*ARTICLE_SLOT_KEY).distinct()


def align_articles(
    slots: DataFrame, series: DataFrame, after: int = HALF_WINDOW_HOURS
) -> DataFrame:
    """Join each slot to the rows of its ``article`` that fall within its window.

    This is a binned range join on article and three-week ``block``, with the first hours of each block
    replicated to the previous one. A row is therefore shuffled at most twice, however many windows contain
    it, and the result can be grouped by ``block`` and article slot without another shuffle.
    """
    hour = F.col("hour")
    blocks = F.sequence(
        floor_div(hour - HALF_WINDOW_HOURS - after, _BLOCK_HOURS),
        floor_div(hour, _BLOCK_HOURS),
    )
    return (
        slots.withColumn("block", floor_div(window_start_hour(), _BLOCK_HOURS))
        .hint("merge")
        .join(series.withColumn("block", F.explode(blocks)), ["article", "block"])
        .filter(hour.between(window_start_hour(), window_end_hour(after)))
    )


def join_scores_to_events(
    events: DataFrame, scores: DataFrame, keys: Sequence[str] = SLOT_KEY
) -> DataFrame:
    """Join per-slot scores to events, dropping events whose slot has no scores."""
    return join_summary(events, scores, keys)


def filter_events_covering_hours(events: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the events whose window contains at least one of the given hours."""
    hour = F.col("hour")
    centres = (
        hours.withColumn(
            "centre",
            F.explode(F.sequence(hour - HALF_WINDOW_HOURS, hour + HALF_WINDOW_HOURS)),
        )
        .groupBy("centre")
        .agg(F.max(hour).alias("latest_hour"))
    )
    join_condition = (F.col("event_hour") == F.col("centre")) & (
        F.col("latest_hour") >= window_start_hour()
    )
    return events.join(broadcast_if_small(centres), join_condition, "left_semi")
