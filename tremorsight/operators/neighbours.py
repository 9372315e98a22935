"""Neighbour counts and the strongest neighbour within a time window around each event, without a range self-join.

Time is bucketed into blocks as long as the window radius. The window around an instant then consists of its own
block, the previous block from the same offset onwards, and the next block up to that offset. All three are running
aggregates within a block, so each instant only needs a lookup at its own offset in three blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import materialize, join_summary
from tremorsight.functions.columns import floor_div, alias_columns
from tremorsight.functions.hours import MICROS_PER_HOUR, MICROS_PER_SECOND
from tremorsight.operators.events import strength
from tremorsight.operators.latest import top_k
from tremorsight.operators.running import RunningAggregate, with_running_aggregates


def with_neighbour_stats(events: DataFrame, hours: int) -> DataFrame:
    """Summarise the other events within ``hours`` of each ``event_time``, bounds inclusive.

    Returns ``event_id``, ``magnitude``, the counts of neighbours that are strictly earlier (``n_before``)
    and simultaneous or later (``n_after``), and the ``strongest`` neighbour.
    """
    if hours < 1:
        raise ValueError("Neighbours must be looked for at least one hour around")
    instant = F.unix_micros("event_time").alias("instant")
    events = materialize(
        events.select("event_id", "magnitude", instant, strength().alias("strength"))
    )
    neighbour_stats = _aggregate_neighbours(
        _aggregate_by_instant(events), hours * MICROS_PER_HOUR
    )
    strongest_simultaneous = F.when(
        F.col("best.event_id") == F.col("event_id"), F.col("runner_up")
    ).otherwise(F.col("best"))
    return join_summary(events, neighbour_stats, ["instant"]).select(
        "event_id",
        "magnitude",
        "n_before",
        (F.col("n_from") - 1).alias("n_after"),
        F.greatest("nearby", strongest_simultaneous).alias("strongest"),
    )


def _aggregate_by_instant(events: DataFrame) -> DataFrame:
    """Return the event count and the two strongest events for each distinct ``instant``."""
    counts = events.groupBy("instant").agg(F.count("*").alias("n"))
    top_two = top_k(
        events.select("instant", "strength"), ["instant"], [F.desc("strength")], 2
    )
    strongest, second_strongest = (
        F.max(F.when(F.col("rank_no") == rank, F.col("strength"))) for rank in (1, 2)
    )
    return counts.join(
        top_two.groupBy("instant").agg(
            strongest.alias("best"), second_strongest.alias("runner_up")
        ),
        "instant",
    )


def _aggregate_neighbours(instants: DataFrame, radius_micros: int) -> DataFrame:
    """Count the events within ``radius_micros`` of each instant and find the strongest at a different instant."""
    is_own_block, n = F.col("step") == 0, F.col("n")
    top_two_aggs = {
        name: F.max(F.when(is_own_block, F.col(name))) for name in ("best", "runner_up")
    }
    block = floor_div("instant", radius_micros) + F.col("step")
    offset = F.pmod("instant", F.lit(radius_micros))
    block_offsets = (
        instants.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy(block.alias("block"), offset.alias("offset"))
        .agg(
            F.zeroifnull(F.max(F.when(is_own_block, n))).alias("n"),
            *alias_columns(top_two_aggs),
        )
    )
    running_stats = with_running_aggregates(
        block_offsets,
        ["block"],
        "offset",
        floor_div("offset", 60 * MICROS_PER_SECOND),
        n_earlier=RunningAggregate(F.sum, "n"),
        n_later=RunningAggregate(F.sum, "n", after=True),
        best_earlier=RunningAggregate(F.max, "best"),
        best_later=RunningAggregate(F.max, "best", after=True),
    )

    def build_partial_stats(
        step: int, n_before: Column, n_from: Column, strongest_nearby: Column
    ) -> Column:
        """Build this block's partial aggregate for the instant at the same offset ``step`` blocks later."""
        return F.struct(
            *alias_columns(
                {
                    "step": F.lit(step),
                    "n_before": n_before,
                    "n_from": n_from,
                    "nearby": strongest_nearby,
                }
            )
        )

    n_earlier = F.col("n_earlier")
    n_later = F.col("n_later")
    zero = F.lit(0).cast("long")
    partial_stats = F.array(
        build_partial_stats(
            -1, zero, n_earlier + n, F.greatest("best_earlier", "best")
        ),
        build_partial_stats(
            0, n_earlier, n + n_later, F.greatest("best_earlier", "best_later")
        ),
        build_partial_stats(1, n + n_later, zero, F.greatest("best", "best_later")),
    )
    return (
        running_stats.select("block", "offset", *top_two_aggs, F.inline(partial_stats))
        .groupBy(
            ((F.col("block") + F.col("step")) * radius_micros + F.col("offset")).alias(
                "instant"
            )
        )
        .agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n_from").alias("n_from"),
            F.max("nearby").alias("nearby"),
            *alias_columns(top_two_aggs),
        )
    )
