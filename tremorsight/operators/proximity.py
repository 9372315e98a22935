"""Spatiotemporal proximity search over events, without an all-pairs comparison.

Events are indexed in a grid over three-dimensional space and time, so the poles and the date line need no
special handling. Cells are small enough that all events in a cell are within the proximity threshold of each
other, so it is sufficient to find which pairs of *cells* contain a close pair of events.

Two nearby cells are first compared on a small sample of events from each. The pair is resolved if the samples
contain a close pair, if the samples cover both cells entirely, or if the bounding boxes are too far apart.
Otherwise both cells are halved along every axis and the check is repeated on their subcells. The result is
exact, and each comparison is bounded by the sample size, however dense an earthquake swarm is.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.frames import materialize, join_summary, union_all
from tremorsight.functions.columns import floor_div
from tremorsight.functions.hours import MICROS_PER_HOUR
from tremorsight.operators.latest import top_k

EARTH_RADIUS_KM = 6371.0
SAMPLE_POINTS_PER_CELL = 32

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")


@dataclass(frozen=True)
class ProximityThreshold:
    """Great-circle distance and time limits. Two events are close if they are within both."""

    km: float
    hours: int

    @property
    def chord(self) -> float:
        """The distance limit as a chord length through the Earth."""
        return 2 * EARTH_RADIUS_KM * math.sin(self.km / (2 * EARTH_RADIUS_KM))

    @property
    def cell_side(self) -> float:
        """The side length of a cube whose diagonal is just within the distance limit."""
        return self.chord / 1.7321

    @property
    def micros(self) -> int:
        """The time limit in microseconds."""
        return self.hours * MICROS_PER_HOUR

    def covers(self, deltas: dict[str, Column]) -> Column:
        """Check whether the differences along the four axes are within the limits."""
        squared_distance = sum(deltas[axis] * deltas[axis] for axis in _SPATIAL_AXES)
        return (F.abs(deltas["t"]) <= self.micros) & (squared_distance <= self.chord**2)


def with_grid_cell(events: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Add a Cartesian ``point`` derived from ``latitude``, ``longitude`` and ``event_time``, and its grid ``cell``."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    point = F.struct(
        (F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(latitude) * EARTH_RADIUS_KM).alias("z"),
        F.unix_micros("event_time").alias("t"),
    )
    cell = F.array(
        *_spatial_grid_indices(threshold, depth=0),
        floor_div("point.t", threshold.micros),
    )
    return events.withColumn("point", point).withColumn("cell", cell)


def find_linked_cells(
    events: DataFrame,
    threshold: ProximityThreshold,
    sample_size: int = SAMPLE_POINTS_PER_CELL,
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) linked by at least one pair of events within the threshold."""
    points = events.select(
        "cell", F.col("cell").alias("parent"), F.col("cell").alias("part"), "point"
    ).distinct()
    candidates = _find_candidate_cell_pairs(_summarise_subcells(points, sample_size))
    links = []
    for depth in itertools.count(1):
        evaluated_pairs = materialize(_evaluate_candidate_pairs(candidates, threshold))
        links.append(evaluated_pairs.filter("linked").select("a", "b"))
        unresolved_pairs = evaluated_pairs.filter(~F.col("linked")).join(
            links[-1], ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return union_all(links)
        points = materialize(
            _split_unresolved_subcells(points, unresolved_pairs, threshold, depth)
        )
        subcells = _summarise_subcells(points, sample_size)
        candidates = unresolved_pairs.join(
            _as_join_side(subcells, "one", "part_a"), "part_a"
        ).join(_as_join_side(subcells, "other", "part_b"), "part_b")


def _spatial_grid_indices(threshold: ProximityThreshold, depth: int) -> list[Column]:
    return [
        F.floor(F.col("point")[axis] / threshold.cell_side * 2.0**depth)
        for axis in _SPATIAL_AXES
    ]


def _summarise_subcells(points: DataFrame, sample_size: int) -> DataFrame:
    """Return the point count, bounding box and a sample of points for each subcell."""
    bounding_boxes = points.groupBy("cell", "parent", "part").agg(
        F.count("*").alias("n"),
        F.struct(*[F.min(f"point.{axis}").alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(f"point.{axis}").alias(axis) for axis in _AXES]).alias("high"),
    )
    sampled_points = top_k(
        points, ["part"], [F.xxhash64("point"), "point"], sample_size
    )
    return bounding_boxes.join(
        sampled_points.groupBy("part").agg(F.collect_list("point").alias("few")), "part"
    )


def _as_join_side(subcells: DataFrame, side_alias: str, join_key: str) -> DataFrame:
    return subcells.select(
        F.col("parent").alias(join_key), F.struct(*subcells.columns).alias(side_alias)
    )


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair the cells that may contain close events: up to two cells apart in space and one in time.

    The join key is a block of 4 x 4 x 4 cells. Two blocks along each axis cover a cell's neighbourhood,
    and no block has more than 64 cells, so the join cannot be skewed.
    """
    cell = F.col("cell")

    def build_block_key(shift: Column) -> Column:
        return F.array(
            *[F.shiftright(cell[i] + shift[i], 2) for i in range(3)], cell[3] + shift[3]
        )

    cell_summary = F.struct(*cells.columns)
    shifts = [
        list(shift) for shift in itertools.product((-2, 2), (-2, 2), (-2, 2), (0, 1))
    ]
    left_df = cells.withColumn("shift", F.explode(F.lit(shifts)))
    left_df = left_df.select(
        build_block_key(F.col("shift")).alias("block"), cell_summary.alias("one")
    )
    right_df = cells.select(
        build_block_key(F.lit([0, 0, 0, 0])).alias("block"), cell_summary.alias("other")
    )
    left_cell = F.col("one.cell")
    right_cell = F.col("other.cell")
    return (
        left_df.hint("merge")
        .join(right_df, "block")
        .filter((left_cell[3] < right_cell[3]) | (left_cell < right_cell))
    )


def _evaluate_candidate_pairs(
    candidates: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the subcell pairs that are either ``linked`` or still unresolved."""
    left, right = F.col("one"), F.col("other")
    box_gaps = {
        axis: F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0),
        )
        for axis in _AXES
    }
    is_linked = F.exists(
        left.few,
        lambda p: F.exists(
            right.few,
            lambda q: threshold.covers({axis: p[axis] - q[axis] for axis in _AXES}),
        ),
    )
    evaluated_pairs = candidates.filter(threshold.covers(box_gaps)).select(
        left.cell.alias("a"),
        right.cell.alias("b"),
        left.part.alias("part_a"),
        right.part.alias("part_b"),
        is_linked.alias("linked"),
        ((left.n > F.size(left.few)) | (right.n > F.size(right.few))).alias("has_more"),
    )
    return evaluated_pairs.filter(F.col("has_more") | F.col("linked")).drop("has_more")


def _split_unresolved_subcells(
    points: DataFrame,
    unresolved_pairs: DataFrame,
    threshold: ProximityThreshold,
    depth: int,
) -> DataFrame:
    """Return the points in unresolved subcells, each reassigned to a subcell half as wide."""
    unresolved_subcells = unresolved_pairs.select(
        F.explode(F.array("part_a", "part_b")).alias("part")
    ).distinct()
    time_index = F.shiftright("point.t", max(threshold.micros.bit_length() - depth, 0))
    subcell = F.concat(
        "cell", F.array(*_spatial_grid_indices(threshold, depth), time_index)
    )
    unresolved_points = join_summary(points, unresolved_subcells, ["part"], "left_semi")
    return unresolved_points.select(
        "cell", F.col("part").alias("parent"), subcell.alias("part"), "point"
    )
