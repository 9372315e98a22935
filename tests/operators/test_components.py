"""Tests for connected components and the grid-based proximity search that links events."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

from tests.rows import NOON, at
from tremorsight.frames import create_local_dataframe
from tremorsight.operators.components import with_connected_component
from tremorsight.operators.proximity import (
    SAMPLE_POINTS_PER_CELL,
    ProximityThreshold,
    find_linked_cells,
    with_grid_cell,
)

LINK_THRESHOLDS = ProximityThreshold(km=50, hours=72)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def collect_components(labelled_df):
    components = defaultdict(set)
    for row in labelled_df.collect():
        components[str(row.component)].add(row.id)
    return set(map(frozenset, components.values()))


def is_within_thresholds(point_a, point_b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, point_a[:2]), map(
        math.radians, point_b[:2]
    )
    haversine = math.sin((lat_a - lat_b) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    distance_km = 2 * 6371 * math.asin(min(math.sqrt(haversine), 1))
    return distance_km <= LINK_THRESHOLDS.km and abs(
        point_a[2] - point_b[2]
    ) <= timedelta(hours=LINK_THRESHOLDS.hours)


def assert_grid_finds_all_links(spark, points, witnesses):
    schema = "id INT, latitude DOUBLE, longitude DOUBLE, event_time TIMESTAMP"
    events_df = with_grid_cell(
        create_local_dataframe(
            spark, [(point_id, *point) for point_id, point in enumerate(points)], schema
        ),
        LINK_THRESHOLDS,
    )
    point_ids = range(len(points))
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(point_ids, 2)
        if is_within_thresholds(points[a], points[b])
    ]
    components = collect_components(
        with_connected_component(
            events_df, "cell", find_linked_cells(events_df, LINK_THRESHOLDS, witnesses)
        )
    )
    assert components == reference_components(point_ids, expected_edges)
    return components


def test_labels_chain_star_cycle_and_isolated_nodes(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(node, 400) for node in range(401, 600)]
    edges = [
        *chain_edges,
        *star_edges,
        (700, 701),
        (701, 702),
        (702, 700),
        (701, 700),
        (710, 710),
    ]
    labelled_df = with_connected_component(
        spark.range(720),
        "id",
        create_local_dataframe(spark, edges, "a BIGINT, b BIGINT"),
    )
    assert collect_components(labelled_df) == reference_components(range(720), edges)


def test_links_cross_antimeridian_and_poles_and_respect_thresholds(spark):
    points = [
        *[(0.0, longitude, NOON) for longitude in (179.9, -179.9)],
        *[(89.8, longitude, NOON) for longitude in (0.0, 180.0)],
        *[(latitude, 50.0, NOON) for latitude in (0.0, 0.449, 0.899)],
        *[(30.0, 30.0, time) for time in (at(0), at(72), at(144, microseconds=1))],
    ]
    assert len(assert_grid_finds_all_links(spark, points, SAMPLE_POINTS_PER_CELL)) == 6


def test_dense_cells_are_subdivided_until_all_links_are_found(spark):
    rng = random.Random(4)
    centres = [
        (0.58 * row, 0.58 * col, 100 * rng.randrange(2))
        for row in range(4)
        for col in range(4)
    ]
    points = [
        (
            latitude + rng.uniform(0, 0.16),
            longitude + rng.uniform(0, 0.16),
            at(hour + rng.uniform(0, 30)),
        )
        for latitude, longitude, hour in centres
        for _ in range(14)
    ]
    assert (
        1
        < len(assert_grid_finds_all_links(spark, points + points[:9], witnesses=2))
        < len(centres)
    )
