"""Tests for medians, ranks and running aggregates, checked against plain Python reference results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key
from tremorsight.frames import create_local_dataframe
from tremorsight.functions.columns import floor_div
from tremorsight.operators.ranks import average_ranks, summarise_with_median
from tremorsight.operators.running import RunningAggregate, with_running_aggregates


def generate_value_groups(seed):
    """Return (key, value, weight) rows covering ties, narrow and wide ranges, and single-value and all-null groups."""
    rng = random.Random(seed)
    groups = {
        "ties": rng.choices([-2.0, 0.0, 1.0, 1.5], k=40),
        "close": [1 + rng.random() / 1e6 for _ in range(31)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(50)],
        "single": [7.0, None],
        "none": [None],
        None: [1.0, 3.0, 9.0],
    }
    rows = [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]
    return rows + [
        ("even split", 1.0, 2),
        ("even split", 500.0, 2),
        ("even split", None, 1),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_weighted_medians_are_exact(spark, seed):
    rows = generate_value_groups(seed)
    weighted_df = create_local_dataframe(
        spark, rows, "key STRING, value DOUBLE, weight INT"
    )
    actual = collect_by_key(
        summarise_with_median(
            weighted_df, ["key"], "value", "weight", "median", n="weight"
        ),
        "key",
    )
    assert actual.keys() == {key for key, _, _ in rows}
    for key, row in actual.items():
        expanded_values = [
            value
            for row_key, value, weight in rows
            if row_key == key
            for _ in range(weight)
        ]
        non_null = [value for value in expanded_values if value is not None]
        assert (row["n"], row["median"]) == (
            len(expanded_values),
            statistics.median(non_null) if non_null else None,
        )


def test_tied_values_get_average_rank(spark):
    rows = [
        (key, value) for key, value, _ in generate_value_groups(3) if value is not None
    ]
    ranks_df = average_ranks(
        create_local_dataframe(spark, rows, "key STRING, value DOUBLE"),
        ["key"],
        "value",
        "rank",
    )
    actual = collect_by_key(ranks_df, "key", "value")
    assert actual.keys() == set(rows)
    for (key, value), row in actual.items():
        sorted_values = sorted(
            row_value for row_key, row_value in rows if row_key == key
        )
        assert row["rank"] == statistics.mean(
            rank
            for rank, row_value in enumerate(sorted_values, 1)
            if row_value == value
        )


def test_running_aggregates_carry_across_buckets(spark):
    values = [5, None, 2, 9, 1, 1, 7]
    df = create_local_dataframe(
        spark, enumerate(values), "position BIGINT, value BIGINT"
    )
    running_df = with_running_aggregates(
        df,
        [],
        "position",
        floor_div("position", 3),
        sum_before=RunningAggregate(F.sum, "value"),
        max_before=RunningAggregate(F.max, "value"),
        min_after=RunningAggregate(F.min, "value", after=True),
    )
    actual = running_df.orderBy("position").toArrow().to_pydict()
    assert actual["sum_before"] == [0, 5, 5, 7, 16, 17, 18]
    assert actual["max_before"] == [None, 5, 5, 5, 9, 9, 9]
    assert actual["min_after"] == [1, 1, 1, 1, 1, 7, None]
