"""Tests for exact moments and correlations."""

import statistics

import pytest
from pyspark.sql import functions as F

from tremorsight.frames import create_local_dataframe
from tremorsight.functions.columns import alias_columns
from tremorsight.functions.stats import Moments, pearson


def aggregate(spark, counts, **expressions):
    df = create_local_dataframe(
        spark, [(count,) for count in counts], "views BIGINT"
    ).repartition(3)
    return df.agg(*alias_columns(expressions)).first().asDict()


def test_moments_compute_mean_and_sample_stddev_ignoring_nulls(spark):
    counts = [10**15 + offset for offset in (1, 2, 6)]
    moments = Moments.of("views")
    result = aggregate(
        spark, [*counts, None], n=moments.n, mean=moments.mean, stddev=moments.stddev
    )
    assert result == {
        "n": 3,
        "mean": statistics.mean(counts),
        "stddev": pytest.approx(statistics.stdev(counts)),
    }


@pytest.mark.parametrize(
    "counts", [[2**63 - 1, 5, 0], [2**63 - 1, 2**63 - 1, 2**62], [2**63 - 1, -(2**63)]]
)
def test_moments_do_not_overflow_on_int64_extremes(spark, counts):
    moments = Moments.of("views")
    result = aggregate(
        spark,
        counts,
        mean=moments.mean,
        stddev=moments.stddev,
        reached=moments.reached_by(F.lit(9)),
    )
    assert list(result.values()) == pytest.approx(
        [statistics.mean(counts), statistics.stdev(counts), False]
    )


def test_count_at_threshold_reaches_but_does_not_exceed_it(spark):
    moments = Moments.of("views")
    result = aggregate(
        spark,
        [1, 2, 3],
        at=moments.reached_by(F.lit(5)),
        above=moments.exceeded_by(F.lit(5)),
    )
    assert result == {"at": True, "above": False}


def test_count_far_below_mean_does_not_reach_threshold(spark):
    assert aggregate(
        spark, [100, 101], reached=Moments.of("views").reached_by(F.lit(0))
    ) == {"reached": False}


def test_stddev_and_threshold_check_are_null_for_single_value(spark):
    moments = Moments.of("views")
    result = aggregate(
        spark, [4], stddev=moments.stddev, reached=moments.reached_by(F.lit(9))
    )
    assert result == {"stddev": None, "reached": None}


def test_ratio_is_null_when_mean_is_zero(spark):
    assert aggregate(spark, [1, -1], ratio=Moments.of("views").ratio(F.lit(9))) == {
        "ratio": None
    }


@pytest.mark.parametrize(
    ("counts", "expected"), [([1, 2, 4], -1.0), ([1, 2], None), ([3, 3, 3], None)]
)
def test_correlation_requires_three_pairs_and_nonzero_variance(spark, counts, expected):
    assert aggregate(spark, counts, r=pearson("views", F.col("views") * -0.1)) == {
        "r": pytest.approx(expected)
    }
