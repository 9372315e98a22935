"""Tests for the fitted models, using held-out sample data and synthetic series with known ground truth."""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.rows import NOON, at, hourly, quake, view
from tests.support import collect_by_key, run_sql
from tremorsight.plain_sql import with_definitions
from tremorsight.plans.models.attribution import (
    fit_responses,
    overlapping_event_attribution,
)
from tremorsight.plans.models.classifier import spike_classifier
from tremorsight.plans.models.forecast import article_views_forecast
from tremorsight.plans.models.impact import event_counterfactual_impact
from tremorsight.plans.models.nonnegative import solve_nonnegative
from tremorsight.plans.models.rhythms import daily_shape_clusters


def query_reference_table(data_dir, query):
    return run_sql(data_dir, with_definitions(query)).to_pandas()


def roc_auc(labels, scores):
    n_positive = labels.sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~labels).sum()
    )


def rhythm(hour, peak_hour_of_day=18):
    return 1 + 0.5 * math.cos(2 * math.pi * (at(hour).hour - peak_hour_of_day) / 24)


def test_classifier_beats_base_rate_and_is_comparable_to_magnitude_baseline(
    spark, folders
):
    labelled = query_reference_table(
        folders["large"],
        """SELECT event_id, coalesce(magnitude, -99) AS magnitude, event_time < '2025-03-20' AS is_training,
                  max(views) FILTER (NOT pre) >= avg(views) FILTER (pre) + 3 * stddev_samp(views) FILTER (pre) AS label
           FROM region_around WHERE hour_ts <= event_time + INTERVAL 6 HOUR GROUP BY ALL HAVING label IS NOT NULL""",
    )
    predictions = spike_classifier(spark, folders["large"]).toArrow().to_pandas()
    held_out = predictions.merge(
        labelled[~labelled.is_training], how="outer", validate="one_to_one"
    )
    assert len(held_out) >= 150 and (held_out.spiked == held_out.label).all()
    assert (
        roc_auc(held_out.label, held_out.probability)
        >= roc_auc(held_out.label, held_out.magnitude) - 0.05
    )
    base_rate = labelled[labelled.is_training].label.mean()
    assert ((held_out.probability - held_out.label) ** 2).mean() <= (
        (base_rate - held_out.label) ** 2
    ).mean()


def test_spike_probability_increases_with_magnitude_without_target_leakage(
    spark, tables
):
    def add_event(name, hour, magnitude, peak_views):
        event = quake(
            name, at(hour), magnitude=magnitude, depth_km=None, place_description=name
        )
        tables(
            seismic_events=[event],
            api_pageviews=hourly(name, hour - 3, [9, 10, 11, peak_views]),
        )

    for i in range(12):
        add_event(f"Past_{i}", -50, 2 + i / 2, peak_views=99 if i > 5 else 10)
    for name, magnitude in {"Small": 2.0, "Large": 7.0, "Unsized": None}.items():
        add_event(name, 50, magnitude, peak_views=10)
    before = collect_by_key(
        spike_classifier(spark, tables(), train_until=NOON), "event_id"
    )
    assert (
        before["Unsized"]["probability"]
        < before["Small"]["probability"]
        < 0.5
        < before["Large"]["probability"]
    )

    data_dir = tables(api_pageviews=[view("Small", at(51), 99)])
    after = collect_by_key(
        spike_classifier(spark, data_dir, train_until=NOON), "event_id"
    )
    assert (before["Small"]["spiked"], after["Small"]["spiked"]) == (False, True)
    assert after["Small"]["probability"] == pytest.approx(
        before["Small"]["probability"]
    )


@pytest.mark.parametrize("data", ["sample", "large", "awkward"])
def test_forecast_error_is_comparable_to_hourly_median_baseline(spark, folders, data):
    baseline = query_reference_table(
        folders[data],
        """WITH past AS (FROM series WHERE hour_ts < '2025-03-28'),
           ahead AS (
               SELECT article, TIMESTAMP '2025-03-28' + to_hours(unnest(range(48))) AS hour_ts
               FROM (SELECT article FROM past GROUP BY ALL HAVING count(*) >= 168))
           SELECT article, hour_ts, views, (
               SELECT greatest(median(past.views), 0) FROM past
               WHERE past.article = ahead.article AND hour(past.hour_ts) = hour(ahead.hour_ts)) AS usual
           FROM ahead LEFT JOIN series USING (article, hour_ts) ORDER BY ALL""",
    )
    forecast = (
        article_views_forecast(spark, folders[data])
        .orderBy("article", "hour_ts")
        .toArrow()
        .to_pandas()
    )
    assert forecast.article.equals(baseline.article) and forecast.actual_views.equals(
        baseline.views
    )
    assert (
        np.isfinite(forecast.forecast_views).all()
        and (forecast.forecast_views >= 0).all()
    )
    assert (forecast.forecast_views - baseline.views).abs().sum() <= 1.1 * (
        baseline.usual - baseline.views
    ).abs().sum()


def test_forecast_trains_only_on_data_before_origin(spark, tables):
    data_dir = tables(
        api_pageviews=hourly("A", -168, [10] * 168 + [900] * 5)
        + hourly("Young", -167, [10] * 200)
    )
    rows = article_views_forecast(spark, data_dir, origin=NOON).collect()
    assert Counter(
        (row.article, row.forecast_views, row.actual_views) for row in rows
    ) == {
        ("A", 10.0, 900): 5,
        ("A", 10.0, None): 43,
    }


@pytest.mark.parametrize("data", ["sample", "large", "awkward"])
def test_articles_are_assigned_to_nearest_centroid(spark, folders, data):
    hourly_means = query_reference_table(
        folders[data],
        "SELECT article, hour(hour_ts) AS hour, avg(views) AS mean FROM series WHERE views >= 0 GROUP BY ALL",
    )
    hourly_means = hourly_means.pivot(index="article", columns="hour", values="mean")
    profiles = hourly_means.div(hourly_means.sum(axis=1), axis=0).dropna()
    actual = (
        daily_shape_clusters(spark, folders[data])
        .toArrow()
        .to_pandas()
        .set_index("article")
        .sort_index()
    )
    assert (
        actual.index.equals(profiles.index)
        and (actual.peak_hour_of_day == profiles.idxmax(axis=1)).all()
    )

    centroids = profiles.groupby(actual.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        actual.distance, distances[np.arange(len(actual)), actual.cluster_no]
    )
    assert np.allclose(actual.distance, distances.min(axis=1))


@pytest.mark.parametrize("peaks", [[18], [3, 18], [0, 6, 12, 18]])
def test_articles_cluster_by_daily_profile_regardless_of_scale(spark, tables, peaks):
    rows = [
        view(f"{peak} x {scale}", at(hour), scale * round(50 * rhythm(hour, peak)))
        for peak, scale, hour in itertools.product(peaks, (1, 2, 64), range(24))
    ]
    actual = daily_shape_clusters(spark, tables(api_pageviews=rows)).collect()
    assert len({(row.peak_hour_of_day, row.cluster_no) for row in actual}) == len(peaks)
    assert len({row.cluster_no for row in actual}) == len(peaks)


def test_attribution_separates_overlapping_responses(spark, tables):
    response_params = {
        "main": (0, 1000),
        "felt aftershock": (5, 300),
        "unfelt aftershock": (9, 0),
    }

    def compute_response(event_id, hour):
        start, amplitude = response_params[event_id]
        elapsed = hour + 1 - start
        return (
            amplitude * (1 - 0.25**elapsed) * 0.5 ** (elapsed / 8)
            if 0 < elapsed <= 73
            else 0
        )

    hours = [hour for hour in range(-300, 200) if hour != 7]
    views = [
        view(
            "Valdoria",
            at(h),
            round(
                100 * rhythm(h)
                + sum(compute_response(event_id, h) for event_id in response_params)
            ),
        )
        for h in hours
    ]
    quakes = [
        quake(event_id, at(start)) for event_id, (start, _) in response_params.items()
    ]
    quakes += [
        quake("long ago", at(-9000)),
        quake("elsewhere", NOON, place_description="Open Sea"),
    ]
    actual = overlapping_event_attribution(
        spark, tables(seismic_events=quakes, api_pageviews=views)
    )
    actual = actual.toArrow().to_pandas()
    expected = {
        event_id: sum(compute_response(event_id, hour) for hour in hours)
        for event_id in response_params
    }
    assert actual.groupby("event_id").attributed_views.sum().to_dict() == pytest.approx(
        expected, abs=100
    )
    assert set(actual.half_life_hours) == {8.0}


def test_joint_fit_matches_dense_least_squares(spark):
    rng = np.random.default_rng(1)
    hours = np.sort(rng.choice(700, 600, replace=False))
    onset_hours = rng.choice(range(0, 600, 6), 30, replace=False)
    exposures = rng.uniform(0.01, 1, len(onset_hours))
    lags = hours[:, None] - onset_hours
    elapsed = np.where((lags >= 0) & (lags <= 72), lags + exposures, 0)
    design_matrix = (1 - 0.25**elapsed) * 0.5 ** (elapsed / 8)
    excess = design_matrix @ rng.uniform(200, 900, len(onset_hours)) + rng.normal(
        0, 10, len(hours)
    )

    observed = pa.table(
        {"article": ["A"] * len(hours), "hour": hours, "excess": excess}
    )
    onsets = pa.table(
        {
            "article": ["A"] * len(onset_hours),
            "event_hour": onset_hours,
            "exposure": exposures,
        }
    )
    fitted_df = fit_responses(
        spark.createDataFrame(observed),
        spark.createDataFrame(onsets).withColumn("onset_motion", F.lit(1.0)),
        [8],
        72,
    )
    totals = dict(fitted_df.groupBy("event_hour").sum("response").collect())
    expected = design_matrix.sum(axis=0) * np.linalg.lstsq(design_matrix, excess)[0]
    assert totals == pytest.approx(dict(zip(onset_hours, expected)), rel=1e-3)


def brute_force_nnls(design_matrix, target):
    """Solve non-negative least squares by trying every subset of columns."""
    candidates = [np.zeros(design_matrix.shape[1])]
    for support in itertools.product([False, True], repeat=design_matrix.shape[1]):
        coefficients = np.linalg.lstsq(design_matrix * support, target)[0] * support
        if (coefficients >= 0).all():
            candidates.append(coefficients)
    return min(
        candidates,
        key=lambda coefficients: ((design_matrix @ coefficients - target) ** 2).sum(),
    )


def test_fit_matches_exact_nnls_for_adjacent_onsets(spark):
    rng = np.random.default_rng(2)
    hours = np.arange(400)
    onset_hours = np.r_[10:19, 300:303]
    exposures = rng.uniform(0.01, 1, 12)
    lags = hours[:, None] - onset_hours
    elapsed = np.where((lags >= 0) & (lags <= 72), lags + exposures, 0)
    design_matrix = (1 - 0.25**elapsed) * 0.5 ** (elapsed / 24)
    excess = design_matrix @ [900, 0, 0, 300, 0, 40, 0, 0, 500, 0, 200, 0] + rng.normal(
        0, 20, len(hours)
    )

    observed_df = spark.createDataFrame(
        pa.table({"article": ["A"] * len(hours), "hour": hours, "excess": excess})
    )
    onsets_df = spark.createDataFrame(
        pa.table(
            {"article": ["A"] * 12, "event_hour": onset_hours, "exposure": exposures}
        )
    )
    fitted = (
        fit_responses(observed_df, onsets_df, [24], 72)
        .select("event_hour", "height", "episode")
        .distinct()
        .collect()
    )
    expected = brute_force_nnls(design_matrix, excess)
    assert [row.height for row in sorted(fitted)] == pytest.approx(
        expected, rel=1e-6
    ) and (expected == 0).sum() >= 3
    assert len({row.episode for row in fitted}) == 2


def test_nnls_satisfies_kkt_conditions_on_large_banded_system():
    rng = np.random.default_rng(3)
    n = 300
    bandwidth = 6
    design_matrix = sum(
        np.eye(n + bandwidth, n, -lag) * rng.uniform(0.2, 1, n)
        for lag in range(bandwidth)
    )
    target = design_matrix @ (
        rng.uniform(0, 100, n) * (rng.random(n) < 0.5)
    ) + rng.normal(0, 10, n + bandwidth)
    gram = design_matrix.T @ design_matrix
    banded_gram = np.column_stack(
        [np.pad(np.diagonal(gram, offset), (0, offset)) for offset in range(bandwidth)]
    )
    coefficients = solve_nonnegative(banded_gram, design_matrix.T @ target)
    neg_gradient = design_matrix.T @ (target - design_matrix @ coefficients)
    assert (
        (coefficients >= 0).all()
        and (neg_gradient < 1e-6).all()
        and np.abs(neg_gradient[coefficients > 0]).max() < 1e-6
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_hourly_attribution_shares_sum_to_one_or_zero(spark, folders, data):
    actual = overlapping_event_attribution(spark, folders[data]).toArrow().to_pandas()
    assert not actual.duplicated(["event_id", "hour_ts"]).any() and actual.notna().all(
        axis=None
    )
    assert (actual.share >= 0).all()
    assert (
        {1.0}
        <= set(actual.groupby(["article", "hour_ts"]).share.sum().round(9))
        <= {0.0, 1.0}
    )


def test_impact_excludes_site_wide_traffic_increase(spark, tables):
    rng = np.random.default_rng(1)
    hours = range(-400, 120)

    def generate_series(article, level, extra=0):
        baseline = [level * rhythm(hour) * (1.1 if hour >= 0 else 1) for hour in hours]
        return hourly(
            article,
            hours[0],
            [
                int(n) + extra * (0 <= h < 20)
                for h, n in zip(hours, rng.poisson(baseline))
            ],
        )

    extra_per_hour = {f"Region_{i}": 200 * (i % 2) for i in range(200)}
    views = [
        row
        for region, extra in extra_per_hour.items()
        for row in generate_series(region, 500, extra)
    ]
    views += [row for i in range(8) for row in generate_series(f"Control {i}", 800)]
    views += generate_series("Earthquake", 300, extra=900)
    quakes = [
        quake(region, NOON, magnitude=6.5, place_description=region)
        for region in extra_per_hour
    ]
    actual = (
        event_counterfactual_impact(
            spark, tables(seismic_events=quakes, api_pageviews=views)
        )
        .toArrow()
        .to_pandas()
    )

    true_impact = actual.article.map(extra_per_hour) * 20
    assert len(actual) == len(extra_per_hour)
    assert abs((actual.extra_views - true_impact).mean()) < 150
    assert (
        0.9
        <= true_impact.between(actual.extra_views_low, actual.extra_views_high).mean()
        < 1
    )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_impact_reconciles_with_observed_views_for_significant_quakes(
    spark, folders, data
):
    expected = query_reference_table(
        folders[data],
        """SELECT event_id, count(*) AS n_hours, sum(views)::BIGINT AS observed_views FROM region_around
           WHERE magnitude >= 6 AND views >= 0 AND NOT pre GROUP BY ALL""",
    )
    actual = event_counterfactual_impact(spark, folders[data]).toArrow().to_pandas()
    assert len(actual) == len(expected) == len(actual.merge(expected)) > 0
    assert np.allclose(
        actual.counterfactual_views + actual.extra_views, actual.observed_views
    )
    assert actual.extra_views.between(
        actual.extra_views_low, actual.extra_views_high
    ).all()
