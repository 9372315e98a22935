"""Tests for jobs on synthetic data with hand-computed results or injected effects."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import (
    NOON,
    at,
    dump_file_name,
    make_dump_row,
    hourly,
    manifest,
    quake,
    make_snapshot,
)
from tests.support import collect_by_key, get_physical_plan, collect_records
from tremorsight.operators.pageviews import pivot_dump_by_day
from tremorsight.plans.analysis.confounding import sequence_attention_spike
from tremorsight.plans.analysis.significance import spike_significance
from tremorsight.plans.mart.manifest_spike import manifest_attention_spike
from tremorsight.plans.mart.regions import attention_lead_time
from tremorsight.plans.mart.variants import event_agent_lift
from tremorsight.plans.quality.audits import dump_load_audit, event_window_coverage
from tremorsight.plans.quality.feed_audits import catalog_completeness, feed_poll_gaps
from tremorsight.sources.tables import read_table

BASELINE_VIEWS = [9, 11] * 36


def test_lead_time_is_positive_when_spike_precedes_feed_ingestion(spark, tables):
    quakes = [
        quake("slow feed", NOON, ingest_time=at(3), magnitude=4.0),
        quake("slow feed", NOON, updated_time=at(9), magnitude=6.0),
        quake("fast feed", NOON, ingest_time=at(0.5), place_description="Late Land"),
        quake("unnoticed", NOON, place_description="Dull Dale"),
    ]
    responses = {"Valdoria": [90, 50], "Late_Land": [10, 10, 90], "Dull_Dale": [10, 11]}
    views = [
        row
        for article, counts in responses.items()
        for row in hourly(article, -72, BASELINE_VIEWS + counts)
    ]
    actual = collect_by_key(
        attention_lead_time(spark, tables(seismic_events=quakes, api_pageviews=views)),
        "event_id",
    )
    assert {
        event_id: row["lead_seconds"] / 3600 for event_id, row in actual.items()
    } == {"slow feed": 2, "fast feed": -2.5}
    assert (
        actual["slow feed"]["first_magnitude"],
        actual["slow feed"]["magnitude"],
    ) == (4.0, 6.0)


def test_crawler_traffic_increases_lift_only_for_spider_agent(spark, tables):
    views = hourly("A", -72, [*BASELINE_VIEWS, 10, 10]) + hourly(
        "A", -72, [*BASELINE_VIEWS, 60, 40], agent="spider"
    )
    actual = collect_by_key(
        event_agent_lift(
            spark, tables(seismic_events=[quake("a", NOON)], api_pageviews=views)
        ),
        "agent",
    )
    metrics_by_agent = {
        agent: (row["lift"], row["spike_detected"]) for agent, row in actual.items()
    }
    assert metrics_by_agent == {"user": (1, False), "spider": (5, True)}


def test_foreshock_does_not_inflate_sequence_baseline(spark, tables):
    quakes = [
        quake("a", at(0), magnitude=5.0),
        quake("b", at(3), magnitude=7.0),
        quake("c", at(4), magnitude=4.0),
    ]
    views = hourly("Valdoria", -72, [*BASELINE_VIEWS, 900, 900, 900, 300, 200])
    (actual,) = collect_records(
        sequence_attention_spike(
            spark, tables(seismic_events=quakes, api_pageviews=views)
        )
    )
    expected = {
        "n_events": 3,
        "main_event_id": "b",
        "baseline_avg": 10,
        "peak_views": 300,
        "spike_detected": True,
    }
    assert expected.items() <= actual.items()


def test_malformed_poll_is_reported_as_coverage_gap(spark, tables):
    polls = [
        make_snapshot(1, at(0), []),
        make_snapshot(2, at(24), []),
        make_snapshot(4, at(54), []),
        make_snapshot(5, at(40), [], "other"),
    ]
    polls.append({**make_snapshot(3, at(40), []), "body": "<html>"})
    gaps = collect_records(
        feed_poll_gaps(spark, tables(feed_snapshots=polls)).where("unseen_seconds > 0")
    )
    assert [(row["previous_poll"], row["unseen_seconds"]) for row in gaps] == [
        (at(24), 6 * 3600)
    ]


def test_recovers_magnitude_of_completeness_and_b_value(spark, tables):
    rng = np.random.default_rng(1)
    magnitudes = (1.45 + rng.exponential(1 / (1.1 * np.log(10)), 60_000)).round(1)
    recorded_magnitudes = magnitudes[(magnitudes >= 2.5) | (rng.random(60_000) < 0.02)]
    quakes = [
        quake(str(n), NOON, {"net": "xx"}, magnitude=magnitude)
        for n, magnitude in enumerate(recorded_magnitudes)
    ]
    (actual,) = collect_records(
        catalog_completeness(spark, tables(seismic_events=quakes))
    )
    assert (actual["complete_from_magnitude"], actual["b_value"]) == (
        2.5,
        pytest.approx(1.1, abs=0.05),
    )


@pytest.mark.parametrize("min_own_trials", [2000, 500])
def test_injected_spikes_are_significant_and_false_positive_rate_is_bounded(
    spark, tables, min_own_trials
):
    rng = np.random.default_rng(1)
    quakes = []
    views = []
    for region in (f"Region_{i}" for i in range(20)):
        counts = rng.poisson(100 * rng.lognormal(0, 0.3, 900))
        for hour in range(100, 900, 80):
            is_injected = hour == 420
            counts[hour : hour + 4] += is_injected * np.array([2000, 3000, 1500, 500])
            quakes.append(
                quake(
                    f"{is_injected} {region} {hour}", at(hour), place_description=region
                )
            )
        views += hourly(region, 0, counts.tolist())
    views += hourly("Flat", 0, [5] * 80)
    untestable_cases = {
        "no_views": ("Nowhere", 75),
        "short_baseline": ("Region_0", 20),
        "flat_baseline": ("Flat", 75),
    }
    quakes += [
        quake(reason, at(hour), place_description=region)
        for reason, (region, hour) in untestable_cases.items()
    ]

    data_dir = tables(seismic_events=quakes, api_pageviews=views)
    actual = (
        spike_significance(spark, data_dir, min_own_trials=min_own_trials)
        .toArrow()
        .to_pandas()
    )
    injected, noise = (
        actual[actual.event_id.str.startswith(prefix)] for prefix in ("True", "False")
    )
    assert (
        len(injected) == 20
        and (injected.q_value <= 0.05).all()
        and (injected.pooled == (min_own_trials > 900)).all()
    )
    assert (noise.q_value <= 0.05).sum() <= 3 and (noise.p_value <= 0.05).mean() <= 0.09
    assert dict(actual[actual.q_value.isna()][["event_id", "untestable"]].values) == {
        reason: reason for reason in untestable_cases
    }


def test_spike_detection_does_not_overflow_near_int64_max(spark, tables):
    counts = [(-3, 2**63 - 1), (-3, 7), (-2, 2**63 - 1), (-1, 5), (0, 9)]
    lines = [
        {
            "file_name": dump_file_name(at(hour)),
            "line": b"en.pedia Valdoria %d 0" % views,
        }
        for hour, views in counts
    ]
    data_dir = tables(
        dump_lines=lines,
        manifests=[manifest("a", [line["file_name"] for line in lines])],
    )
    actual = collect_by_key(manifest_attention_spike(spark, data_dir), "article")[
        "Valdoria"
    ]
    assert (actual["baseline_avg"], actual["spike_detected"]) == (
        pytest.approx(2**64 / 3),
        False,
    )


def test_skewed_coverage_join_is_split_across_tasks(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    quakes = [quake(str(i), at(0 if i % 20 else i / 20)) for i in range(20_000)]
    coverage_df = event_window_coverage(
        session,
        tables(seismic_events=quakes, api_pageviews=hourly("A", -72, BASELINE_VIEWS)),
    )
    partition_ids = (
        coverage_df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task
    )
    assert len(partition_ids) == 20_000 and partition_ids.value_counts().max() < 5_000


def test_only_days_with_reloaded_hours_are_rescanned(spark, tables):
    rows = [make_dump_row("de.pedia", "A", at(hour), 5) for hour in (0, 1, 24)]
    data_dir = tables(
        dump_pageviews=[
            *rows,
            make_dump_row("de.pedia", "A", at(1), 2, ingested_at=at(9)),
        ]
    )
    daily_df = pivot_dump_by_day(read_table(spark, data_dir, "dump_pageviews"))
    assert re.search(
        r"PushedFilters: .*EqualTo\(view_date,2025-03-15\)", get_physical_plan(daily_df)
    )
    assert [(row.views_12, row.views_13) for row in sorted(daily_df.collect())] == [
        (5, 2),
        (5, None),
    ]


def test_load_audit_handles_outlier_date_without_materializing_hour_array(
    spark, tables
):
    rows = [make_dump_row("de.pedia", "A", at(hour), 5) for hour in (-99_999, 0)]
    audit_df = dump_load_audit(spark, tables(dump_pageviews=rows))
    assert dict(audit_df.groupBy("status").count().collect()) == {
        "ok": 2,
        "missing": 99_998,
    }
    assert "sequence(" not in get_physical_plan(audit_df)
