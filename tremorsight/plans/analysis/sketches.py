"""Approximate aggregations over the dump table, using mergeable sketches to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import broadcast_if_small
from tremorsight.operators.events import get_timed_events
from tremorsight.operators.pageviews import dump_counts, filter_valid_dump_rows
from tremorsight.operators.windows import (
    SLOT_KEY,
    window_start_hour,
    join_scores_to_events,
    in_baseline,
    window_end_hour,
    window_hours,
)
from tremorsight.registry import job
from tremorsight.sources.tables import read_table

# HyperLogLog sketches of 2^14 registers take about 8 KB and have a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_BLOCK_HOURS = 8
# With this many buckets, a title with 0.5% of all views has about 80 times the mean bucket total.
_TITLE_BUCKETS = 16_384


def _build_hll_sketch(*columns: str) -> Column:
    # Hash first to count empty titles, which the sketch would skip, and to combine columns without a separator.
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)


def _estimate_distinct_count() -> Column:
    """Return an aggregate expression that estimates the distinct count across a group's sketches.

    The estimate of an unmerged sketch depends on row order, so the result is unioned with itself to
    make it deterministic.
    """
    merged = F.hll_union_agg("sketch")
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


@job
def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct article count for each project, per day and overall (null ``view_date``).

    The table is scanned once: the overall estimate comes from merging the daily sketches.
    """
    daily_sketches = (
        read_table(spark, data_dir, "dump_pageviews")
        .groupBy("project", "view_date")
        .agg(F.count("*").alias("n_rows"), _build_hll_sketch("article").alias("sketch"))
    )
    return (
        daily_sketches.withColumn(
            "view_date", F.explode(F.array("view_date", F.lit(None)))
        )
        .groupBy("project", "view_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count().alias("approx_articles"),
        )
    )


@job
def approx_window_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages viewed before and after each earthquake.

    This shows whether attention spread to more pages as well as increased. The dumps are pre-aggregated
    to one sketch per hour and one per eight-hour block. The baseline and response periods each merge the
    blocks they fully cover and the hourly sketches at their boundaries.
    """
    events = get_timed_events(read_table(spark, data_dir, "seismic_events"))
    hour = F.col("hour")
    block_start = hour - F.pmod(hour, F.lit(_BLOCK_HOURS))
    hour_interval, block_interval = (
        F.struct(start.alias("start"), F.lit(length).alias("length"))
        for start, length in ((hour, 1), (block_start, _BLOCK_HOURS))
    )
    interval_sketches = (
        filter_valid_dump_rows(read_table(spark, data_dir, "dump_pageviews"))
        .groupBy(hour)
        .agg(_build_hll_sketch("project", "article").alias("sketch"))
        .select(
            F.explode(F.array(hour_interval, block_interval)).alias("piece"), "sketch"
        )
        .groupBy("piece")
        .agg(F.count("*").alias("n_hours"), F.hll_union_agg("sketch").alias("sketch"))
    )

    period_start = F.when(in_baseline(), window_start_hour()).otherwise(
        F.col("event_hour")
    )
    period_end = F.when(in_baseline(), F.col("event_hour") - 1).otherwise(
        window_end_hour()
    )
    covers_block = (block_start >= period_start) & (
        block_start + _BLOCK_HOURS - 1 <= period_end
    )
    required_intervals = window_hours(events).select(
        *SLOT_KEY,
        in_baseline().alias("before"),
        F.when(covers_block, block_interval).otherwise(hour_interval).alias("piece"),
    )
    period_stats = (
        required_intervals.distinct()
        .join(interval_sketches.hint("merge"), "piece")
        .groupBy(*SLOT_KEY, "before")
        .agg(F.sum("n_hours").alias("hours"), _estimate_distinct_count().alias("pages"))
    )
    pivot_exprs = [
        F.max(F.when(F.col("before") == is_baseline, F.col(metric)).otherwise(0)).alias(
            f"{period}_{metric}"
        )
        for metric in ("hours", "pages")
        for period, is_baseline in (("baseline", True), ("response", False))
    ]
    return join_scores_to_events(
        events, period_stats.groupBy(*SLOT_KEY).agg(*pivot_exprs)
    ).drop(*SLOT_KEY, "event_time")


@job
def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hourly views per article in each project.

    The quantiles indicate each site's noise floor, and therefore how low a spike threshold can be set.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "views", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        dump_counts(read_table(spark, data_dir, "dump_pageviews"))
        .groupBy("project")
        .agg(
            F.count("*").alias("n_counts"),
            F.max("views").alias("max_views"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


@job
def approx_heavy_titles(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: titles with at least the given ``share`` of a day's views across all projects.

    The first scan sums daily views by title hash bucket (Cormode and Muthukrishnan, 2005). A title can only
    reach the threshold if its bucket does, so the second scan aggregates just the titles in those buckets.
    The long tail is never shuffled, and the returned totals are exact.
    """
    bucket = F.pmod(F.xxhash64("article"), F.lit(_TITLE_BUCKETS))
    pageviews = (
        read_table(spark, data_dir, "dump_pageviews")
        .filter(F.col("views") > 0)
        .withColumn("bucket", bucket)
    )
    total_views = F.sum("views").alias("approx_views")
    day_views = F.col("day_views")
    is_heavy_hitter = F.col("approx_views") / day_views >= share
    candidate_buckets = (
        pageviews.groupBy("view_date", "bucket")
        .agg(total_views)
        .withColumn(
            "day_views", F.sum("approx_views").over(Window.partitionBy("view_date"))
        )
        .filter(is_heavy_hitter)
    )
    return (
        pageviews.join(broadcast_if_small(candidate_buckets), ["view_date", "bucket"])
        .groupBy("view_date", "article")
        .agg(total_views, F.max(day_views).alias("day_views"))
        .filter(is_heavy_hitter)
    )
