"""Statistical significance of each earthquake's response, using event-free hours as the null distribution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.frames import materialize, join_summary
from tremorsight.functions.stats import Moments
from tremorsight.operators.events import get_regional_events
from tremorsight.operators.pageviews import get_series_for_articles
from tremorsight.operators.ranks import log_bucket
from tremorsight.operators.running import RunningAggregate, with_running_aggregates
from tremorsight.operators.spikes import MIN_HOURS, with_trailing_baseline
from tremorsight.registry import job
from tremorsight.sources.tables import read_table

# With n trials, the smallest p-value is about 1 / n. Articles with fewer trials than this use the global pool.
MIN_OWN_TRIALS = 2000


def with_q_value(tests: DataFrame) -> DataFrame:
    """Add ``q_value``, the lowest false discovery rate at which each ``p_value`` is significant.

    Follows Benjamini and Hochberg (1995). Only distinct p-values are ranked, and each task sorts only a narrow
    range of them. Rows with a null p-value do not count as tests and get a null q-value.
    """
    p = F.col("p_value")
    bucket = log_bucket("p_value", 4096)
    counts = materialize(
        tests.dropna(subset="p_value").groupBy(p).agg(F.count("*").alias("n"))
    )
    ranked = with_running_aggregates(
        counts,
        [],
        "p_value",
        bucket,
        below=RunningAggregate(F.sum, "n"),
        above=RunningAggregate(F.sum, "n", True),
    )
    rank = F.col("below") + F.col("n")
    rates = materialize(
        ranked.select(p, (p * (rank + F.col("above")) / rank).alias("rate"))
    )
    min_rates = with_running_aggregates(
        rates,
        [],
        "p_value",
        bucket,
        later_rate=RunningAggregate(F.min, "rate", after=True),
    )
    return join_summary(
        tests,
        min_rates.select(p, F.least("rate", "later_rate").alias("q_value")),
        ["p_value"],
        "left",
    )


def _score_hours(
    series: DataFrame, events: DataFrame, response_hours: int
) -> DataFrame:
    """Compute a ``score``, or an ``untestable`` reason, for each hour that has views or a quake.

    ``is_trial`` marks hours whose response window does not overlap that of any quake in the same region.
    """
    quake_hours = events.select(
        "article", F.col("event_hour").alias("hour"), F.lit(True).alias("has_quake")
    ).distinct()
    article_window = Window.partitionBy("article").orderBy("hour")
    baseline = Moments.unpack("baseline")
    hours = with_trailing_baseline(
        series.join(quake_hours, ["article", "hour"], "full")
    ).withColumns(
        {
            "peak": F.max("views").over(article_window.rangeBetween(0, response_hours)),
            "is_trial": F.count("has_quake").over(
                article_window.rangeBetween(-response_hours, response_hours)
            )
            == 0,
        }
    )
    untestable_reason = (
        F.when(F.col("peak").isNull(), "no_views")
        .when(baseline.n < MIN_HOURS, "short_baseline")
        .when(baseline.scatter == 0, "flat_baseline")
    )
    z_score = F.when(
        untestable_reason.isNull(), baseline.excess("peak") / baseline.stddev
    )
    return hours.withColumns({"score": z_score, "untestable": untestable_reason}).drop(
        "views", "baseline", "peak"
    )


def _with_p_value(hours: DataFrame, min_own_trials: int) -> DataFrame:
    """Return the empirical p-value and the number of trials for each scored hour with a quake."""
    article_trial_count = F.count_if("is_trial").over(Window.partitionBy("article"))
    scored = hours.dropna(subset="score").withColumn(
        "pool", F.when(article_trial_count >= min_own_trials, F.col("article"))
    )
    # Every trial also counts toward the global pool, whose key is null.
    pools = F.explode(F.array_distinct(F.array("pool", F.lit(None))))
    score_counts = (
        scored.withColumn("pool", pools)
        .groupBy("pool", "score")
        .agg(F.count_if("is_trial").alias("n"))
    )
    below = RunningAggregate(F.sum, "n")
    above = RunningAggregate(F.sum, "n", after=True)
    bucket = F.floor(F.asinh("score") * 1024)
    ranked = with_running_aggregates(
        materialize(score_counts), ["pool"], "score", bucket, below=below, above=above
    )
    n_at_or_above = F.col("n") + F.col("above")
    n_trials = n_at_or_above + F.col("below")
    p_value = F.when(n_trials > 0, (n_at_or_above + 1) / (n_trials + 1))
    p_values = ranked.select(
        "pool", "score", n_trials.alias("n_trials"), p_value.alias("p_value")
    )
    tested = join_summary(scored.filter("has_quake"), p_values, ["pool", "score"])
    return tested.select(
        "article", "hour", F.col("pool").isNull().alias("pooled"), "n_trials", "p_value"
    )


@job
def spike_significance(
    spark: SparkSession,
    data_dir: str,
    response_hours: int = 6,
    min_own_trials: int = MIN_OWN_TRIALS,
) -> DataFrame:
    """Compute a p-value for each earthquake's regional response, and a q-value corrected for multiple testing.

    Pageviews are too heavy-tailed for a three-sigma threshold to be reliable. Instead, each hour of a regional
    article gets a ``score``: the z-score of its response peak against the previous three days. Trials are hours
    whose response window does not overlap any quake's. A quake's p-value is the fraction of trials, counting the
    quake itself, that score at least as high. Trials come from its article, or are ``pooled`` across all articles
    if it has too few.

    Returns one row per quake with a time and a place. Untestable quakes have nulls, with the reason in ``untestable``.
    """
    events = get_regional_events(
        read_table(spark, data_dir, "seismic_events"), "magnitude"
    )
    series = get_series_for_articles(
        read_table(spark, data_dir, "api_pageviews"), events
    )
    hours = materialize(_score_hours(series, events, response_hours))
    tested = hours.filter("has_quake").join(
        _with_p_value(hours, min_own_trials), ["article", "hour"], "left"
    )
    scored_events = join_summary(
        events,
        tested.withColumnRenamed("hour", "event_hour"),
        ["article", "event_hour"],
    )
    untestable_reason = F.coalesce(
        "untestable", F.when(F.col("n_trials") == 0, "no_trials")
    ).alias("untestable")
    return with_q_value(materialize(scored_events)).select(
        "event_id",
        "article",
        "magnitude",
        "score",
        "pooled",
        "n_trials",
        "p_value",
        "q_value",
        untestable_reason,
    )
