"""Baseline page views per article, excluding spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorsight.functions.stats import SIGMA_THRESHOLD, Moments
from tremorsight.operators.pageviews import article_series
from tremorsight.registry import job
from tremorsight.sources.tables import read_table


def sigma_clip(series: DataFrame, sigmas: float = SIGMA_THRESHOLD) -> DataFrame:
    """Return per-article statistics after iteratively dropping values above mean + ``sigmas`` standard deviations.

    Only the upper tail is clipped, so the retained values are always those up to some cutoff, and clipping
    converges at the highest cutoff that is within its own threshold. Cumulative moments over the sorted
    distinct values find that cutoff in one pass, regardless of the number of rounds. An article has one
    value per hour, so its group size is bounded by the number of hours covered.
    """
    views, frequency = F.col("views"), F.col("copies")
    cumulative_window = Window.partitionBy("article").orderBy(views)
    weighted_moments = Moments.of(views, frequency)
    moments = Moments.unpack("moments")
    cutoffs = (
        series.groupBy("article", views)
        .agg(F.count("*").alias("copies"))
        .withColumn("moments", weighted_moments.over(cumulative_window).pack())
        .withColumn(
            "too_high", F.coalesce(moments.exceeded_by(views, sigmas), F.lit(False))
        )
    )
    cutoff = F.struct(views, "moments")
    articles = cutoffs.groupBy("article").agg(
        F.sum(frequency).alias("n_hours"),
        F.max(F.when(~F.col("too_high"), cutoff)).alias("kept"),
        F.sort_array(
            F.collect_list(F.when(F.col("too_high"), cutoff)), asc=False
        ).alias("high"),
    )

    def accumulate_rounds(rounds: Column, outlier: Column) -> Column:
        """Start a new round unless the previous one already clips this value. Expects descending order."""
        is_clipped = Moments.unpack(
            F.try_element_at(rounds, F.lit(-1)).moments
        ).exceeded_by(outlier.views, sigmas)
        return F.when(is_clipped, rounds).otherwise(F.array_append(rounds, outlier))

    outliers = F.filter("high", lambda x: x.views > F.col("kept.views"))
    initial_rounds = F.slice(F.array("kept"), 1, 0)
    baseline = Moments.unpack("kept.moments")
    return articles.select(
        "article",
        "n_hours",
        baseline.n.alias("n_kept"),
        F.size(F.aggregate(outliers, initial_rounds, accumulate_rounds))
        .cast("long")
        .alias("n_rounds"),
        baseline.mean.alias("quiet_avg"),
        baseline.stddev.alias("quiet_stddev"),
        F.col("kept.views").alias("quiet_max"),
    )


@job
def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's baseline views by iteratively removing spike hours until none remain."""
    return sigma_clip(article_series(read_table(spark, data_dir, "api_pageviews")))
