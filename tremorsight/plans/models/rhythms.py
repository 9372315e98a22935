"""Clustering of articles by their hour-of-day traffic profile."""

import functools

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import materialize
from tremorsight.functions.hours import HOURS_PER_DAY, hour_of_day
from tremorsight.operators.pageviews import article_series
from tremorsight.registry import job
from tremorsight.session import run_concurrently
from tremorsight.sources.tables import read_table

# K-means converges to a local optimum, so fit with several seeds and keep the best model.
RESTARTS = 4
# Every iteration lowers the cost, so a fit always converges, stopping once no article changes cluster.
_UNLIMITED_ITERATIONS = 2**31 - 1


def compute_daily_profiles(series: DataFrame) -> DataFrame:
    """Return each article's share of daily views per UTC hour, along with its peak hour."""
    means = F.col("means")
    articles = (
        series.filter(F.col("views") >= 0)
        .groupBy("article", hour_of_day("hour").alias("hour_of_day"))
        .agg(F.avg("views").alias("mean"))
        .groupBy("article")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"].alias(
                "means"
            )
        )
        .withColumn(
            "total", F.aggregate(means, F.lit(0.0), lambda total, mean: total + mean)
        )
        .filter((F.size(means) == HOURS_PER_DAY) & (F.col("total") > 0))
    )
    return articles.select(
        "article",
        (F.array_position(means, F.array_max(means)) - 1)
        .cast("int")
        .alias("peak_hour_of_day"),
        F.transform(means, lambda mean: mean / F.col("total")).alias("profile"),
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add each ``profile``'s ``cluster_no`` and its Euclidean ``distance`` from the cluster centroid.

    ``n_clusters`` is capped at the number of distinct profiles.
    """
    profiles = materialize(profiles)
    n_clusters = min(n_clusters, profiles.select("profile").distinct().count())
    if n_clusters < 2:
        return profiles.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            tol=1e-12,
            maxIter=_UNLIMITED_ITERATIONS,
        )
        return kmeans.setPredictionCol("cluster_no").fit(features)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_clusters - n_nonempty, model.summary.trainingCost

    fit_tasks = [functools.partial(fit, seed) for seed in range(RESTARTS)]
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks), key=score_model
    )
    centroid = F.lit([centroid.tolist() for centroid in best_model.clusterCenters()])[
        F.col("cluster_no")
    ]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda total, square: total + square)
    )
    return (
        best_model.transform(features).drop("features").withColumn("distance", distance)
    )


@job
def daily_shape_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster articles by normalized daily traffic profile, to select comparable controls for a spike."""
    profiles = compute_daily_profiles(
        article_series(read_table(spark, data_dir, "api_pageviews"))
    )
    return cluster_profiles(profiles, n_clusters).drop("profile")
