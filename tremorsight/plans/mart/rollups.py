"""Daily aggregates of the pageview dumps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import materialize, with_hash_join_hint
from tremorsight.operators.grouping import reduce_by_key
from tremorsight.operators.latest import top_k
from tremorsight.operators.pageviews import HOUR_COLUMNS, day_total, pivot_dump_by_day
from tremorsight.registry import job
from tremorsight.sources.tables import read_dump, read_table
from tremorsight.warehouse import Layout, Warehouse
from tremorsight.warehouse.incremental import save_days


@job
def pageviews_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Build daily views and peak hours per article, with subtotals per project and per day.

    A project's peak depends on the hourly sum of its articles, so each grain is rolled up from its own hourly
    totals rather than from the daily rows of the finer grain. If ``days`` is given, only those dates are read,
    rebuilt and returned.
    """
    article_views = pivot_dump_by_day(read_dump(spark, data_dir, days))
    hourly_sums = [F.sum(name).alias(name) for name in HOUR_COLUMNS]
    project_views = article_views.groupBy("view_date", "project").agg(*hourly_sums)
    site_views = project_views.groupBy("view_date").agg(*hourly_sums)
    all_grains = article_views.unionByName(
        project_views, allowMissingColumns=True
    ).unionByName(site_views, allowMissingColumns=True)

    hourly_views = F.array(*HOUR_COLUMNS)
    grain = (
        F.when(F.col("project").isNull(), "day")
        .when(F.col("article").isNull(), "project")
        .otherwise("article")
    )
    rollup = all_grains.select(
        grain.alias("grain"),
        "view_date",
        "project",
        "article",
        day_total().alias("total_views"),
        sum(F.col(name).isNotNull().cast("long") for name in HOUR_COLUMNS).alias(
            "n_hours"
        ),
        F.array_max(hourly_views).alias("peak_views"),
        (F.array_position(hourly_views, F.array_max(hourly_views)) - 1).alias(
            "peak_hour"
        ),
    )
    layout = Layout("view_date", cluster_by=("grain", "project", "article"))
    table = (warehouse or Warehouse.scratch(spark)).table(
        "mart", "pageviews_daily_rollup", layout
    )
    return save_days(table, rollup, days)


@job
def daily_top_articles(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most viewed articles per project and day, with their view share and previous-day rank.

    The previous-day rank may be in the millions. It is computed by counting higher-ranked articles,
    which avoids a full sort of a large project's daily rows.
    """
    group_keys = ["view_date", "project"]
    pivoted = pivot_dump_by_day(read_table(spark, data_dir, "dump_pageviews"))
    daily_views = materialize(
        pivoted.select(*group_keys, "article", day_total().alias("daily_views"))
    )
    order_by = [F.desc("daily_views"), "article"]
    top_articles = materialize(
        reduce_by_key(
            daily_views, group_keys, lambda df: top_k(df, group_keys, order_by, top)
        )
    )
    project_totals = daily_views.groupBy(*group_keys).agg(
        F.sum("daily_views").alias("project_views")
    )

    sort_key = F.struct(F.negative("daily_views").alias("behind"), "article")
    previous_day = daily_views.withColumn("view_date", F.date_add("view_date", 1))
    # The collected list holds at most ``top`` entries per project and day.
    top_sort_keys = (
        previous_day.join(
            with_hash_join_hint(top_articles), [*group_keys, "article"], "left_semi"
        )
        .groupBy(*group_keys)
        .agg(
            F.collect_list(sort_key).alias("marks"), F.max(sort_key).alias("last_mark")
        )
    )
    previous_ranks = (
        previous_day.join(with_hash_join_hint(top_sort_keys), group_keys)
        .filter(sort_key <= F.col("last_mark"))
        .withColumn("mark", F.explode("marks"))
        .filter(sort_key <= F.col("mark"))
        .groupBy(*group_keys, F.col("mark.article").alias("article"))
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    view_share = F.try_divide("daily_views", "project_views").alias("view_share")
    ranked = top_articles.join(project_totals, group_keys).join(
        previous_ranks, [*group_keys, "article"], "left"
    )
    return ranked.select(
        *group_keys, "rank_no", "article", "daily_views", view_share, "previous_rank"
    )
