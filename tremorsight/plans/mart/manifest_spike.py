"""Quick spike detection for a single earthquake, using only its manifest and the landed dump files."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import materialize
from tremorsight.functions.hours import hour_of
from tremorsight.functions.stats import exact, clamp_to_long
from tremorsight.operators.pageviews import WATCHED_ARTICLES
from tremorsight.operators.spikes import SCORE_COLUMNS, run_spike_test
from tremorsight.registry import job
from tremorsight.sources.api import ENGLISH_PROJECT
from tremorsight.sources.dumps import parse_file_hour, filter_landed_lines, parse_lines
from tremorsight.sources.manifests import (
    explode_manifest_files,
    filter_usable_manifests,
)
from tremorsight.sources.tables import read_table

log = logging.getLogger(__name__)

_NAMES_PER_WARNING = 100


@job
def manifest_attention_spike(
    spark: SparkSession,
    data_dir: str,
    articles: Sequence[str] = WATCHED_ARTICLES,
    project: str = ENGLISH_PROJECT,
) -> DataFrame:
    """Test whether each watched article spiked after a manifest's event, reading the landed files directly.

    No table load is required, and only the listed files are read. An article absent from a landed file
    counts as 0 views, while hours whose file has not landed are excluded. Hourly totals that overflow
    a 64-bit integer are clamped to the maximum long value.
    """
    manifests = filter_usable_manifests(
        read_table(spark, data_dir, "manifests"), F.col("event_time").isNotNull()
    )
    listed_files = explode_manifest_files(manifests).select(
        "manifest_name",
        hour_of("event_time").alias("event_hour"),
        "file_name",
        parse_file_hour("file_name").alias("hour"),
    )
    dump_lines = read_table(spark, data_dir, "dump_lines")
    landed_files = _filter_landed_files(listed_files, dump_lines)

    # Prefilter on the project code: a substring match is much cheaper than parsing and eliminates most lines.
    lines = filter_landed_lines(dump_lines, landed_files).filter(
        F.col("line").cast("string").contains(f"{project} ")
    )
    view_counts = (
        parse_lines(lines)
        .filter((F.col("project") == project) & F.col("article").isin(list(articles)))
        .groupBy("file_name", "article")
        .agg(F.sum(exact("views")).alias("views"))
    )
    hourly_views = (
        listed_files.join(landed_files, "file_name", "left_semi")
        .withColumn(
            "article", F.explode(F.lit(sorted(set(articles))).cast("array<string>"))
        )
        .join(view_counts, ["file_name", "article"], "left")
        .groupBy("manifest_name", "article", "event_hour", "hour")
        .agg(clamp_to_long(F.zeroifnull(F.sum("views"))).alias("views"))
    )
    return run_spike_test(hourly_views, ["manifest_name", "article"]).select(
        "manifest_name", "article", *SCORE_COLUMNS
    )


def _filter_landed_files(listed_files: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Return the listed file names that are valid and have landed, logging warnings for the rest."""
    landed_files = materialize(
        filter_landed_lines(dump_lines, listed_files.dropna(subset="hour"))
        .select("file_name")
        .distinct()
    )
    reason_expr = (
        F.when(F.col("hour").isNull(), "have invalid names")
        .otherwise("are missing")
        .alias("problem")
    )
    skipped_files = materialize(
        listed_files.join(landed_files, "file_name", "left_anti")
        .select(reason_expr, "file_name")
        .distinct()
    )
    for reason, n_files in sorted(skipped_files.groupBy("problem").count().collect()):
        sample_rows = (
            skipped_files.filter(F.col("problem") == reason)
            .orderBy("file_name")
            .take(_NAMES_PER_WARNING)
        )
        log.warning(
            "%d listed files %s, starting with %s",
            n_files,
            reason,
            [row.file_name for row in sample_rows],
        )
    return landed_files
