"""Helpers that simulate large tables by configuring sessions with very few rows per task."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import at, make_dump_row
from tremorsight.operators.grouping import TASK_ROWS_SETTING
from tremorsight.session import unique_name

ROWS_PER_TASK = 200


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a new session that targets about :data:`ROWS_PER_TASK` rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, str(ROWS_PER_TASK))
    return session


def generate_skewed_dump() -> list[dict]:
    """Generate 6,000 dump rows for one large and many small projects, plus a reloaded hour and a heavily duplicated row."""
    pages = [
        (f"small{i % 151}" if i % 5 else "en.pedia", f"Page_{i}") for i in range(2000)
    ]
    base_rows = [
        make_dump_row(*page, at(hour), (i * (hour + 7)) % 31 - 3)
        for hour in (0, 1, 24)
        for i, page in enumerate(pages)
    ]
    reloaded_rows = [
        make_dump_row(*page, at(1), 2, ingested_at=at(9)) for page in pages[:300]
    ]
    return base_rows + reloaded_rows + base_rows[:1] * 1500


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return (
        df.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
        .tolist()
    )


def run_with_max_stage_tasks(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[pa.Table, int]:
    """Build and collect a DataFrame, returning the result and the maximum task count of any stage."""
    sc = spark.sparkContext
    job_group = unique_name("measured")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = build_df().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return result, max(stage.numTasks for stage in stages if stage)
