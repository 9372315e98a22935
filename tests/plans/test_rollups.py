"""Tests for daily rollups on inputs that far exceed the target task size."""

import pytest

from tests.crowded import (
    ROWS_PER_TASK,
    generate_skewed_dump,
    count_rows_per_task,
    with_small_tasks,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql
from tremorsight.frames import BROADCAST_LIMIT_SETTING
from tremorsight.operators.pageviews import pivot_dump_by_day
from tremorsight.plain_sql import load_statements
from tremorsight.plans.mart.rollups import daily_top_articles, pageviews_daily_rollup
from tremorsight.sources.tables import read_table


def test_daily_pivot_bounds_rows_per_task(spark, tables):
    dump_df = read_table(
        with_small_tasks(spark),
        tables(dump_pageviews=generate_skewed_dump()),
        "dump_pageviews",
    )
    task_row_counts = count_rows_per_task(pivot_dump_by_day(dump_df))
    assert sum(task_row_counts) == 4_000 and max(task_row_counts) < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("build", [daily_top_articles, pageviews_daily_rollup])
def test_daily_rollups_match_reference_sql_with_small_tasks(spark, tables, build):
    data_dir = tables(dump_pageviews=generate_skewed_dump())
    assert_same_rows(
        build(with_small_tasks(spark), data_dir),
        run_sql(data_dir, load_statements()[build.__name__]),
    )


def test_previous_ranks_use_shuffled_hash_join_when_broadcast_is_disabled(
    spark, tables
):
    session = with_small_tasks(spark)
    data_dir = tables(dump_pageviews=generate_skewed_dump())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    top_articles_df = daily_top_articles(session, data_dir)
    assert "ShuffledHashJoin" in get_physical_plan(top_articles_df)
    assert_same_rows(
        top_articles_df, run_sql(data_dir, load_statements()["daily_top_articles"])
    )
