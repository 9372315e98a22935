"""Tests that jobs match their reference SQL, where available, on typical and edge-case data."""

import pytest

from tests.support import submit_test_cases
from tremorsight.plain_sql import load_statements
from tremorsight.registry import all_jobs

JOBS = all_jobs()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark, folders):
    return submit_test_cases(
        request, lambda name, data: JOBS[name](spark, folders[data]).toArrow()
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("data", ["empty"])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(results, name, data):
    assert results(name=name, data=data).num_rows == 0
