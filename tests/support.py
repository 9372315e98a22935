"""Test helpers for running jobs and comparing their results with each other and with DuckDB."""

import contextlib
import functools
import io
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import create_local_dataframe
from tremorsight.session import build_session
from tremorsight.sources.tables import SCHEMAS


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session that writes under ``base_dir``. Its non-UTC time zone exposes code that assumes UTC."""
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def submit_test_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., Any]
) -> Callable[..., Any]:
    """Submit ``run_case`` to a thread pool with the parameters of each selected test that uses the fixture.

    Small jobs spend most of their time in single-threaded query planning, so they benefit from running
    concurrently. Returns a function that takes the same parameters and waits for that case's result.
    """
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(functools.partial(pool.shutdown, cancel_futures=True))
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    return lambda **case: futures[frozenset(case.items())].result()


def get_sample_dir(size: str) -> str:
    """Return the sample data directory for ``size``, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(statement))


def _normalize_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Return a sorted Arrow table with timezone-naive timestamps and lists converted to strings."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {}
    for name, values in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_timestamp(values.type):
            values = values.cast(pa.timestamp("us"))
        elif pa.types.is_list(values.type):
            values = pa.array(
                [
                    None if value is None else repr(value)
                    for value in values.to_pylist()
                ],
                pa.string(),
            )
        columns[name] = values
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and with a 1e-9 tolerance for floats."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-9,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, such as\n"
                f"{actual.slice(mismatch_index, 1).to_pylist()} instead of\n{expected.slice(mismatch_index, 1).to_pylist()}"
            )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect all rows as dictionaries, indexed by one or more columns that must form a unique key."""
    records = collect_records(df)
    records_by_key = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{keys} is not unique"
    return records_by_key


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    sql_type: str,
    values: Iterable,
) -> list:
    """Evaluate a column expression on each input value of the given SQL type."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {sql_type}"
    )
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including full scan details."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def list_files_recursive(directory: str | Path) -> set[Path]:
    """Return all files in a directory and its subdirectories."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}
