"""Shared test fixtures."""

import functools

import pytest

from tests.awkward import generate_edge_case_tables
from tests.borderline import generate_boundary_tables
from tests.rows import write_tables
from tests.support import get_sample_dir, start_session
from tremorsight.session import unique_name
from tremorsight.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), unique_name("test") + "_")


@pytest.fixture
def tables(tmp_path):
    """Return a function that appends rows to input tables in a temporary data directory and returns its path."""
    return functools.partial(write_tables, tmp_path / "data")


class _LazyDataDirs(dict):
    """Resolves sample data directories lazily, so that other test cases can run without the sample data."""

    def __missing__(self, name):
        return get_sample_dir({"sample": "sf0.01", "large": "sf0.1"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return data directories by name: two sample scale factors, two small edge-case datasets, and empty tables."""
    return _LazyDataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        borderline=write_tables(
            tmp_path_factory.mktemp("borderline"), **generate_boundary_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
