"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tremorsight.frames import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with size-based broadcast joins disabled, to simulate a very large corpus."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    return session
