"""Spark session setup and scratch storage for intermediate results."""

import atexit
import functools
import io
import re
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tremorsight.files import Folder

Result = TypeVar("Result")

# These settings do not affect job results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even at the cost of an extra shuffle, and coalesce small partitions before caching.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default encoding, INT96, has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles several hundred classes and reuses them in its next run; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.enabled": "false",
}

_SHIP_LIBRARY_LOCK = threading.Lock()
_APPLICATIONS_WITH_LIBRARY: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tremorsight").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path for an intermediate result, under this application's subfolder of the shared folder."""
    return f"{get_shared_folder(spark)}/tremorsight-{spark.sparkContext.applicationId}/{name}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_temporary_folder()


@functools.cache
def _get_temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tremorsight-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so Python workers can import it even if it is not installed."""
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        if (
            spark.sparkContext.applicationId in _APPLICATIONS_WITH_LIBRARY
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, scratch_path(spark, unique_name("library")))
        folder.write_bytes("tremorsight.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri("tremorsight.zip"))
        _APPLICATIONS_WITH_LIBRARY.add(spark.sparkContext.applicationId)


def unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that short stages do not leave executors idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
