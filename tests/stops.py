"""Fault injection at commit points, for testing that jobs recover when rerun."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.support import list_files_recursive
from tremorsight.warehouse import Layout, Table, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


class _FailingTable(Table):
    """A table that crashes once per commit, after writing the data files but before recording the commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None,
        triggered_crashes: set,
    ):
        super().__init__(spark, path, layout)
        self._stops = triggered_crashes

    def companion(self, suffix: str, layout: Layout | None = None) -> Table:
        return _FailingTable(
            self.spark, super().companion(suffix).path, layout, self._stops
        )

    def append(self, df: DataFrame) -> None:
        super().append(df)
        self._stop_once(
            "append",
            len(
                [
                    path
                    for path in list_files_recursive(self.path)
                    if path.suffix == ".parquet"
                ]
            ),
        )

    def _publish(self, commit, base_version: int) -> None:
        if (
            commit.moved
            or commit.progress
            or list_files_recursive(f"{self.path}/{commit.folder}")
        ):
            self._stop_once("publish", self.version())
        super()._publish(commit, base_version)

    def _stop_once(self, *crash_point) -> None:
        if (self.path, *crash_point) not in self._stops:
            self._stops.add((self.path, *crash_point))
            raise SimulatedCrash(self.path)


@dataclass(frozen=True)
class FailingWarehouse(Warehouse):
    """A warehouse in which every commit fails on the first attempt."""

    stops: set = field(default_factory=set)

    def table(self, layer: str, name: str, layout: Layout | None = None) -> Table:
        return _FailingTable(self.spark, self.path(layer, name), layout, self.stops)

    def finish(self, job: Callable[[], Any]) -> Any:
        """Run ``job``, retrying after each simulated crash until it succeeds."""
        while True:
            n_crashes = len(self.stops)
            try:
                return job()
            except (SimulatedCrash, StreamingQueryException):
                if len(self.stops) == n_crashes:
                    raise
