"""The three warehouse layers, stored as folders and exposed as databases in the Spark catalog."""

import logging
import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tremorsight.files import Folder
from tremorsight.functions.text import to_sql_literal
from tremorsight.session import scratch_path, unique_name
from tremorsight.warehouse.catalog import has_persistent_catalog
from tremorsight.warehouse.layout import Layout
from tremorsight.warehouse.table import Table

log = logging.getLogger(__name__)

# raw holds data as ingested, stage cleans and conforms it, and mart holds consumer-facing tables.
LAYERS = ("raw", "stage", "mart")


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root/<layer>/<name>``, queryable as ``<prefix><layer>.<name>`` once registered."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared scratch folder, for jobs with no warehouse configured."""
        name = unique_name("warehouse")
        return cls(spark, scratch_path(spark, name), f"{name}_")

    def table(self, layer: str, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to a table in a layer. The table does not have to exist yet."""
        return Table(self.spark, self.path(layer, name), layout)

    def path(self, layer: str, name: str) -> str:
        """Return the storage path for a dataset in a layer."""
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        return f"{self.root}/{layer}/{_validate_identifier(name)}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{_validate_identifier(stream_name)}"

    def sql_name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, creating the layer's database if needed."""
        database = _validate_identifier(self.prefix + layer)
        location = to_sql_literal(Folder(self.spark, self.root).uri(layer))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        return f"{database}.{_validate_identifier(name)}"

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a permanent view, and return it as a DataFrame."""
        view = self.sql_name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return self.spark.table(view)

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return every table with at least one committed version, keyed by layer and name."""
        folder = Folder(self.spark, self.root)
        return {
            (layer, name): table
            for layer in LAYERS
            for name in folder.names(layer)
            if (table := Table(self.spark, f"{self.root}/{layer}/{name}")).version()
        }

    def register(self) -> list[str]:
        """Register all tables in the catalog and return their names. The entries reflect all later writes."""
        tables_by_name = {
            self.sql_name(*table_key): table
            for table_key, table in self.tables().items()
            if table.exists()
        }
        for name, table in tables_by_name.items():
            table.register(name)
        if not has_persistent_catalog(self.spark):
            log.warning(
                "The catalog is in memory, so these names end with this session; a metastore would keep them"
            )
        return list(tables_by_name)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and underscores"
        )
    return name
