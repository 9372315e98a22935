"""Register Parquet folders as external tables in the Spark catalog."""

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from tremorsight.functions.text import to_sql_literal


class SourceTableVersion(NamedTuple):
    """The path and version of the warehouse table that a catalog entry points to."""

    path: str = ""
    version: int = 0

    def as_properties(self) -> str:
        """Return the TBLPROPERTIES clause that records this path and version."""
        return f"TBLPROPERTIES (tremorsight.table = {to_sql_literal(self.path)}, tremorsight.version = '{self.version}')"


def get_source_table_version(spark: SparkSession, name: str) -> SourceTableVersion:
    """Return a catalog entry's source path and version; empty if it is missing or not a warehouse table."""
    properties = (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if spark.catalog.tableExists(name)
        else {}
    )
    return SourceTableVersion(
        properties.get("tremorsight.table", ""),
        int(properties.get("tremorsight.version", 0)),
    )


def is_name_available(spark: SparkSession, name: str) -> bool:
    """Return whether the table name is unused and its database exists."""
    database = name.rpartition(".")[0]
    return (
        not database or spark.catalog.databaseExists(database)
    ) and not spark.catalog.tableExists(name)


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether the catalog is backed by a metastore rather than held in memory."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its files in place.

    Raises ValueError if the table is not external, since dropping a managed table would delete its files.
    """
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is in the catalog but is not an external table; choose another prefix"
        )
    spark.sql(f"DROP TABLE {name}")


def register_folder(
    spark: SparkSession,
    name: str,
    uri: str,
    schema_ddl: str | None = None,
    partition_col: str | None = None,
    source: SourceTableVersion | None = None,
) -> None:
    """Register a Parquet folder as an external table. Without ``schema_ddl``, the schema is inferred."""
    unregister_table(spark, name)
    schema_clause = f"({schema_ddl})" if schema_ddl else ""
    partition_clause = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    properties_clause = source.as_properties() if source else ""
    spark.sql(
        f"CREATE TABLE {name} {schema_clause} USING parquet {partition_clause} LOCATION {to_sql_literal(uri)} {properties_clause}"
    )


def add_partitions(
    spark: SparkSession, name: str, partition_col: str, locations: Mapping[date, str]
) -> None:
    """Add partitions to an external table, skipping any that already exist."""
    if specs := [
        f"PARTITION ({partition_col} = '{day}') LOCATION {to_sql_literal(uri)}"
        for day, uri in locations.items()
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs)}")


def drop_partitions(
    spark: SparkSession, name: str, partition_col: str, days: Collection[str]
) -> None:
    """Drop partitions from an external table, leaving their files in place."""
    if specs := [f"PARTITION ({partition_col} = '{day}')" for day in days]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")


def set_current_version(
    spark: SparkSession, name: str, source: SourceTableVersion
) -> None:
    """Record the version a catalog entry points to, and refresh the session's cached file listing."""
    spark.sql(f"ALTER TABLE {name} SET {source.as_properties()}")
    spark.catalog.refreshTable(name)
