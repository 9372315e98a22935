"""A versioned Parquet table that an interrupted job cannot corrupt.

Spark cannot overwrite Parquet files atomically, or overwrite files it is reading. Each rewrite
therefore goes to a new folder and is committed by a small JSON metadata file, written last. The
metadata also records the job's input progress, so data and progress become visible atomically.
This module never deletes data: :meth:`Table.unused_folders` lists what a retention policy may remove.
Writes use optimistic concurrency control: if two writers start from the same version, the second
to commit fails and can be retried.
"""

import dataclasses
import json
import threading
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorsight.files import Folder
from tremorsight.frames import create_append_writer, materialize, create_local_dataframe
from tremorsight.session import unique_name
from tremorsight.warehouse import catalog
from tremorsight.warehouse.blocks import BLOCK, unpacked_schema, write_unpacked
from tremorsight.warehouse.layout import Layout

_VERSIONS_DIR = "_versions"
_SQL_NAMES_DIR = "_names"

_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies the table during a write."""


@dataclass(frozen=True)
class _VersionMetadata:
    """Metadata for one table version: its base folder (None if dropped) and any relocated partitions.

    A ``rewritten`` partition has had its rows replaced. A ``compacted`` partition has the same rows as before,
    maps to its new folder and file count, and still accepts appends.
    """

    folder: str | None = None
    schema: dict | None = None
    partition: str | None = None
    rewritten: dict[str, str | None] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    compacted: dict[str, tuple[str, int]] = field(default_factory=dict)

    @property
    def moved(self) -> dict[str, str | None]:
        """The folder of each partition stored outside the base folder, or None for an emptied partition."""
        return {
            day: folder for day, (folder, _) in self.compacted.items()
        } | self.rewritten


class Table:
    """A versioned Parquet table stored under ``path``. Only writers need to pass ``layout``."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.layout = layout or Layout()
        self._files = Folder(spark, path)
        self.path = self._files.path

    def companion(self, suffix: str, layout: Layout | None = None) -> "Table":
        """Return an auxiliary table nested in the current base folder, so it is dropped with this table."""
        return Table(self.spark, f"{self.location()}/_{suffix}", layout)

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        latest, step = 0, 1
        while step:
            if self._files.has(_version_metadata_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def exists(self) -> bool:
        """Return whether the table has been created or written, and not dropped since."""
        return self._note().folder is not None

    def is_empty(self) -> bool:
        """Return whether the table does not exist or has no rows."""
        metadata = self._note()
        if metadata.folder is None:
            return True
        return (
            not self._partition_folders(metadata)
            if metadata.partition
            else self.read().isEmpty()
        )

    def progress(self) -> dict:
        """Return the input progress recorded by the last writer."""
        return self._note().progress

    def location(self) -> str:
        """Return the plain Parquet folder that receives appends and can serve as a file stream source."""
        return f"{self.path}/{self._existing_note().folder}"

    def partition_folders(self, version: int | None = None) -> dict[date, str]:
        """Return the folder of each non-empty partition at the current or given version."""
        return self._partition_folders(self._note(version))

    def read(
        self, partitions: Collection[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions at the current or given version."""
        metadata = self._existing_note(version)
        schema = StructType.fromJson(metadata.schema)
        reader = self.spark.read.schema(schema)
        if partitions is None and not metadata.moved:
            return reader.parquet(f"{self.path}/{metadata.folder}").select(
                *schema.names
            )
        folders = self._partition_folders(metadata)
        paths = [
            f"{self.path}/{folders[day]}"
            for day in sorted(folders)
            if partitions is None or day in partitions
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )

    def data_files(
        self, partitions: Collection[date] | None = None
    ) -> dict[date, dict[str, int]]:
        """Return the name and size of each active data file in all or selected partitions."""
        return {
            day: self._files_in(folder)
            for day, folder in self.partition_folders().items()
            if partitions is None or day in partitions
        }

    def compacted_files(self) -> dict[date, int]:
        """Return the file count of each compacted partition as of its last compaction."""
        return {
            date.fromisoformat(day): n_files
            for day, (_, n_files) in self._note().compacted.items()
        }

    def takes_blocks(self) -> bool:
        """Return whether rows may be packed in blocks, which requires a partitioned table on a mounted filesystem."""
        return (
            self.layout.partition is not None and self._files.mounted_path() is not None
        )

    def create(self, schema: str | StructType) -> None:
        """Create an empty table if it does not exist."""
        version = self.version()
        if self._note(version).folder is None:
            folder = _next_version_folder(version)
            self._files.make(folder)
            table_schema = self.layout.with_partition(
                create_local_dataframe(self.spark, [], schema)
            ).schema
            self._publish(
                _VersionMetadata(
                    folder, table_schema.toNullable().jsonValue(), self.layout.partition
                ),
                version,
            )

    def drop(self) -> None:
        """Mark the table as dropped. This is a no-op if it does not exist."""
        if self.exists():
            self._publish(_VersionMetadata(), self.version())

    def append(self, df: DataFrame) -> None:
        """Add rows using Spark's append mode, creating the table if needed.

        Table columns missing from ``df`` are read as null.
        """
        metadata, version = self._state_for(df)
        if metadata.rewritten:
            raise ValueError(
                f"{self.path} is kept by replacing partitions and takes no appends"
            )
        if metadata.compacted:
            self._append_where_partitions_lie(df, metadata)
        else:
            self._write(df, metadata.folder)
        if self.version() != version:
            raise ConcurrentWriteError(
                f"{self.path} was rewritten during an append, which may be lost"
            )
        self._update_names()

    def overwrite(
        self, df: DataFrame, progress: dict | None = None, *, arranged: bool = False
    ) -> None:
        """Atomically replace all rows. Set ``arranged`` if each task already holds one file's rows, sorted."""
        version = self.version()
        folder = _next_version_folder(version)
        schema = self._write(df, folder, arranged)
        self._publish(
            _VersionMetadata(
                folder,
                schema.jsonValue(),
                self.layout.partition,
                progress=progress or {},
            ),
            version,
        )

    def save(self, df: DataFrame, *, arranged: bool = False) -> DataFrame:
        """Overwrite the table and read the same columns back from it."""
        self.overwrite(df, arranged=arranged)
        return self.read().select(*unpacked_schema(df).names)

    def replace(
        self,
        partitions: Collection[date],
        df: DataFrame,
        progress: dict | None = None,
        *,
        arranged: bool = False,
        based_on: int | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with ``df``, emptying any that receive no rows.

        If ``df`` was derived from this table, pass the version that was read as ``based_on``.
        """
        metadata, version = self._state_for(df, based_on)
        rewritten = dict(metadata.rewritten)
        if partitions:
            new_folders = self._write_partitions([df], version, arranged)
            if not new_folders.keys() <= set(partitions):
                raise ValueError(
                    f"Rows for {self.path} lie outside the partitions to replace"
                )
            rewritten.update(
                {day.isoformat(): new_folders.get(day) for day in partitions}
            )
        new_metadata = dataclasses.replace(
            metadata, rewritten=rewritten, progress=metadata.progress | (progress or {})
        )
        if new_metadata != metadata:
            self._publish(new_metadata, version)

    def rearrange(
        self,
        files: Mapping[date, Mapping[str, int]],
        dfs: Iterable[DataFrame],
        based_on: int,
    ) -> None:
        """Atomically compact partitions, replacing their ``data_files`` with the same rows from ``dfs``, one file per task."""
        metadata = self._existing_note(based_on)
        new_folders = self._write_partitions(dfs, based_on, arranged=True)
        compacted = {
            day.isoformat(): (folder, len(self._files_in(folder)))
            for day, folder in new_folders.items()
        }
        if self.data_files(files) != files:
            raise ConcurrentWriteError(
                f"{self.path} took an append while it was being compacted"
            )
        self._publish(
            dataclasses.replace(metadata, compacted=metadata.compacted | compacted),
            based_on,
        )

    def register(self, name: str) -> None:
        """Register the table in the SQL catalog as an external table called ``name``.

        The name is stored with the table, and every later write syncs its entry in the writing session's
        catalog. Dropping the table unregisters it until it is created again.
        """
        self._existing_note()
        if not self._is_shown_as(name):
            catalog.unregister_table(self.spark, name)
        if not self._files.has(f"{_SQL_NAMES_DIR}/{name}"):
            self._files.write_text(f"{_SQL_NAMES_DIR}/{name}", "")
        self._show_as(name)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data folders and superseded partition folders not referenced by the last ``keep_versions`` versions."""
        if keep_versions < 1:
            raise ValueError("The current version has to be kept")
        current = self.version()
        retained_metadata = [
            self._note(version)
            for version in range(max(1, current - keep_versions + 1), current + 1)
        ]
        used_partitions = {
            folder
            for metadata in retained_metadata
            for folder in self._partition_folders(metadata).values()
        }
        used_folders = {metadata.folder for metadata in retained_metadata} | {
            folder.split("/")[0] for folder in used_partitions
        }
        # A folder numbered above the current version may belong to a write that is still in progress.
        candidates = {
            name
            for name in self._files.names()
            if "version=" < name < f"version={current + 1:08d}"
        }
        moved = {
            f"{metadata.partition}={day}"
            for metadata in retained_metadata
            for day in metadata.moved
        }
        subfolders = {
            f"{name}/{entry}"
            for name in candidates & used_folders
            for entry in self._files.names(name)
            if entry in moved
        }
        return [
            f"{self.path}/{name}"
            for name in sorted(
                (candidates - used_folders) | (subfolders - used_partitions)
            )
        ]

    def _append_where_partitions_lie(
        self, df: DataFrame, metadata: _VersionMetadata
    ) -> None:
        df = materialize(self.layout.with_partition(df))
        days_by_folder = defaultdict(list)
        for day in self.layout.partitions_of(df):
            days_by_folder[
                metadata.moved.get(day.isoformat(), metadata.folder).split("/")[0]
            ].append(day)
        for folder, days in days_by_folder.items():
            self._write(df.filter(F.col(metadata.partition).isin(days)), folder)

    def _write_partitions(
        self, dfs: Iterable[DataFrame], version: int, arranged: bool
    ) -> dict[date, str]:
        folder = _next_version_folder(version)
        for df in dfs:
            self._write(df, folder, arranged)
        return self._partition_folders(
            _VersionMetadata(folder, partition=self.layout.partition)
        )

    def _write(self, df: DataFrame, folder: str, arranged: bool = False) -> StructType:
        df = self.layout.with_partition(df)
        arranged_df = df if arranged else self.layout.arrange(df)
        path = f"{self.path}/{folder}"
        if BLOCK not in df.columns:
            create_append_writer(arranged_df).partitionBy(
                self.layout.partition_by
            ).parquet(path)
        elif self.takes_blocks():
            write_unpacked(arranged_df, Folder(self.spark, path), self.layout.partition)
        else:
            raise ValueError(f"{self.path} takes no rows in blocks")
        return unpacked_schema(df).toNullable()

    def _files_in(self, folder: str) -> dict[str, int]:
        return {
            name: size
            for name, size in self._files.sizes(folder).items()
            if not name.startswith((".", "_"))
        }

    def _partition_folders(self, metadata: _VersionMetadata) -> dict[date, str]:
        if metadata.folder is None or metadata.partition is None:
            return {}
        prefix = f"{metadata.partition}="
        names = [
            name
            for name in self._files.names(metadata.folder)
            if name.startswith(prefix)
        ]
        folders = {
            name.removeprefix(prefix): f"{metadata.folder}/{name}" for name in names
        } | metadata.moved
        return {
            date.fromisoformat(day): folder for day, folder in folders.items() if folder
        }

    def _note(self, version: int | None = None) -> _VersionMetadata:
        resolved_version = self.version() if version is None else version
        return (
            _VersionMetadata(
                **json.loads(
                    self._files.read_text(_version_metadata_path(resolved_version))
                )
            )
            if resolved_version
            else _VersionMetadata()
        )

    def _existing_note(self, version: int | None = None) -> _VersionMetadata:
        metadata = self._note(version)
        if metadata.folder is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return metadata

    def _state_for(
        self, df: DataFrame, version: int | None = None
    ) -> tuple[_VersionMetadata, int]:
        """Create the table if needed, validate the schema and partitioning, and return the metadata and version."""
        schema = unpacked_schema(df)
        self.create(schema)
        version = version or self.version()
        metadata = self._note(version)
        if unknown_columns := sorted(
            _column_names_and_types(schema)
            - _column_names_and_types(StructType.fromJson(metadata.schema))
        ):
            raise ValueError(
                f"{self.path} has no column {', '.join(map(' '.join, unknown_columns))}"
            )
        if metadata.partition != self.layout.partition:
            raise ValueError(
                f"{self.path} is partitioned by {metadata.partition}, not by {self.layout.partition}"
            )
        return metadata, version

    def _publish(self, metadata: _VersionMetadata, based_on: int) -> None:
        temp_path = f"{_VERSIONS_DIR}/{unique_name('draft')}"
        self._files.write_text(temp_path, json.dumps(dataclasses.asdict(metadata)))
        try:
            with _PUBLISH_LOCK:
                self._files.rename(temp_path, _version_metadata_path(based_on + 1))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {based_on} was read"
            ) from None
        self._update_names()

    def _update_names(self) -> None:
        """Sync the table's registered names, skipping any that refer to another object in this session's catalog."""
        for name in self._files.names(_SQL_NAMES_DIR):
            if self._is_shown_as(name) or catalog.is_name_available(self.spark, name):
                self._show_as(name)

    def _is_shown_as(self, name: str) -> bool:
        return (
            catalog.get_source_table_version(self.spark, name).path == self._files.uri()
        )

    def _show_as(self, name: str) -> None:
        """Incrementally sync the catalog entry, even if an interrupted job left it several versions behind."""
        version, root = self.version(), self._files.uri()
        registered_metadata = self._note(
            catalog.get_source_table_version(self.spark, name).version
        )
        metadata = self._note(version)
        if metadata.folder is None:
            catalog.unregister_table(self.spark, name)
            return
        if registered_metadata.folder == metadata.folder:
            moved_days = [
                day
                for day, folder in metadata.moved.items()
                if registered_metadata.moved.get(day, "") != folder
            ]
            catalog.drop_partitions(self.spark, name, metadata.partition, moved_days)
        else:
            schema_ddl = StructType.fromJson(metadata.schema).toDDL()
            source_version = catalog.SourceTableVersion(root, version)
            catalog.register_folder(
                self.spark,
                name,
                f"{root}/{metadata.folder}",
                schema_ddl,
                metadata.partition,
                source_version,
            )
        locations = {
            day: f"{root}/{folder}"
            for day, folder in self._partition_folders(metadata).items()
        }
        catalog.add_partitions(self.spark, name, metadata.partition, locations)
        catalog.set_current_version(
            self.spark, name, catalog.SourceTableVersion(root, version)
        )


def _column_names_and_types(schema: StructType) -> set[tuple[str, str]]:
    return {(column.name, column.dataType.simpleString()) for column in schema}


def _next_version_folder(version: int) -> str:
    return unique_name(f"version={version + 1:08d}")


def _version_metadata_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:08d}.json"
