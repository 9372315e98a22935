"""Load hourly dump files into the raw page view table."""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tremorsight.files import Folder
from tremorsight.frames import broadcast_if_small, create_local_dataframe
from tremorsight.functions.hours import hour_to_date, hour_of_day
from tremorsight.sources.dumps import (
    LINE_OUTCOMES,
    DumpFolder,
    DumpSite,
    parse_file_hour,
    line_outcome,
    parse_lines,
)
from tremorsight.sources.manifests import explode_manifest_files, parse_manifests
from tremorsight.sources.tables import get_or_create_raw_table
from tremorsight.sources.web import DEFAULT_CLIENT, WebClient, is_url
from tremorsight.warehouse import Table, Warehouse
from tremorsight.warehouse.loading import (
    LOADED,
    append_missing_rows,
    get_ledger,
    find_partial_load_rows,
)

log = logging.getLogger(__name__)

DUMP_TABLE = "dump_pageviews"

# Large backfills are committed in batches of this many files to limit the work lost to an interruption.
FILES_PER_COMMIT = 5_000

_LEDGER_SCHEMA = (
    "file_name STRING, outcome STRING, projects ARRAY<STRING>, recorded_at TIMESTAMP"
)


@dataclass
class DumpReport:
    """Results of a dump load, or the expected results in a dry run."""

    loaded_files: list[str] = field(default_factory=list)
    already_loaded: list[str] = field(default_factory=list)
    missing_files: list[str] = field(default_factory=list)
    invalid_names: list[str] = field(default_factory=list)
    rejected_manifests: dict[str, str] = field(default_factory=dict)
    lines: Counter = field(default_factory=Counter)

    @property
    def n_rows(self) -> int:
        """The number of rows produced by the loaded files."""
        return self.lines["kept"]

    def log(self) -> None:
        """Log the load metrics, with warnings for rejected manifests, missing files and invalid file names."""
        log.info(
            "%d rows from %d dump files, %d files loaded before; lines by outcome: %s",
            self.n_rows,
            len(self.loaded_files),
            len(self.already_loaded),
            dict(self.lines),
        )
        problems = {
            "Rejected manifests": self.rejected_manifests,
            "Missing dump files": self.missing_files,
            "Files with invalid names": self.invalid_names,
        }
        for title, entries in problems.items():
            if entries:
                log.warning("%s (%d): %s", title, len(entries), entries)


class DumpLoader:
    """Idempotently appends dump files to a table and records the results in ``report``.

    ``projects`` lists the site codes to load, defaulting to all that do not start with ``en``. If
    ``target`` is None, the load is a dry run: files are parsed and counted, but nothing is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Table | None,
        projects: Collection[str] | None = None,
    ):
        self.spark = spark
        self.target = target
        self.projects = None if projects is None else sorted(set(projects))
        self.report = DumpReport()

    def load(self, source: DumpFolder | DumpSite, file_names: Collection[str]) -> None:
        """Load the given files, skipping any that are missing, have an invalid name or are already in the ledger."""
        available_names = source.find(file_names)
        hour = parse_file_hour("file_name")
        self.report.missing_files += sorted(set(file_names) - available_names)
        files = create_local_dataframe(
            self.spark,
            [(name,) for name in sorted(available_names)],
            "file_name STRING",
        )
        files = files.withColumns(
            {"view_date": hour_to_date(hour), "view_hour": hour_of_day(hour)}
        )
        processed_names = self._in_ledger(files)

        invalid_names, pending_files = [], []
        for file in files.collect():
            if file.view_date is None:
                invalid_names.append(file.file_name)
            elif file.file_name in processed_names:
                self.report.already_loaded.append(file.file_name)
            else:
                pending_files.append(file)
        self.report.invalid_names += invalid_names
        self._record(set(invalid_names) - processed_names, "invalid_name")

        for start in range(0, len(pending_files), FILES_PER_COMMIT):
            batch = pending_files[start : start + FILES_PER_COMMIT]
            batch_names = [file.file_name for file in batch]
            lines = source.lines(batch_names)
            self.report.lines.update(
                self._append(lines, batch) if self.target else self._count(lines)
            )
            self._record(batch_names, LOADED)
            self.report.loaded_files += batch_names

    def _append(self, lines: DataFrame, files: Sequence[Row]) -> dict[str, int]:
        """Append the accepted lines from ``files`` and return line counts by outcome, computed in the same pass."""
        metadata = create_local_dataframe(
            self.spark, files, "file_name STRING, view_date DATE, view_hour BIGINT"
        )
        metadata = metadata.withColumn("ingested_at", F.lit(datetime.now(UTC)))
        partial_rows = find_partial_load_rows(
            self.target,
            metadata.select("file_name"),
            {file.view_date for file in files},
        )
        if partial_rows is not None:
            # All rows of a file share one ingestion timestamp, so a partially loaded file keeps its original one.
            combined = metadata.union(partial_rows.select(*metadata.columns))
            metadata = combined.groupBy("file_name", "view_date", "view_hour").agg(
                F.min("ingested_at").alias("ingested_at")
            )
        accepted_rows, observation = self._keep(lines)
        append_missing_rows(
            self.target,
            accepted_rows.join(broadcast_if_small(metadata), "file_name", "left"),
            partial_rows,
        )
        try:
            return observation.get
        except Py4JJavaError:
            # When there is nothing to append, Spark prunes the observation along with the empty shuffle.
            return self._count(lines)

    def _keep(self, lines: DataFrame) -> tuple[DataFrame, Observation]:
        """Return the accepted parsed lines and an observation that counts all outcomes during the write."""
        observation = Observation()
        classified = parse_lines(lines).select(
            "file_name", "project", "article", "views", line_outcome(self.projects)
        )
        count_exprs = [
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in LINE_OUTCOMES
        ]
        return (
            classified.observe(observation, *count_exprs)
            .filter(F.col("outcome") == "kept")
            .drop("outcome"),
            observation,
        )

    def _count(self, lines: DataFrame) -> dict[str, int]:
        return dict(
            parse_lines(lines).groupBy(line_outcome(self.projects)).count().collect()
        )

    def _in_ledger(self, files: DataFrame) -> set[str]:
        if not (self.target and get_ledger(self.target).exists()):
            return set()
        entries = (
            get_ledger(self.target)
            .read()
            .join(files, "file_name", "left_semi")
            .collect()
        )
        if any(entry.projects != self.projects for entry in entries):
            raise ValueError(
                f"{self.target.path} has these files for other projects; reset it or use another table"
            )
        return {entry.file_name for entry in entries}

    def _record(self, file_names: Collection[str], outcome: str) -> None:
        if self.target and file_names:
            entries = [
                (name, outcome, self.projects, datetime.now(UTC)) for name in file_names
            ]
            get_ledger(self.target).append(
                create_local_dataframe(self.spark, entries, _LEDGER_SCHEMA).coalesce(1)
            )


def load_manifests(
    manifests: DataFrame,
    warehouse: Warehouse,
    table: str = DUMP_TABLE,
    *,
    folder: str | None = None,
    projects: Collection[str] | None = None,
    dry_run: bool = False,
    client: WebClient = DEFAULT_CLIENT,
) -> DumpReport:
    """Load the files listed in valid manifests, deduplicated by file name.

    Files are read from ``folder`` if given, otherwise from the manifest's ``base_url``, which can be a URL
    or a folder. One invalid file name rejects the whole manifest, as it is probably not the only typo.
    A dry run parses and counts all listed files without creating or modifying anything.
    """
    spark = warehouse.spark
    loader = DumpLoader(
        spark,
        None if dry_run else get_or_create_raw_table(warehouse, DUMP_TABLE, table),
        projects,
    )
    parsed = parse_manifests(manifests)
    loader.report.rejected_manifests = dict(
        parsed.select("manifest_name", "rejection").dropna().collect()
    )

    # Spark needs the input paths on the driver. Collecting them is cheap, at about one file per hour.
    listed_files = (
        explode_manifest_files(parsed.filter(F.col("rejection").isNull()))
        .groupBy("file_name")
        .agg(F.min("base_url"))
    )
    files_by_location = defaultdict(set)
    for name, base_url in listed_files.collect():
        files_by_location[folder or base_url].add(name)

    for location, file_names in sorted(files_by_location.items()):
        source = (
            DumpSite(spark, location, client)
            if is_url(location)
            else DumpFolder(spark, location)
        )
        loader.load(source, file_names)
    loader.report.log()
    return loader.report


def load_folder(
    folder: str,
    warehouse: Warehouse,
    table: str = DUMP_TABLE,
    *,
    projects: Collection[str] | None = None,
    dry_run: bool = False,
) -> DumpReport:
    """Incrementally load new dump files from a folder, filtered to the given ``projects``."""
    spark = warehouse.spark
    source_folder = Folder(warehouse.spark, folder)
    if not source_folder.has():
        raise FileNotFoundError(f"There is no folder {folder}")
    loader = DumpLoader(
        spark,
        None if dry_run else get_or_create_raw_table(warehouse, DUMP_TABLE, table),
        projects,
    )
    loader.load(
        DumpFolder(spark, folder),
        [name for name in source_folder.names() if not name.startswith((".", "_"))],
    )
    loader.report.log()
    return loader.report
