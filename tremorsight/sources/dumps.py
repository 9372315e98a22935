"""Naming, discovery and parsing of hourly dump files.

A dump is a gzipped text file named ``pageviews-YYYYMMDD-HH0000.gz``. Each line has the format
``project article views``, optionally followed by more fields.
"""

import codecs
import gzip
import io
import itertools
import zlib
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.files import Folder, escape_glob
from tremorsight.frames import broadcast_if_small, create_local_dataframe, union_all
from tremorsight.functions.columns import column, evaluate_once
from tremorsight.functions.hours import hour_to_date, hour_of_day, parse_hour
from tremorsight.functions.text import percent_decode, strip_white_space
from tremorsight.sources.tables import SCHEMAS
from tremorsight.sources.web import DEFAULT_CLIENT, WebClient, fetch

LINE_OUTCOMES = ("short", "other_project", "bad_views", "kept")

_LINES_PER_BATCH = 50_000
# A single task processes a gzip file of this size in about a second.
_SMALL_FILE_BYTES = 4 * 1024 * 1024
# Enough bytes to read the gzip header and decompress the first few characters.
_PEEK_BYTES = 2048
# Hadoop adds this suffix while a file is being copied, and Spark's readers skip such files.
_COPYING_SUFFIX = "._COPYING_"


def parse_file_hour(file_name: Column | str) -> Column:
    """Parse the hour from a file name; null unless it starts with a dump name that has a valid date and hour."""
    name = column(file_name)
    hour_string = F.concat(name.substr(11, 8), name.substr(20, 2))
    return F.when(
        name.rlike(r"^pageviews-[0-9]{8}-[0-9]{2}0000\.gz"), parse_hour(hour_string)
    )


def parse_file_date(file_name: Column | str) -> Column:
    """Parse the date from a dump file name, even if its hour is invalid."""
    return hour_to_date(
        parse_hour(F.concat(column(file_name).substr(11, 8), F.lit("00")))
    )


def format_file_name(day: Column | str, hour_of_the_day: Column | str) -> Column:
    """Build a dump file name from a date and an hour of up to two digits. The hour is not validated."""
    padded_hour = F.lpad(column(hour_of_the_day).cast("string"), 2, "0")
    return F.concat(
        F.lit("pageviews-"),
        F.date_format(day, "yyyyMMdd-"),
        padded_hour,
        F.lit("0000.gz"),
    )


def file_name_for_hour(hour: Column | str) -> Column:
    """Return the dump file name for an hour."""
    return format_file_name(hour_to_date(hour), hour_of_day(hour))


def source_file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it URL-encoded."""
    return percent_decode("_metadata.file_name")


@dataclass(frozen=True)
class DumpFolder:
    """Dump files in a folder on any file system that Spark can read."""

    spark: SparkSession
    path: str

    def find(self, names: Collection[str]) -> set[str]:
        """Return the subset of ``names`` that exist in the folder, excluding files still being copied."""
        existing = set(Folder(self.spark, self.path).names()).intersection(names)
        return {name for name in existing if not name.endswith(_COPYING_SUFFIX)}

    def lines(self, names: Collection[str]) -> DataFrame:
        """Read the given files into rows of ``file_name`` and binary ``line``.

        Gzip is not splittable. If a file is large enough to make its task a straggler, that task only
        decompresses it, and the lines are rebalanced across partitions for parsing and writing.
        """
        folder = Folder(self.spark, self.path)
        with ThreadPoolExecutor(16) as pool:
            is_compatible = dict(
                zip(
                    names,
                    pool.map(
                        lambda name: _is_text_reader_compatible(folder, name), names
                    ),
                    strict=True,
                )
            )
        paths = {name: escape_glob(f"{folder.path}/{name}") for name in names}
        reader = self.spark.read
        file_name = source_file_name().alias("file_name")
        dfs = [create_local_dataframe(self.spark, [], SCHEMAS["dump_lines"])]
        if text_paths := [path for name, path in paths.items() if is_compatible[name]]:
            dfs.append(
                reader.text(text_paths).select(
                    file_name, F.col("value").cast("binary").alias("line")
                )
            )
        if binary_paths := [
            path for name, path in paths.items() if not is_compatible[name]
        ]:
            dfs.append(
                _read_gzip_lines(
                    reader.format("binaryFile")
                    .load(binary_paths)
                    .select(file_name, "content"),
                    io.BytesIO,
                )
            )
        sizes = [size for name, size in folder.sizes().items() if name in paths]
        skew_threshold = max(
            2 * sum(sizes) / self.spark.sparkContext.defaultParallelism,
            _SMALL_FILE_BYTES,
        )
        return (
            union_all(dfs).hint("rebalance")
            if any(size > skew_threshold for size in sizes)
            else union_all(dfs)
        )


def _is_text_reader_compatible(folder: Folder, name: str) -> bool:
    """Check whether Spark's text reader can read a file's lines unaltered.

    It picks codecs by extension, so it cannot open a name like x.gz.1, and it drops a leading byte-order mark.
    """
    if not name.endswith(".gz"):
        return False
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    return (
        decompressor.decompress(
            folder.first_bytes(name, _PEEK_BYTES), len(codecs.BOM_UTF8)
        )
        != codecs.BOM_UTF8
    )


@dataclass(frozen=True)
class DumpSite:
    """Dump files served over HTTP. They are decompressed while streaming and never stored."""

    spark: SparkSession
    base_url: str
    client: WebClient = DEFAULT_CLIENT

    def find(self, names: Collection[str]) -> set[str]:
        """Return the subset of ``names`` that are available on the site."""
        responses = fetch(self._addresses(names), self.client, method="HEAD")
        return {
            row.file_name
            for row in responses.filter(
                F.col("http_status") == HTTPStatus.OK.value
            ).collect()
        }

    def lines(self, names: Collection[str]) -> DataFrame:
        """Download and decompress the given files in a few tasks, then rebalance their lines across partitions."""
        return _read_gzip_lines(
            self._addresses(names).repartition(self.client.connections),
            self.client.open,
        ).hint("rebalance")

    def _addresses(self, names: Collection[str]) -> DataFrame:
        file_urls = [(name, self.base_url + quote(name, safe="")) for name in names]
        return create_local_dataframe(
            self.spark, file_urls, "file_name STRING, url STRING"
        )


def _read_gzip_lines(
    files: DataFrame, open_file: Callable[[Any], BinaryIO]
) -> DataFrame:
    """Decompress gzip files into lines. Each input row holds a file name and the argument for ``open_file``."""

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, source in zip(*batch.columns, strict=True):
                with open_file(source.as_py()) as compressed, gzip.open(
                    compressed
                ) as decompressed:
                    while chunk := b"".join(
                        itertools.islice(decompressed, _LINES_PER_BATCH)
                    ).splitlines():
                        yield pa.record_batch(
                            {"file_name": [name.as_py()] * len(chunk), "line": chunk}
                        )

    return files.mapInArrow(read_lines, SCHEMAS["dump_lines"])


def filter_landed_lines(dump_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Filter a table of landed dump lines to the given files, matching on ``file_name``.

    File names sort chronologically, so a min/max predicate lets the scan skip data outside that range.
    """
    names = broadcast_if_small(files.select("file_name").distinct())
    min_name, max_name = files.agg(F.min("file_name"), F.max("file_name")).first()
    return dump_lines.filter(F.col("file_name").between(min_name, max_name)).join(
        names, "file_name", "left_semi"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the binary ``line`` column, adding ``is_short``, ``project``, ``article`` and ``views``.

    Invalid UTF-8 becomes U+FFFD. Fields are delimited by single spaces, so consecutive spaces produce an
    empty field. ``views`` is null unless the third field is a plain integer that fits in 64 bits.
    """
    text = strip_white_space(F.make_valid_utf8(F.col("line").cast("string")))
    split_lines = lines.withColumn("fields", evaluate_once(F.split(text, " ", 4)))
    raw_views = F.get("fields", 2)
    return split_lines.withColumns(
        {
            "is_short": raw_views.isNull(),
            "project": F.get("fields", 0),
            "article": F.get("fields", 1),
            "views": F.when(
                raw_views.rlike(r"^[+-]?[0-9]+\z"), raw_views.try_cast("long")
            ),
        }
    ).drop("fields")


def line_outcome(projects: Collection[str] | None = None) -> Column:
    """Return the load ``outcome`` of a parsed line: the first of :data:`LINE_OUTCOMES` that applies.

    ``projects`` lists the site codes to keep. It defaults to all codes that do not start with ``en``.
    """
    project = F.col("project")
    is_included = (
        ~project.startswith("en") if projects is None else project.isin(list(projects))
    )
    return (
        F.when(F.col("is_short"), "short")
        .when(~is_included, "other_project")
        .when(F.col("views").isNull(), "bad_views")
        .otherwise("kept")
        .alias("outcome")
    )
