"""Manifests: manually maintained JSON documents that list the dump files for one earthquake."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.functions.documents import (
    parse_leniently,
    variant_as_string,
    variant_as_long,
)
from tremorsight.functions.hours import parse_instant
from tremorsight.sources.dumps import parse_file_hour, source_file_name

log = logging.getLogger(__name__)

# Manifests are edited by hand, so values whose JSON type matters are read as VARIANT and validated later.
MANIFEST_SCHEMA = (
    "event STRUCT<event_time_utc: VARIANT>, window STRUCT<pre_hours: VARIANT, post_hours: VARIANT>, "
    "base_url VARIANT, files ARRAY<STRING>"
)


def read_manifest_files(
    spark: SparkSession, path: str, *, per_line: bool = False
) -> DataFrame:
    """Read a manifest file, or a folder of them, as ``manifest_name`` and ``body``.

    With ``per_line``, each line is a separate manifest (JSON Lines), named after its event.
    """
    name = source_file_name()
    if per_line:
        name = F.coalesce(F.get_json_object("value", "$.event.name"), name)
    documents = spark.read.text(path, wholetext=not per_line)
    return documents.select(name.alias("manifest_name"), F.col("value").alias("body"))


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each manifest into a row, with null for missing or invalid fields.

    ``rejection`` holds the reason a manifest must not be loaded, or null if it passes validation.
    """
    document = F.col("document")
    base_url = variant_as_string(document.base_url)
    rejection_reason = (
        F.when(document.isNull(), "invalid_json")
        .when(base_url.isNull(), "no_base_url")
        .when(document.files.isNull(), "no_files")
        .when(
            F.exists(document.files, lambda name: parse_file_hour(name).isNull()),
            "invalid_file_name",
        )
    )
    return manifests.withColumn(
        "document", parse_leniently("body", MANIFEST_SCHEMA)
    ).select(
        "manifest_name",
        parse_instant(variant_as_string(document.event.event_time_utc)).alias(
            "event_time"
        ),
        variant_as_long(document.window.pre_hours).alias("pre_hours"),
        variant_as_long(document.window.post_hours).alias("post_hours"),
        base_url.alias("base_url"),
        document.files.alias("files"),
        rejection_reason.alias("rejection"),
    )


def filter_usable_manifests(manifests: DataFrame, condition: Column) -> DataFrame:
    """Parse manifests and return those that satisfy ``condition``, logging a warning for each one skipped."""
    parsed = parse_manifests(manifests)
    rejected = parsed.filter(~F.coalesce(condition, F.lit(False))).select(
        "manifest_name"
    )
    for (name,) in rejected.toLocalIterator():
        log.warning("Manifest %s is unreadable or incomplete, and is left out", name)
    return parsed.filter(condition)


def explode_manifest_files(manifests: DataFrame) -> DataFrame:
    """Explode parsed manifests into one row per manifest and distinct ``file_name``."""
    names = F.explode(F.array_distinct(F.array_compact("files")))
    return manifests.withColumn("file_name", names).drop("files")
