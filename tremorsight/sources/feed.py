"""Earthquake feed parsing. Each poll returns a GeoJSON document with one feature per earthquake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.functions.documents import parse_document
from tremorsight.warehouse.loading import LOADED

# Features are first read as raw JSON strings to preserve fields that have no column.
FEED_SCHEMA = "features ARRAY<STRING>"
FEATURE_SCHEMA = (
    "id STRING, geometry STRUCT<coordinates: ARRAY<DOUBLE>>, properties STRUCT<"
    "mag: DOUBLE, magType: STRING, place: STRING, status: STRING, time: BIGINT, updated: BIGINT>"
)
EXTRAS_SCHEMA = "properties STRUCT<felt: BIGINT, tsunami: DOUBLE, net: STRING, type: STRING, ids: STRING>"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each snapshot into a row with its ``features`` as JSON strings and its parse ``outcome``."""
    document = F.col("document")
    return snapshots.withColumn("document", parse_document("body", FEED_SCHEMA)).select(
        "snapshot_id",
        "fetched_at",
        F.when(document.isNull(), "unreadable").otherwise(LOADED).alias("outcome"),
        document.features.alias("features"),
        F.zeroifnull(F.array_size(document.features)).alias("n_rows"),
        F.lit(0).alias("n_bad_items"),
    )


def feature_rows(parsed: DataFrame) -> DataFrame:
    """Explode parsed snapshots into one raw event row per feature. Missing fields become null."""
    features = parsed.select(
        "snapshot_id", "fetched_at", F.explode("features").alias("raw_payload")
    )
    feature = F.col("feature")
    properties = feature.properties
    coordinates = feature.geometry.coordinates
    return features.withColumn(
        "feature", F.from_json("raw_payload", FEATURE_SCHEMA)
    ).select(
        feature.id.alias("event_id"),
        _from_epoch_millis(properties.time).alias("event_time"),
        _from_epoch_millis(properties.updated).alias("updated_time"),
        F.col("fetched_at").alias("ingest_time"),
        F.get(coordinates, 1).alias("latitude"),
        F.get(coordinates, 0).alias("longitude"),
        F.get(coordinates, 2).alias("depth_km"),
        properties.mag.alias("magnitude"),
        properties.magType.alias("magnitude_type"),
        properties.place.alias("place_description"),
        properties.status.alias("status"),
        "raw_payload",
        "snapshot_id",
    )


def parse_payload_extras(raw_payload: Column | str) -> Column:
    """Parse the feature properties that are stored only in the raw payload, not as table columns."""
    return parse_document(raw_payload, EXTRAS_SCHEMA).properties


def split_ids(ids: Column) -> Column:
    """Split a string like ``,id1,id2,`` into a sorted array of distinct ids. Null yields an empty array."""
    return F.sort_array(
        F.array_distinct(F.array_remove(F.split(F.coalesce(ids, F.lit("")), ","), ""))
    )


def _from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. The feed uses 0 for unknown times, so 0 becomes null."""
    return F.when(millis != 0, F.timestamp_micros(F.try_multiply(millis, F.lit(1000))))
