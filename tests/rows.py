"""Builders for test input rows and data directories, with defaults for values a test does not specify."""

import gzip
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tremorsight.frames import create_local_dataframe
from tremorsight.functions.hours import parse_utc
from tremorsight.sources.tables import SCHEMAS, get_table_columns

NOON = parse_utc("2025-03-15 12:00")

_EPOCH = parse_utc("1970-01-01")


def at(hours: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from noon UTC on 15 March 2025."""
    return NOON + timedelta(hours=hours, **more)


def format_api_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the API's hourly format, YYYYMMDDHH."""
    return timestamp.strftime("%Y%m%d%H")


def dump_file_name(timestamp: datetime) -> str:
    """Return the dump file name for the given hour."""
    return timestamp.strftime("pageviews-%Y%m%d-%H0000.gz")


def quake(
    event_id: str | None,
    event_time: datetime | None,
    properties: dict | None = None,
    **values: Any,
) -> dict:
    """Build a raw seismic event row with a matching GeoJSON payload."""
    default_updated_time = (event_time or NOON) + timedelta(minutes=10)
    row = {
        "event_id": event_id,
        "event_time": event_time,
        "updated_time": default_updated_time,
        "ingest_time": (values.get("updated_time") or default_updated_time)
        + timedelta(minutes=10),
        "latitude": 10.0,
        "longitude": 20.0,
        "depth_km": 8.0,
        "magnitude": 5.0,
        "magnitude_type": "ml",
        "place_description": "3 km N of Town, Valdoria",
        "status": "automatic",
        **values,
    }
    feature = {
        "type": "Feature",
        "id": event_id,
        "properties": {
            "mag": row["magnitude"],
            "place": row["place_description"],
            "time": _to_epoch_millis(event_time),
            "updated": _to_epoch_millis(row["updated_time"]),
            "status": row["status"],
            "magType": row["magnitude_type"],
            **(properties or {}),
        },
        "geometry": {
            "coordinates": [row["longitude"], row["latitude"], row["depth_km"]]
        },
    }
    return {**row, "raw_payload": json.dumps(feature, ensure_ascii=False)}


def view(article: str, hour_ts: datetime, views: int | None, **values: Any) -> dict:
    """Build a raw API pageview row, ingested the next morning as part of a full-day request."""
    midnight = hour_ts.replace(hour=0)
    request = {
        "start": format_api_timestamp(midnight),
        "end": format_api_timestamp(midnight + timedelta(days=1)),
        "article": article,
    }
    return {
        "project": "en.pedia",
        "article": article,
        "hour_ts": hour_ts,
        "views": views,
        "agent": "user",
        "access": "all-access",
        "ingest_time": midnight + timedelta(hours=27),
        "request_params": json.dumps(request),
        "response_complete": True,
        "raw_payload": json.dumps(
            {"timestamp": format_api_timestamp(hour_ts), "views": views}
        ),
        **values,
    }


def hourly(
    article: str, start_offset: int, view_counts: Iterable[int | None], **values: Any
) -> list[dict]:
    """Build API pageview rows for consecutive hours, starting ``start_offset`` hours from noon."""
    return [
        view(article, at(hour), views, **values)
        for hour, views in enumerate(view_counts, start_offset)
    ]


def make_dump_row(
    project: str, article: str, hour_ts: datetime, views: int, **values: Any
) -> dict:
    """Build a raw dump row, ingested two hours after ``hour_ts``."""
    time_fields = {
        "view_date": hour_ts.date(),
        "view_hour": hour_ts.hour,
        "ingested_at": hour_ts + timedelta(hours=2),
    }
    return {
        "project": project,
        "article": article,
        "views": views,
        **time_fields,
        **values,
    }


def make_snapshot(
    snapshot_id: int, fetched_at: datetime, events: Iterable[dict], url: str = "feed/1"
) -> dict:
    """Build a feed snapshot from the payloads of the given raw event rows."""
    body = {
        "metadata": {"url": url},
        "features": [json.loads(row["raw_payload"]) for row in events],
    }
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": fetched_at,
        "body": json.dumps(body),
    }


def response(
    response_id: int,
    article: str,
    start_offset: int,
    view_counts: Sequence[int | None],
    **values: Any,
) -> dict:
    """Build an API response for consecutive hours, starting ``start_offset`` hours from noon."""
    items = [
        {"timestamp": format_api_timestamp(at(hour)), "views": views}
        for hour, views in enumerate(view_counts, start_offset)
    ]
    return {
        "response_id": response_id,
        "article": article,
        "start_hour": format_api_timestamp(at(start_offset)),
        "end_hour": format_api_timestamp(at(start_offset + 24)),
        "fetched_at": at(start_offset + 27),
        "http_status": 200,
        "body": json.dumps({"items": items}),
        **values,
    }


def manifest(
    name: str, files: Any, event_time: datetime = NOON, **overrides: Any
) -> dict:
    """Build a manifest row covering 6 hours before an event and 24 hours after it."""
    body = {
        "event": {
            "name": name,
            "magnitude": 6.0,
            "event_time_utc": event_time.strftime("%Y-%m-%dT%H:%M:%SZ"),
        },
        "window": {"pre_hours": 6, "post_hours": 24},
        "base_url": "https://dumps.example/hourly/",
        "files": files,
        **overrides,
    }
    return {"manifest_name": name, "body": json.dumps(body, indent=1)}


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return create_local_dataframe(
        spark,
        [[row[column] for column in get_table_columns(table_name)] for row in rows],
        SCHEMAS[table_name],
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given input table, creating any other missing tables as empty."""
    for table_name in SCHEMAS:
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_files = len(list(table_dir.iterdir()))
        if table_name in tables or not n_files:
            arrow_table = pa.Table.from_pylist(
                list(tables.get(table_name, ())), _arrow_schema(table_name)
            )
            pq.write_table(arrow_table, table_dir / f"part-{n_files}.parquet")
    return str(folder)


def write_dumps(folder: Path, files: Mapping[str, Iterable[bytes]]) -> str:
    """Write gzipped dump files from a mapping of file names to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes(
            gzip.compress(b"".join(line + b"\n" for line in lines))
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _arrow_schema(table_name: str) -> pa.Schema:
    arrow_types = {
        "STRING": pa.string(),
        "BINARY": pa.binary(),
        "BOOLEAN": pa.bool_(),
        "INT": pa.int32(),
        "BIGINT": pa.int64(),
        "DOUBLE": pa.float64(),
        "DATE": pa.date32(),
        "TIMESTAMP": pa.timestamp("us", "UTC"),
    }
    return pa.schema(
        [
            (column_name, arrow_types[sql_type])
            for column_name, sql_type in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )


def _to_epoch_millis(timestamp: datetime | None) -> int | None:
    return timestamp and (timestamp - _EPOCH) // timedelta(milliseconds=1)
