"""Request building and response parsing for the per-article page view API."""

from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorsight.functions.documents import parse_document
from tremorsight.functions.hours import hour_to_timestamp, parse_hour
from tremorsight.functions.text import percent_encode
from tremorsight.warehouse.loading import LOADED

# The default series: human traffic to the English encyclopedia, across all devices.
ENGLISH_PROJECT = "en.pedia"
HUMAN_AGENT = "user"
ALL_ACCESS = "all-access"

# Views are read as strings and cast later, so one non-integer count does not invalidate the whole response.
RESPONSE_SCHEMA = "items ARRAY<STRUCT<timestamp: STRING, views: STRING>>"
# Items are read as raw JSON strings to preserve fields that have no column.
PAYLOADS_SCHEMA = "items ARRAY<STRING>"
REQUEST_SCHEMA = "start STRING, end STRING"


@dataclass(frozen=True)
class Endpoint:
    """The API base URL and the series to fetch."""

    base_url: str = "https://api.example/per-article"
    project: str = ENGLISH_PROJECT
    access: str = ALL_ACCESS
    agent: str = HUMAN_AGENT

    def url(self) -> Column:
        """Build the request URL from a row's ``article``, ``start_hour`` and ``end_hour``."""
        series_url = F.lit(f"{self.base_url}/{self.project}/{self.access}/{self.agent}")
        return F.concat_ws(
            "/",
            series_url,
            percent_encode("article"),
            F.lit("hourly"),
            "start_hour",
            "end_hour",
        )


DEFAULT_ENDPOINT = Endpoint()


def request_params() -> Column:
    """Serialize a row's ``start_hour``, ``end_hour`` and ``article`` to JSON for tracing."""
    return F.to_json(
        F.struct(
            F.col("start_hour").alias("start"),
            F.col("end_hour").alias("end"),
            "article",
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a row with its ``outcome`` and its items' ``hours``, ``counts`` and ``payloads``.

    Items without a valid timestamp get a null hour.
    """
    succeeded = F.col("http_status") == HTTPStatus.OK.value
    document = F.col("document")
    outcome = (
        F.when(~succeeded, "failed")
        .when(document.isNull(), "unreadable")
        .otherwise(LOADED)
    )
    n_valid_items = F.array_size(F.array_compact("hours"))
    return (
        responses.withColumn(
            "document", F.when(succeeded, parse_document("body", RESPONSE_SCHEMA))
        )
        .withColumn(
            "hours",
            F.transform("document.items", lambda item: parse_hour(item.timestamp)),
        )
        .select(
            "response_id",
            "article",
            "fetched_at",
            request_params().alias("request_params"),
            outcome.alias("outcome"),
            "hours",
            F.col("document.items.views").alias("counts"),
            F.when(
                document.isNotNull(), F.from_json("body", PAYLOADS_SCHEMA)["items"]
            ).alias("payloads"),
            F.zeroifnull(n_valid_items).alias("n_rows"),
            F.zeroifnull(F.array_size("hours") - n_valid_items).alias("n_bad_items"),
        )
    )


def item_rows(parsed: DataFrame, endpoint: Endpoint = DEFAULT_ENDPOINT) -> DataFrame:
    """Explode parsed responses into one raw page view row per item with a valid hour."""
    # With a non-outer explode, Spark would infer an empty-array filter that parses every body again.
    items = parsed.select(
        "*", F.posexplode_outer("hours").alias("position", "hour")
    ).dropna(subset="hour")
    return items.select(
        F.lit(endpoint.project).alias("project"),
        "article",
        hour_to_timestamp("hour").alias("hour_ts"),
        F.get("counts", "position").try_cast("long").alias("views"),
        F.lit(endpoint.agent).alias("agent"),
        F.lit(endpoint.access).alias("access"),
        F.col("fetched_at").alias("ingest_time"),
        "request_params",
        F.lit(True).alias("response_complete"),
        F.get("payloads", "position").alias("raw_payload"),
        "response_id",
    )
