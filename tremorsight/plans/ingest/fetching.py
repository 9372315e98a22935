"""Fetch responses from the public services and write them unmodified to the landing tables.

Fetching and loading are separate steps, so a parser can be fixed and rerun without refetching the data.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorsight.frames import create_append_writer, materialize, create_local_dataframe
from tremorsight.sources.api import DEFAULT_ENDPOINT, Endpoint
from tremorsight.sources.tables import get_table_columns, has_table, read_table
from tremorsight.sources.web import DEFAULT_CLIENT, WebClient, fetch

_IDS_PER_SECOND = 10**9


def poll_feeds(
    spark: SparkSession,
    data_dir: str,
    urls: Sequence[str],
    client: WebClient = DEFAULT_CLIENT,
) -> dict[str, int]:
    """Poll each earthquake feed once and append the responses to ``feed_snapshots``."""
    responses = fetch(
        create_local_dataframe(spark, [(url,) for url in urls], "url STRING"), client
    )
    return _append_responses(responses, data_dir, "feed_snapshots", "snapshot_id")


def fetch_pageviews(
    requests: DataFrame,
    data_dir: str,
    endpoint: Endpoint = DEFAULT_ENDPOINT,
    client: WebClient = DEFAULT_CLIENT,
) -> dict[str, int]:
    """Call the API for each (``article``, ``start_hour``, ``end_hour``) row and append to ``api_responses``."""
    api_calls = requests.select(
        "article", "start_hour", "end_hour", endpoint.url().alias("url")
    )
    return _append_responses(
        fetch(api_calls, client), data_dir, "api_responses", "response_id"
    )


def _append_responses(
    responses: DataFrame, data_dir: str, table: str, id_column: str
) -> dict[str, int]:
    """Append responses with new IDs and return the total and failed call counts.

    IDs are time-based, so they do not collide with load ledger entries even if old responses are archived.
    """
    spark = responses.sparkSession
    last_id = int(datetime.now(UTC).timestamp()) * _IDS_PER_SECOND
    if has_table(spark, data_dir, table):
        (last_id,) = (
            read_table(spark, data_dir, table)
            .agg(F.greatest(F.max(id_column), F.lit(last_id)))
            .first()
        )
    responses_with_id = materialize(
        responses.withColumn(id_column, F.monotonically_increasing_id() + (last_id + 1))
    )
    create_append_writer(responses_with_id.select(*get_table_columns(table))).parquet(
        f"{data_dir}/{table}.parquet"
    )
    is_failed = F.col("http_status") != HTTPStatus.OK.value
    return (
        responses_with_id.agg(
            F.count("*").alias("n_calls"), F.count_if(is_failed).alias("n_failed")
        )
        .first()
        .asDict()
    )
