"""HTTP requests executed inside Spark tasks."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Sentinel status for a request that received no response.
NO_RESPONSE_STATUS = 0

_RESPONSE_SCHEMA = "fetched_at TIMESTAMP, http_status INT, body STRING"


@dataclass(frozen=True)
class WebClient:
    """HTTP client for public services that sets a User-Agent, limits connections and throttles requests."""

    user_agent: str = "tremorsight"
    connections: int = 2
    pause_seconds: float = 0.2
    timeout_seconds: float = 60.0
    attempts: int = 3

    def open(self, url: str, method: str = "GET") -> BinaryIO:
        """Open a URL for reading. Raises ``HTTPError`` for any non-success status."""
        request = Request(url, headers={"User-Agent": self.user_agent}, method=method)
        return urlopen(request, timeout=self.timeout_seconds)

    def ask(self, url: str, method: str = "GET") -> tuple[int, str | None]:
        """Return the response status and body, retrying 429, 5xx and network errors with exponential backoff."""
        status = NO_RESPONSE_STATUS
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * 5**attempt)
            try:
                with self.open(url, method) as response:
                    return HTTPStatus.OK.value, response.read().decode(errors="replace")
            except HTTPError as error:
                status = error.code
                if (
                    status != HTTPStatus.TOO_MANY_REQUESTS
                    and status < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    break
            except (OSError, HTTPException):
                status = NO_RESPONSE_STATUS
        return status, None


DEFAULT_CLIENT = WebClient()


def is_url(location: str) -> bool:
    """Return whether a location is an HTTP(S) URL rather than a file system path."""
    return location.startswith(("http://", "https://"))


def fetch(
    requests: DataFrame, client: WebClient = DEFAULT_CLIENT, method: str = "GET"
) -> DataFrame:
    """Request each row's ``url`` and add the ``fetched_at``, ``http_status`` and ``body`` columns.

    Failed requests are returned as rows, so one bad URL does not fail the rest. Every Spark action
    reissues the requests, so write the result before inspecting it.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                (*client.ask(url, method), datetime.now(UTC)) for url in batch["url"]
            ]
            yield batch.join(
                pd.DataFrame(
                    responses, batch.index, ["http_status", "body", "fetched_at"]
                )
            )

    schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
    return requests.repartition(client.connections).mapInPandas(fetch_partition, schema)
