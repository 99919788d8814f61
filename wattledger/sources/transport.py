"""Pluggable transports for calling the data source from the executors."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.sources.shipping import register_pickle_by_value
from wattledger.sources.tables import RESPONSES

# Retryable HTTP status codes.
_TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
# Maximum number of response bodies a task buffers before yielding them to Spark.
_MAX_BUFFERED_RESPONSES = 256


class Request(NamedTuple):
    """A request to the data source. ``context`` holds any data attached by :meth:`Transport.prepare`."""

    request_id: int
    url: str
    http_headers: str | None = None
    context: Any = None

    @property
    def headers(self) -> dict[str, str]:
        """The request headers, parsed from the JSON object in ``http_headers``."""
        return {
            name: str(value)
            for name, value in json.loads(self.http_headers or "{}").items()
        }


class Response(NamedTuple):
    """A response from the data source, which may have an HTTP error status."""

    status_code: int | None
    content: str | None
    error_msg: str | None = None


class Transport:
    """Base class for sending requests. Instances are pickled to the executors and called from multiple threads."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Add a ``context`` column to the requests if :meth:`send` needs data that is best supplied by a join."""
        return requests

    def send(self, request: Request) -> Response:
        """Send one request and return its response, or raise if none is received."""
        raise NotImplementedError


@dataclass(frozen=True)
class HttpTransport(Transport):
    """HTTP GET transport that retries network errors and transient statuses with exponential backoff."""

    timeout_seconds: float = 30.0
    retries: int = 2
    pause_seconds: float = 1.0

    def send(self, request: Request) -> Response:
        # Restrict the scheme: URLs come from a table, and urllib can also open local files.
        if not request.url.lower().startswith(("http://", "https://")):
            raise ValueError("only http and https URLs are fetched")
        for attempt in range(self.retries):
            try:
                response = self._get(request)
                if response.status_code not in _TRANSIENT_STATUSES:
                    return response
            except OSError:
                pass
            time.sleep(self.pause_seconds * 2**attempt)
        return self._get(request)

    def _get(self, request: Request) -> Response:
        http_request = urllib.request.Request(request.url, headers=request.headers)
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(
                response.status,
                response.read().decode(response.headers.get_content_charset("utf-8")),
            )


class ReplayTransport(Transport):
    """Transport that replays recorded responses by request ID, without network access."""

    def __init__(self, recorded_responses: DataFrame):
        self._answers = recorded_responses.dropDuplicates(["id"]).select(
            col("id").alias("request_id"), struct(*Response._fields).alias("context")
        )

    def __getstate__(self) -> dict:
        """Pickle no state, since each request reaches the executors already joined to its recorded response."""
        return {}

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(self._answers.hint("merge"), "request_id", "left")

    def send(self, request: Request) -> Response:
        if request.context is None:
            raise LookupError(f"no recorded answer to request {request.request_id}")
        return Response(**request.context)


class UrlReplayTransport(ReplayTransport):
    """Transport that replays responses by URL, using the latest request in ``request_log`` that received one."""

    def __init__(self, recorded_responses: DataFrame, request_log: DataFrame):
        super().__init__(recorded_responses)
        answered_requests = request_log.join(
            recorded_responses.select(col("id").alias("request_id")).distinct(),
            "request_id",
        )
        self._last_requests = answered_requests.groupBy("url").agg(
            F.max("request_id").alias("request_id")
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            super().prepare(self._last_requests).drop("request_id").hint("merge"),
            "url",
            "left",
        )


def send_requests(
    requests: DataFrame, transport: Transport, max_in_flight: int
) -> DataFrame:
    """Send requests (``request_id``, ``url``, ``http_headers``), at most ``max_in_flight`` at once across all tasks.

    The result has the response columns plus ``answered``; for failed requests, ``error_msg`` holds the error.
    Every Spark action on the result resends the requests, so write it once and read from the written output.
    """
    if max_in_flight < 1:
        raise ValueError("max_in_flight must be at least 1")
    num_tasks = min(
        max_in_flight, requests.sparkSession.sparkContext.defaultParallelism
    )
    threads_per_task = max_in_flight // num_tasks
    schema = StructType.fromDDL(f"{RESPONSES.ddl}, answered boolean")
    arrow_schema = to_arrow_schema(schema)

    def send_request(row: dict) -> dict:
        try:
            outcome = {"answered": True, **transport.send(Request(**row))._asdict()}
        except Exception as error:
            outcome = {
                "answered": False,
                "error_msg": f"{type(error).__name__}: {error}",
            }
        return {"id": row["request_id"], "created": datetime.now(UTC), **outcome}

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    rows = batch.slice(offset, _MAX_BUFFERED_RESPONSES).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(send_request, rows)), arrow_schema
                    )

    register_pickle_by_value()
    prepared_requests = transport.prepare(
        requests.select("request_id", "url", "http_headers")
    )
    # The coalesce enforces the concurrency limit even if Spark optimizes away the repartition or splits a partition.
    return (
        prepared_requests.repartition(num_tasks, "request_id")
        .coalesce(num_tasks)
        .mapInArrow(send_batches, schema)
    )
