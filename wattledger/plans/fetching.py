"""Ingestion jobs: queue and log requests, then call the source and land its responses."""

import math
from datetime import time
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    percentile_approx,
)

from wattledger.functions.clock import Day, day_or_today, local_time_to_utc, parse_day
from wattledger.operators import planning
from wattledger.operators.frames import get_max_id
from wattledger.operators.ordered import with_sequential_id
from wattledger.operators.spreading import estimate_task_count
from wattledger.sources.scratch import create_scratch_folder, materialize_as_parquet
from wattledger.sources.tables import (
    BATCHES,
    ENDPOINTS,
    FETCH_FAILURES,
    FETCH_QUEUE,
    REQUEST_LOG,
    RESPONSES,
    URL_BUILDERS,
)
from wattledger.sources.transport import Transport, send_requests
from wattledger.sources.warehouse import Warehouse

# The UTC time of day recorded in the log for the daily run's requests.
DAILY_FETCH_TIME = time(9, 5)
# Maximum number of concurrent requests to the source across all executors.
MAX_IN_FLIGHT = 32


def queue_daily_requests(
    warehouse: Warehouse, run_date: Day | None = None
) -> DataFrame:
    """Queue and log one request per active endpoint, by default for today in London; return the new rows."""
    run_date = day_or_today(run_date)
    first_id = _next_request_id(warehouse)
    plan = planning.plan_daily_requests(
        warehouse.read(ENDPOINTS), warehouse.read(URL_BUILDERS), run_date, first_id
    )
    return _enqueue_requests(
        warehouse, plan, first_id, local_time_to_utc(lit(run_date), DAILY_FETCH_TIME)
    )


def queue_backfill(
    warehouse: Warehouse, endpoint_filter: Column, first_day: Day, last_day: Day
) -> DataFrame:
    """Queue and log one request per day in the range for each endpoint matching ``endpoint_filter``."""
    date_range = parse_day(first_day), parse_day(last_day)
    first_id = _next_request_id(warehouse)
    endpoints = warehouse.read(ENDPOINTS).where(endpoint_filter)
    plan = planning.plan_backfill_requests(
        endpoints, warehouse.read(URL_BUILDERS), *date_range, first_id
    )
    return _enqueue_requests(warehouse, plan, first_id, current_timestamp())


def queue_gap_requests(warehouse: Warehouse, last_day: Day) -> DataFrame:
    """Queue and log a request for every day up to ``last_day`` that an active endpoint has not loaded."""
    endpoints = warehouse.read(ENDPOINTS)
    planning_inputs = map(warehouse.read, (URL_BUILDERS, REQUEST_LOG, BATCHES))
    gaps = planning.plan_gap_requests(endpoints, *planning_inputs, parse_day(last_day))
    gaps = gaps.join(endpoints.select("endpoint_id", "http_headers"), "endpoint_id")
    first_id = _next_request_id(warehouse)
    plan = with_sequential_id(
        gaps, "request_id", order=["missing_date", "endpoint_id"], first=first_id
    )
    return _enqueue_requests(
        warehouse,
        plan.withColumnRenamed("missing_date", "target_date"),
        first_id,
        current_timestamp(),
    )


def _next_request_id(warehouse: Warehouse) -> int:
    """Return an id above all existing ones, so that an orphaned response can never match a new request."""
    id_columns = [
        (REQUEST_LOG, "request_id"),
        (FETCH_QUEUE, "request_id"),
        (RESPONSES, "id"),
    ]
    return 1 + get_max_id(
        *(warehouse.read(table).select(column) for table, column in id_columns)
    )


def _enqueue_requests(
    warehouse: Warehouse, plan: DataFrame, first_id: int, requested_at: Column
) -> DataFrame:
    """Append planned requests to the queue and then to the log. A request is not fetched until it is logged."""
    is_new = col("request_id") >= first_id
    warehouse.append(FETCH_QUEUE, plan)
    queued = warehouse.read(FETCH_QUEUE).where(is_new)
    # The whole plan is written to a single date partition of the log.
    warehouse.append(
        REQUEST_LOG,
        queued.withColumn("requested_at", requested_at),
        tasks=estimate_task_count(queued.count()),
    )
    logged = warehouse.read(REQUEST_LOG).where(is_new)
    # Avoid a broadcast join: both sides have as many rows as the plan, however small they are on disk.
    return logged.join(
        queued.select("request_id", "target_date", "http_headers").hint("merge"),
        "request_id",
    )


def unfetched_requests(warehouse: Warehouse) -> DataFrame:
    """Return unprocessed requests that have a URL but no stored response, with the HTTP headers to send.

    Uses the headers the request was queued with, falling back to the endpoint's headers.
    """
    fetched_ids = (
        warehouse.read(RESPONSES).select(col("id").alias("request_id")).distinct()
    )
    queued = warehouse.read(FETCH_QUEUE).select(
        "request_id", col("http_headers").alias("queued_headers")
    )
    return (
        warehouse.read(REQUEST_LOG)
        .where(col("processed_at").isNull() & col("url").isNotNull())
        .join(
            warehouse.read(ENDPOINTS).select("endpoint_id", "http_headers"),
            "endpoint_id",
            "left",
        )
        .join(fetched_ids, "request_id", "left_anti")
        .join(queued, "request_id", "left")
        .select(
            "request_id",
            "url",
            coalesce("queued_headers", "http_headers").alias("http_headers"),
        )
    )


def fetch_responses(
    warehouse: Warehouse,
    transport: Transport,
    max_in_flight: int = MAX_IN_FLIGHT,
    wave_size: int = 1_000_000,
) -> int:
    """Send all :func:`unfetched_requests`, land the responses, and return the number of requests sent.

    Failed requests are recorded in the failure table and retried by the next run. A long queue is processed in
    waves of about ``wave_size`` requests, oldest first, so a crash loses at most one wave of responses.
    """
    requests = unfetched_requests(warehouse)
    request_count = requests.count()
    for wave in _split_into_waves(requests, math.ceil(request_count / wave_size)):
        _land_responses(warehouse, send_requests(wave, transport, max_in_flight))
    return request_count


def _split_into_waves(requests: DataFrame, num_waves: int) -> list[DataFrame]:
    """Split requests into about ``num_waves`` chunks at approximate quantiles of ``request_id``."""
    if num_waves <= 1:
        return [requests] * num_waves
    quantiles = [i / num_waves for i in range(1, num_waves)]
    boundaries = sorted(
        set(requests.agg(percentile_approx("request_id", quantiles)).first()[0])
    )
    boundary_filters = [
        lit(True),
        *(col("request_id") > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        requests.where(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(boundary_filters)
    ]


def _land_responses(warehouse: Warehouse, fetch_results: DataFrame) -> None:
    scratch = create_scratch_folder(warehouse.spark, "fetch")
    materialized = materialize_as_parquet(fetch_results, scratch)
    warehouse.append(RESPONSES, materialized.where("answered"))
    warehouse.replace(
        FETCH_FAILURES,
        materialized.where(~col("answered")),
        vacate=materialized.where("answered"),
    )
    scratch.remove()
