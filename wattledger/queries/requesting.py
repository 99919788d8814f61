"""Endpoint registration, request planning and fetching."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, struct

from wattledger.feeds import FLOW, INDEX
from wattledger.functions.clock import Day, day_or_today, parse_day
from wattledger.functions.logic import all_not_null
from wattledger.operators import planning
from wattledger.plans import fetching, registering
from wattledger.queries.workspace import QUEUE_TABLES, create_workspace
from wattledger.sources.tables import (
    BATCHES,
    ENDPOINT_CHANGES,
    ENDPOINTS,
    FETCH_FAILURES,
    REQUEST_LOG,
    RESPONSES,
    URL_BUILDERS,
)
from wattledger.sources.transport import ReplayTransport
from wattledger.sources.warehouse import Warehouse, open_tables

RUN_DATE = "2025-11-03"
BACKFILL_FROM = "2025-03-29"
BACKFILL_TO = "2025-06-02"


def _merge_endpoint_registry(
    spark: SparkSession, data_dir: str, merge: Callable[[Warehouse, DataFrame], object]
) -> DataFrame:
    warehouse = create_workspace(spark, data_dir, ENDPOINTS, ENDPOINT_CHANGES)
    existing_df = warehouse.read(ENDPOINTS).select("code", lit(False).alias("is_new"))
    merge(warehouse, warehouse.read(ENDPOINT_CHANGES))
    return (
        warehouse.read(ENDPOINTS)
        .drop("created_at")
        .join(existing_df, "code", "left")
        .fillna({"is_new": True})
    )


def endpoint_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending endpoint definitions by code and return the updated registry."""
    return _merge_endpoint_registry(spark, data_dir, registering.upsert_endpoints)


def endpoint_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending endpoint definitions with new codes, leave existing ones unchanged, and return the registry."""
    return _merge_endpoint_registry(
        spark, data_dir, registering.insert_missing_endpoints
    )


def endpoint_reconfigure(
    spark: SparkSession,
    data_dir: str,
    retired_parser: str = INDEX.parser,
    headers_parser: str = FLOW.parser,
    http_headers: str = '{"Accept": "application/json", "Accept-Language": "en"}',
    run_date: Day | None = RUN_DATE,
) -> DataFrame:
    """Deactivate one parser's endpoints, update another's HTTP headers, and return the registry with queued requests."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, URL_BUILDERS)
    settings = struct("is_active", "http_headers")
    before_df = warehouse.read(ENDPOINTS).select(
        "endpoint_id", settings.alias("before")
    )
    registering.reconfigure_endpoints(
        warehouse, col("parser_fn") == retired_parser, is_active=False
    )
    registering.reconfigure_endpoints(
        warehouse, col("parser_fn") == headers_parser, http_headers=http_headers
    )
    queued_df = fetching.queue_daily_requests(warehouse, run_date).withColumnRenamed(
        "http_headers", "queued_headers"
    )
    return (
        warehouse.read(ENDPOINTS)
        .join(before_df, "endpoint_id")
        .join(queued_df, "endpoint_id", "left")
        .withColumns(
            {
                "changed": settings != col("before"),
                "queued": col("request_id").isNotNull(),
            }
        )
        .select(
            "endpoint_id",
            "code",
            "is_active",
            "http_headers",
            "changed",
            "queued",
            "url",
            "queued_headers",
        )
    )


def daily_fetch(
    spark: SparkSession, data_dir: str, run_date: Day | None = RUN_DATE
) -> DataFrame:
    """Queue and log the daily request for each active endpoint, and return the new log rows."""
    queued_df = fetching.queue_daily_requests(
        create_workspace(spark, data_dir, *QUEUE_TABLES, URL_BUILDERS), run_date
    )
    return queued_df.select(
        "endpoint_id",
        "request_id",
        "target_date",
        "url",
        "http_headers",
        "requested_at",
    )


def request_log_append(
    spark: SparkSession, data_dir: str, run_date: Day | None = RUN_DATE
) -> DataFrame:
    """Append the daily requests as unprocessed rows and return the full request log."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, URL_BUILDERS)
    fetching.queue_daily_requests(warehouse, run_date)
    return warehouse.read(REQUEST_LOG)


def backfill_fetch(
    spark: SparkSession,
    data_dir: str,
    parser: str = FLOW.parser,
    first_day: Day = BACKFILL_FROM,
    last_day: Day = BACKFILL_TO,
) -> DataFrame:
    """Queue and log one request per day in a date range for each of a parser's endpoints; return the new log rows."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, URL_BUILDERS)
    queued_df = fetching.queue_backfill(
        warehouse, col("parser_fn") == parser, first_day, last_day
    )
    return queued_df.select("endpoint_id", "target_date", "request_id", "url")


def request_plan_daily(
    spark: SparkSession, data_dir: str, run_date: Day | None = RUN_DATE
) -> DataFrame:
    """Return the requests :func:`daily_fetch` would create, without queueing or logging them."""
    registry_dfs = map(open_tables(spark, data_dir).read, (ENDPOINTS, URL_BUILDERS))
    return planning.plan_daily_requests(*registry_dfs, day_or_today(run_date)).drop(
        "request_id"
    )


def request_plan_backfill(
    spark: SparkSession,
    data_dir: str,
    parser: str = FLOW.parser,
    first_day: Day = BACKFILL_FROM,
    last_day: Day = BACKFILL_TO,
) -> DataFrame:
    """Return the requests :func:`backfill_fetch` would create, without queueing or logging them."""
    tables = open_tables(spark, data_dir)
    endpoints_df = tables.read(ENDPOINTS).where(col("parser_fn") == parser)
    date_bounds = parse_day(first_day), parse_day(last_day)
    return planning.plan_backfill_requests(
        endpoints_df, tables.read(URL_BUILDERS), *date_bounds
    ).drop("request_id")


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the re-fetch URL for each endpoint and delivery date in the request log."""
    tables = open_tables(spark, data_dir)
    keys = "endpoint_id", "delivery_date"
    endpoint_dates_df = (
        tables.read(REQUEST_LOG).where(all_not_null(*keys)).select(*keys).distinct()
    )
    endpoints_df = planning.with_url_pattern(
        tables.read(ENDPOINTS), tables.read(URL_BUILDERS)
    )
    return endpoint_dates_df.join(endpoints_df, "endpoint_id").select(
        *keys, planning.build_url("delivery_date").alias("url")
    )


def backfill_gap_plan(
    spark: SparkSession, data_dir: str, through: Day = "2025-11-01"
) -> DataFrame:
    """Return the requests needed to backfill missing dates for each active endpoint."""
    input_dfs = map(
        open_tables(spark, data_dir).read,
        (ENDPOINTS, URL_BUILDERS, REQUEST_LOG, BATCHES),
    )
    return planning.plan_gap_requests(*input_dfs, parse_day(through))


def gap_backfill_fetch(
    spark: SparkSession, data_dir: str, through: Day = "2025-11-01"
) -> DataFrame:
    """Queue and log the requests from :func:`backfill_gap_plan`, and return the new log rows."""
    queued_df = fetching.queue_gap_requests(
        create_workspace(spark, data_dir, *QUEUE_TABLES, URL_BUILDERS, BATCHES), through
    )
    return queued_df.select(
        "endpoint_id",
        col("target_date").alias("missing_date"),
        "request_id",
        "url",
        "http_headers",
    )


def response_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all unprocessed requests by replaying the responses in ``data_dir``; return responses and failures."""
    warehouse = create_workspace(spark, data_dir, REQUEST_LOG, ENDPOINTS)
    fetching.fetch_responses(
        warehouse, ReplayTransport(open_tables(spark, data_dir).read(RESPONSES))
    )
    responses_df = warehouse.read(RESPONSES).withColumn("answered", lit(True))
    failures_df = warehouse.read(FETCH_FAILURES).withColumn("answered", lit(False))
    return responses_df.unionByName(failures_df, allowMissingColumns=True).select(
        col("id").alias("request_id"),
        "answered",
        "status_code",
        octet_length("content").cast("bigint").alias("content_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )
