"""Queries that run the streaming jobs by replaying source tables in several deliveries, with restarts in between."""

from collections.abc import Callable, Sequence
from datetime import time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from wattledger.feeds import CORE_TABLES, INTRADAY, STANDARD_FEEDS, Feed
from wattledger.functions.clock import Day, local_time_to_utc, parse_day
from wattledger.operators.latest import batches_with_stats
from wattledger.plans.maintenance import purge_superseded
from wattledger.queries.workspace import read_unprocessed_requests, create_workspace
from wattledger.sources.tables import BATCHES, ENDPOINTS, REQUEST_LOG, RESPONSES, Table
from wattledger.sources.warehouse import Warehouse, open_tables
from wattledger.streaming import loading, watching
from wattledger.streaming.replay import replay


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[..., StreamingQuery],
    streamed: Sequence[Table],
    static: Sequence[Table] = (),
    delivery_of: Column | None = None,
) -> Warehouse:
    warehouse = create_workspace(spark, data_dir, *static)
    replay(
        start_job,
        warehouse,
        open_tables(spark, data_dir),
        streamed,
        delivery_of=delivery_of,
    )
    return warehouse


def _bucket_index(name: str, boundaries: Sequence) -> Column:
    """Return the number of boundaries less than or equal to the column value, or 0 for null."""
    return sum(
        (when(col(name) >= boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )


def _get_newly_processed_requests(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the log rows, with their parser, that are processed in the warehouse but unprocessed in ``data_dir``."""
    return (
        warehouse.read(REQUEST_LOG)
        .where(col("processed_at").isNotNull())
        .join(
            read_unprocessed_requests(warehouse.spark, data_dir).select(
                "request_id", "parser_fn"
            ),
            "request_id",
        )
        .withColumn("note", when(~col("success"), col("note")))
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed response exactly once and return every request's outcome and batch statistics."""
    warehouse = _replay_stream(
        spark, data_dir, loading.start_ingest, [RESPONSES], [REQUEST_LOG, ENDPOINTS]
    )
    batch_stats = batches_with_stats(warehouse).select(
        "request_id",
        "batch_id",
        "delivery_date",
        col("stored_rows").cast("int").alias("record_count"),
        col("measure_sum").cast("decimal(38,6)"),
    )
    outcomes = _get_newly_processed_requests(warehouse, data_dir).select(
        "request_id", "success", "note"
    )
    return outcomes.join(batch_stats, "request_id", "left")


def stream_ingest_to_served(
    spark: SparkSession, data_dir: str, day: Day = "2025-11-02"
) -> DataFrame:
    """Ingest responses on top of historical data, split by arrival time: before ``day``, that morning, and later.

    Returns the serving table, which is initialized from the historical combined view and refreshed after each delivery.
    """
    warehouse = create_workspace(spark, data_dir, REQUEST_LOG, ENDPOINTS, *CORE_TABLES)
    loading.refresh_serving_table(warehouse)
    time_bucket = _bucket_index(
        "created",
        [
            local_time_to_utc(lit(parse_day(day)), cutoff)
            for cutoff in (time(0), time(12))
        ],
    )
    replay(
        loading.start_ingest_to_served,
        warehouse,
        open_tables(spark, data_dir),
        [RESPONSES],
        delivery_of=time_bucket,
    )
    return warehouse.read(loading.build_serving_table())


def added_feed_lifecycle(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = INTRADAY,
    before: Day = "2025-11-04",
) -> DataFrame:
    """Stream the standard feeds plus ``feed`` in ID order, purge superseded batches, and summarize each request."""
    feeds = (*STANDARD_FEEDS, feed)
    id_tertiles = (
        open_tables(spark, data_dir)
        .read(RESPONSES)
        .agg(percentile_approx("id", [1 / 3, 2 / 3]))
        .first()[0]
    )
    start_job = partial(loading.start_ingest, feeds=feeds)
    id_bucket = _bucket_index("id", id_tertiles or [])
    warehouse = _replay_stream(
        spark, data_dir, start_job, [RESPONSES], [REQUEST_LOG, ENDPOINTS], id_bucket
    )
    purge_superseded(warehouse, before, feeds)
    batch_stats = batches_with_stats(warehouse, feeds).select(
        "request_id", "stored_rows", "measure_sum"
    )
    return (
        _get_newly_processed_requests(warehouse, data_dir)
        .join(batch_stats, "request_id", "left")
        .select(
            "request_id",
            "parser_fn",
            "success",
            "note",
            when(col("success"), col("record_count")).alias("record_count"),
            col("stored_rows").isNotNull().alias("kept"),
            coalesce("stored_rows", lit(0)).alias("stored_rows"),
            col("measure_sum").cast("decimal(38,6)"),
        )
    )


def stream_latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the materialized combined view as batch headers arrive, and return it."""
    period_tables = [feed.period_table for feed in STANDARD_FEEDS]
    warehouse = _replay_stream(
        spark, data_dir, loading.start_latest_refresh, [BATCHES], period_tables
    )
    return warehouse.read(loading.build_serving_table())


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price statistics directly from the response stream, using the last response to arrive per day."""
    warehouse = _replay_stream(
        spark,
        data_dir,
        loading.start_daily_prices,
        [RESPONSES],
        [REQUEST_LOG, ENDPOINTS],
    )
    return loading.read_daily_prices(warehouse)


def stream_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health counts per market, updated as request log rows arrive."""
    warehouse = _replay_stream(
        spark, data_dir, watching.start_daily_status, [REQUEST_LOG], [ENDPOINTS]
    )
    return warehouse.read(watching.LIVE_STATUS)


def stream_response_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and response streams to classify responses as on time, late or missing."""
    warehouse = _replay_stream(
        spark, data_dir, watching.start_response_match, [REQUEST_LOG, RESPONSES]
    )
    return warehouse.read(watching.RESPONSE_MATCHES)


def stream_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate response counts and bytes by hour and status to monitor throttling and outages."""
    return _replay_stream(
        spark, data_dir, watching.start_response_rates, [RESPONSES]
    ).read(watching.RESPONSE_RATES)
