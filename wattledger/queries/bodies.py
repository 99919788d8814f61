"""Dry runs over response bodies that preview a processing run without writing any batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.feeds import CAPACITY, FLOW, INDEX, PRICE, VOLUME, Feed
from wattledger.operators import inspection, work_queue
from wattledger.operators.payloads import parse_bodies, explode_periods
from wattledger.operators.work_queue import ONLY_OK, StatusRange
from wattledger.queries.workspace import (
    read_unprocessed_requests,
    read_pending_responses,
)
from wattledger.sources.landing import write_landing, read_landing
from wattledger.sources.scratch import create_scratch_folder
from wattledger.sources.tables import ENDPOINTS, REQUEST_LOG, RESPONSES
from wattledger.sources.warehouse import open_tables

_PERIOD_KEYS = ["delivery_start", "delivery_end"]


def pending_requests(
    spark: SparkSession, data_dir: str, statuses: StatusRange = ONLY_OK
) -> DataFrame:
    """Return the requests that the next run will process, with their parser."""
    responses_df = open_tables(spark, data_dir).read(RESPONSES)
    pending_df = work_queue.filter_answered(
        read_unprocessed_requests(spark, data_dir), responses_df, statuses
    )
    return pending_df.select("request_id", "endpoint_id", "parser_fn")


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending response body and return its error code, or its row count if valid."""
    return parse_bodies(read_pending_responses(spark, data_dir)).select(
        "request_id", "parser_fn", "error", "row_count"
    )


def payload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows of pending volume responses, including invalid ones, with measures left as strings."""
    preview_df = inspection.preview_rows(
        read_pending_responses(spark, data_dir, VOLUME), VOLUME
    )
    keys = ["request_id", "period_no", "area_code"]
    return preview_df.select(
        *keys,
        "market",
        "unit",
        "delivery_date",
        *_PERIOD_KEYS,
        "buy_text",
        "sell_text",
        "period_json",
    )


def _read_connection_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return inspection.all_connection_rows(
        read_pending_responses(spark, data_dir, feed), feed
    ).select(
        "request_id",
        "period_no",
        *(area_map.area_column for area_map in feed.area_maps),
        "market",
        "delivery_area",
        "delivery_date",
        *_PERIOD_KEYS,
        *(measure for area_map in feed.area_maps for measure in area_map.measures),
    )


def flow_all_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pending flow responses, allowing any number of connections per period."""
    return _read_connection_rows(spark, data_dir, FLOW)


def capacity_all_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten pending capacity responses into all import/export pairs per period."""
    return _read_connection_rows(spark, data_dir, CAPACITY)


def published_block_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block prices in pending price responses that do not match the same response's period prices."""
    return inspection.block_price_mismatches(
        read_pending_responses(spark, data_dir, PRICE)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level keys and value types observed in each feed, to detect upstream schema drift."""
    tables = open_tables(spark, data_dir)
    requests_df = work_queue.with_parser(
        tables.read(REQUEST_LOG), tables.read(ENDPOINTS)
    )
    return inspection.key_inventory(
        work_queue.with_response(requests_df, tables.read(RESPONSES))
    )


def response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON Lines, read them back with the declared schema, and classify each body."""
    landing_dir = create_scratch_folder(spark, "landing")
    write_landing(
        open_tables(spark, data_dir).read(RESPONSES), (landing_dir / "responses").path
    )
    return inspection.describe_bodies(read_landing(spark, landing_dir.path, RESPONSES))


def _read_accepted_bodies(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return parse_bodies(read_pending_responses(spark, data_dir, feed), [feed]).where(
        col("error").isNull()
    )


def _read_headers(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _read_accepted_bodies(spark, data_dir, feed).select(
        "request_id", *feed.header_columns
    )


def _read_periods(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return explode_periods(
        _read_accepted_bodies(spark, data_dir, feed),
        feed.period_table_name,
        ["request_id"],
    ).drop("period_no")


def price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch headers that would be written for pending price responses."""
    return _read_headers(spark, data_dir, PRICE)


def price_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period rows that would be written for pending price responses."""
    return _read_periods(spark, data_dir, PRICE)


def index_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch headers that would be written for pending price index responses."""
    return _read_headers(spark, data_dir, INDEX)


def index_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period rows that would be written for pending price index responses."""
    return _read_periods(spark, data_dir, INDEX)


def volume_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch headers that would be written for pending volume responses."""
    return _read_headers(spark, data_dir, VOLUME)


def volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period rows that would be written for pending volume responses."""
    return _read_periods(spark, data_dir, VOLUME)


def capacity_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch headers that would be written for pending capacity responses."""
    return _read_headers(spark, data_dir, CAPACITY)


def capacity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period rows that would be written for pending capacity responses."""
    return _read_periods(spark, data_dir, CAPACITY)


def flow_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch headers that would be written for pending flow responses."""
    return _read_headers(spark, data_dir, FLOW)


def flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period rows that would be written for pending flow responses."""
    return _read_periods(spark, data_dir, FLOW)
