"""Shared helpers for the built-in queries: creating a temporary warehouse and reading pending responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.feeds import Feed
from wattledger.operators import work_queue
from wattledger.sources.scratch import create_scratch_folder
from wattledger.sources.tables import ENDPOINTS, REQUEST_LOG, RESPONSES, Table
from wattledger.sources.warehouse import Warehouse, open_tables

# Input tables for a processing run.
QUEUE_TABLES = (REQUEST_LOG, ENDPOINTS, RESPONSES)


def create_workspace(
    spark: SparkSession, data_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a temporary warehouse with ``seed_tables`` initialized from ``data_dir`` and all other tables empty."""
    return Warehouse.create(
        spark, create_scratch_folder(spark, "warehouse").path, data_dir, seed_tables
    )


def read_unprocessed_requests(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Read unprocessed requests with their parser from ``data_dir``, optionally filtered to one feed."""
    tables = open_tables(spark, data_dir)
    requests = work_queue.filter_unprocessed(
        tables.read(REQUEST_LOG), tables.read(ENDPOINTS)
    )
    return requests.where(col("parser_fn") == feed.parser) if feed else requests


def read_pending_responses(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Read ``request_id``, ``parser_fn`` and ``content`` for the responses that the next run would process."""
    requests = read_unprocessed_requests(spark, data_dir, feed)
    pending_responses = work_queue.with_response(
        requests, open_tables(spark, data_dir).read(RESPONSES)
    )
    return pending_responses.select("request_id", "parser_fn", "content")
