"""Queries that run a processing or maintenance job and return the data it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, when

from wattledger.feeds import (
    CAPACITY,
    CORE_TABLES,
    FLOW,
    INDEX,
    INTRADAY,
    PRICE,
    STANDARD_FEEDS,
    VOLUME,
    Feed,
)
from wattledger.functions.aggregates import wide_sum
from wattledger.functions.clock import Day
from wattledger.operators import work_queue
from wattledger.operators.frames import join_null_safe, union_all
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    batch_contents,
    feed_batches,
    batches_with_stats,
)
from wattledger.operators.views import LatestViews
from wattledger.operators.work_queue import ANY_SUCCESS, StatusRange
from wattledger.plans import history, maintenance, processing
from wattledger.plans.drills import simulate_crash_before_write
from wattledger.queries.workspace import (
    QUEUE_TABLES,
    read_unprocessed_requests,
    create_workspace,
)
from wattledger.sources.tables import (
    BATCHES,
    ENDPOINTS,
    LINEAGE_COLUMNS,
    REQUEST_LOG,
    RESPONSES,
    Table,
)
from wattledger.sources.warehouse import Warehouse, open_tables


def process_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending responses and return the full request log with each request's outcome."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    processing.process_responses(warehouse)
    is_processed = col("processed_at").isNotNull().alias("processed")
    return warehouse.read(REQUEST_LOG).select(
        "request_id",
        is_processed,
        "success",
        "note",
        "batch_id",
        "delivery_date",
        "record_count",
    )


def ingest_to_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending responses of all feeds to the stored history and return the combined view."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    processing.process_responses(warehouse)
    return LatestViews(warehouse).combined()


def _load_feed(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Load one feed's pending responses and return the new batch headers left-joined to their period rows."""
    summary = processing.process_responses(warehouse, [feed], skip_other_parsers=True)
    is_new = col("batch_id") > summary.batch_floor
    headers_df = (
        warehouse.read(feed.header_table)
        .where(is_new)
        .select("request_id", "batch_id", *feed.header_columns)
    )
    periods_df = warehouse.read(feed.period_table).where(is_new)
    return headers_df.join(periods_df, "batch_id", "left").select(
        *headers_df.columns, *periods_df.drop("batch_id").columns
    )


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _load_feed(
        create_workspace(spark, data_dir, *QUEUE_TABLES, BATCHES, feed.period_table),
        feed,
    )


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending price responses and return the new rows with their batch headers."""
    return _ingest(spark, data_dir, PRICE)


def ingest_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending price index responses and return the new rows with their batch headers."""
    return _ingest(spark, data_dir, INDEX)


def ingest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending volume responses and return the new rows with their batch headers."""
    return _ingest(spark, data_dir, VOLUME)


def ingest_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending capacity responses and return the new rows with their batch headers."""
    return _ingest(spark, data_dir, CAPACITY)


def ingest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending flow responses and return the new rows with their batch headers."""
    return _ingest(spark, data_dir, FLOW)


def _get_request_outcomes(
    warehouse: Warehouse,
    requests_df: DataFrame,
    statuses: StatusRange = work_queue.ONLY_OK,
) -> DataFrame:
    """Return the current log rows and HTTP status codes for the given requests that have a usable response."""
    responses_df = work_queue.filter_usable_responses(
        warehouse.read(RESPONSES), statuses
    ).select("request_id", "status_code")
    matched_df = responses_df.distinct().join(requests_df, "request_id", "left_semi")
    return warehouse.read(REQUEST_LOG).join(matched_df, "request_id")


def feed_onboarding(
    spark: SparkSession, data_dir: str, feed: Feed = INTRADAY
) -> DataFrame:
    """Load an additional feed with the existing processor and return its rows and each rejected request's error."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES)
    period_columns = [name for name in feed.period_table.columns if name != "batch_id"]
    loaded_df = _load_feed(warehouse, feed).select(
        "request_id", *DELIVERY_DAY_COLUMNS, *period_columns
    )
    outcomes_df = _get_request_outcomes(
        warehouse, read_unprocessed_requests(spark, data_dir, feed)
    )
    errors_df = outcomes_df.select(
        "request_id", when(~col("success"), col("note")).alias("error")
    )
    return errors_df.join(loaded_df, "request_id", "left")


def legacy_price_load(
    spark: SparkSession, data_dir: str, statuses: StatusRange = ANY_SUCCESS
) -> DataFrame:
    """Load prices in legacy mode (any 2xx response, no lineage) and return each request's outcome."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES)
    processing.process_responses(
        warehouse, [PRICE], skip_other_parsers=True, statuses=statuses, lineage=False
    )
    batch_stats_df = batches_with_stats(warehouse, [PRICE]).select(
        "request_id", "stored_rows", "measure_sum"
    )
    outcomes_df = _get_request_outcomes(
        warehouse, read_unprocessed_requests(spark, data_dir, PRICE), statuses
    )
    return outcomes_df.join(batch_stats_df, "request_id", "left").select(
        "request_id",
        "status_code",
        "success",
        when(~col("success"), col("note")).alias("note"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        col("measure_sum").cast("decimal(38,6)").alias("price_sum"),
    )


def failed_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess failed requests from retained responses and return their previous notes and new outcomes."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES)
    failed_df = work_queue.filter_failed(
        warehouse.read(REQUEST_LOG), warehouse.read(ENDPOINTS)
    )
    before_df = work_queue.filter_answered(failed_df, warehouse.read(RESPONSES))
    processing.replay_failures(warehouse)
    after_df = warehouse.read(REQUEST_LOG).select(
        "request_id", "success", "note", "delivery_date", "record_count"
    )
    return before_df.select("request_id", col("note").alias("old_note")).join(
        after_df, "request_id"
    )


def core_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending responses and return the appended batches with their raw sizes and row counts."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    is_new = col("batch_id") > processing.process_responses(warehouse).batch_floor
    headers_df = (
        warehouse.read(BATCHES)
        .where(is_new)
        .withColumn("raw_bytes", octet_length("raw").cast("bigint"))
    )
    appended_df = headers_df.join(
        batch_contents(warehouse).where(is_new), ["feed", "batch_id"], "left"
    )
    return appended_df.select(
        "request_id",
        "batch_id",
        "feed",
        *DELIVERY_DAY_COLUMNS,
        "raw_bytes",
        "stored_rows",
    ).fillna(0)


def _process_and_get_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    processing.process_responses(warehouse)
    return _get_request_outcomes(warehouse, read_unprocessed_requests(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending responses and return the outcomes this run wrote to the request log."""
    return _process_and_get_outcomes(spark, data_dir).select(
        "request_id", "endpoint_id", "success", "note"
    )


def request_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending responses and return the lineage this run wrote to the request log."""
    return (
        _process_and_get_outcomes(spark, data_dir)
        .where("success")
        .select("request_id", *LINEAGE_COLUMNS)
    )


def process_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before batch headers are written, rerun processing twice, and summarise the tables."""
    crashed_warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    simulate_crash_before_write(
        BATCHES, processing.process_responses, crashed_warehouse
    )
    reopened_warehouse = Warehouse(spark, crashed_warehouse.root.path)
    processing.process_responses(reopened_warehouse)
    processing.process_responses(reopened_warehouse)
    return (
        batches_with_stats(reopened_warehouse)
        .groupBy("feed", *DELIVERY_DAY_COLUMNS)
        .agg(
            count("*").alias("batches"),
            F.sum("stored_rows").alias("period_rows"),
            wide_sum("measure_sum").alias("measure_sum"),
        )
    )


def feed_reset(spark: SparkSession, data_dir: str, feed: Feed = FLOW) -> DataFrame:
    """Delete one feed's data, rebuild it from pending responses, and summarise all feeds per market."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    maintenance.reset_feed(warehouse, feed)
    processing.process_responses(warehouse, [feed], skip_other_parsers=True)
    return (
        batches_with_stats(warehouse)
        .groupBy("feed", "market")
        .agg(
            count("*").alias("batches"),
            F.sum("stored_rows").alias("period_rows"),
            F.min("delivery_date").alias("min_date"),
            F.max("delivery_date").alias("max_date"),
        )
    )


def batch_purge(
    spark: SparkSession, data_dir: str, before: Day = "2025-10-20"
) -> DataFrame:
    """Purge superseded batches for days before a cutoff date, and count the retained and removed batches and rows."""
    warehouse = create_workspace(spark, data_dir, *CORE_TABLES)
    group_keys = ["feed", "market"]

    def count_batches_and_rows(suffix: str) -> DataFrame:
        count_exprs = count("*").alias(f"batches_{suffix}"), F.sum("stored_rows").alias(
            f"rows_{suffix}"
        )
        return batches_with_stats(warehouse).groupBy(*group_keys).agg(*count_exprs)

    initial_counts_df = count_batches_and_rows("found")
    maintenance.purge_superseded(warehouse, before)
    counts_df = join_null_safe(
        initial_counts_df, count_batches_and_rows("kept"), group_keys, "left"
    ).fillna(0)
    removed_exprs = {
        f"{metric}_removed": col(f"{metric}_found") - col(f"{metric}_kept")
        for metric in ("batches", "rows")
    }
    return counts_df.withColumns(removed_exprs).drop("batches_found", "rows_found")


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import batches into tables partitioned by delivery date, and summarise the imported and quarantined data."""
    warehouse = create_workspace(spark, data_dir)
    history.import_history(open_tables(spark, data_dir), warehouse)

    def read_with_status(table: Table) -> DataFrame:
        imported_df = warehouse.read_stored(table).withColumn("status", lit("imported"))
        return union_all([imported_df, warehouse.read(history.quarantine_of(table))])

    batch_keys = ["status", "feed", "batch_id", "delivery_date"]
    headers_df = read_with_status(BATCHES).select(
        *batch_keys, "market", lit(1).alias("batches")
    )
    batch_stats_df = union_all(
        read_with_status(feed.period_table)
        .withColumn("feed", lit(feed.name))
        .groupBy(*batch_keys)
        .agg(
            count("*").alias("period_rows"),
            F.sum(feed.main_measure).alias("measure_sum"),
        )
        for feed in STANDARD_FEEDS
    ).join(
        headers_df.select("feed", "batch_id", "market"), ["feed", "batch_id"], "left"
    )
    count_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("batches", "period_rows")
    )
    grouped = union_all([headers_df, batch_stats_df]).groupBy(
        "status", "feed", *DELIVERY_DAY_COLUMNS
    )
    return grouped.agg(*count_exprs, wide_sum("measure_sum").alias("measure_sum"))


def raw_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending responses, backfill ``area_state`` from the stored raw bodies, and aggregate the rows by state."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    processing.process_responses(warehouse)
    history.backfill_area_states(warehouse)
    batch_stats_df = union_all(
        warehouse.read_stored(feed.period_table)
        .groupBy("batch_id", "area_code", "area_state")
        .agg(count("*").alias("rows"), F.sum(feed.main_measure).alias("total"))
        .join(
            feed_batches(warehouse, feed).select(
                "batch_id", "feed", *DELIVERY_DAY_COLUMNS
            ),
            "batch_id",
        )
        for feed in history.FEEDS_WITH_STATES
    )
    return batch_stats_df.groupBy(
        "feed", *DELIVERY_DAY_COLUMNS, "area_code", "area_state"
    ).agg(
        count("*").alias("batches"),
        F.sum("rows").alias("period_rows"),
        wide_sum("total").alias("measure_sum"),
    )
