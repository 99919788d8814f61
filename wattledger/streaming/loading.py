"""Streaming ingestion and serving table refresh."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    flatten,
    inline_outer,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wattledger.feeds import PRICE, STANDARD_FEEDS, Feed
from wattledger.functions.aggregates import exact_mean
from wattledger.functions.measures import DECIMAL
from wattledger.operators import work_queue
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    DAY_KEY,
    filter_dated_batches,
)
from wattledger.operators.payloads import parse_bodies
from wattledger.operators.pruning import broadcast_if_small, build_date_filter
from wattledger.operators.views import (
    COMBINED_VIEW,
    DEFAULT_LAYOUT,
    LatestViews,
    Layout,
)
from wattledger.plans.processing import (
    OPEN_REQUESTS,
    process_responses,
    reserve_batch_ids,
)
from wattledger.sources.scratch import cached, materialize
from wattledger.sources.tables import BATCHES, ENDPOINTS, LOAD_RUNS, Table
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.runner import start_stream

_AREA_STATS_COLUMNS = {
    "market": "string",
    "delivery_date": "date",
    "area_code": "string",
    "request_id": "bigint",
    "periods": "bigint",
    "avg_price": "double",
    "min_price": DECIMAL,
    "max_price": DECIMAL,
}
# If the latest response has no prices, a placeholder row with a null area stops older responses from replacing it.
DAILY_PRICES = Table(
    "daily_prices",
    {**_AREA_STATS_COLUMNS, "created": "timestamp"},
    key=DAY_KEY,
    never_null=DAY_KEY,
    day="delivery_date",
)


def start_ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
) -> StreamingQuery:
    """Ingest a stream of responses, no matter how late they arrive.

    Each micro-batch is a regular processing run. The log tracks completed requests, so duplicate responses
    and retried micro-batches never load data twice, and the stream is stateless. A response that arrives
    before its request is logged is skipped; a batch run over the folder picks it up.
    """
    return start_stream(
        responses,
        warehouse,
        "ingest",
        lambda batch_df, _: process_responses(warehouse, feeds, responses=batch_df),
        every,
    )


def build_serving_table(layout: Layout = DEFAULT_LAYOUT) -> Table:
    """Define the table that materializes the combined view, maintained by :func:`refresh_serving_table`."""
    return replace(layout.table(COMBINED_VIEW), name="served_combined")


def refresh_serving_table(
    warehouse: Warehouse, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Recompute the serving table for days with batch headers written by any job since the last refresh.

    A day is deleted if its latest price batch is empty. A full refresh runs the first time, and after headers have
    been deleted or compacted.

    History that is read in place is not partitioned by day, so recomputing a few scattered days would need a full scan.
    After processing runs, feeds without a new batch reuse their existing values instead. Their unpriced periods are
    stored as hidden rows, since a later price batch may cover them.
    """
    table = build_serving_table(layout)
    views = LatestViews(warehouse, layout)
    version = warehouse.version(BATCHES)
    headers = warehouse.news_for(table, BATCHES)
    # All appends from a run share one label. Period rows for any other header may be in the history.
    all_from_runs = warehouse.labels(BATCHES) <= warehouse.labels(LOAD_RUNS) - {""}
    reuse_existing = all_from_runs and any(
        warehouse.reads_in_place(feed.period_table) for feed in STANDARD_FEEDS
    )
    if headers is None:
        warehouse.rewrite(
            table,
            views.on_all_days().combined(keep_unpriced=reuse_existing),
            label=version,
        )
    elif headers.inputFiles():
        agg_exprs = count("*").alias("loads"), F.min("batch_id").alias("lowest_id")
        with cached(
            filter_dated_batches(headers).groupBy(*DELIVERY_DAY_COLUMNS).agg(*agg_exprs)
        ) as days_df:
            if reuse_existing and warehouse.holds_hidden(table):
                updates_df = _recompute_affected_days(
                    warehouse, layout, headers, days_df
                )
            else:
                updates_df = views.on_days(days_df).combined()
            # A cached DataFrame keeps all its shuffle partitions, so rebalance to avoid a small file for each.
            warehouse.replace(
                table, updates_df, vacate=days_df.hint("rebalance"), label=version
            )


def _recompute_affected_days(
    warehouse: Warehouse, layout: Layout, headers: DataFrame, days_df: DataFrame
) -> DataFrame:
    """Return the serving rows for the affected days, updated from any new batches that are now the latest."""
    table = build_serving_table(layout)
    views = LatestViews(warehouse, layout).on_days(days_df)
    batch_count, min_batch_id = days_df.agg(
        coalesce(F.sum("loads"), lit(0)), F.min("lowest_id")
    ).first()
    new_ids_df = broadcast_if_small(
        filter_dated_batches(headers).select("batch_id"), batch_count
    )
    latest_df = materialize(
        views.winners(min_batch_id).join(new_ids_df, "batch_id", "left_semi")
    )
    run_labels = warehouse.labels(BATCHES, since=table)
    period_dfs = {
        feed: warehouse.read_labelled(feed.period_table, run_labels)
        for feed in STANDARD_FEEDS
    }
    existing_df = warehouse.read_with_hidden(
        table, broadcast_if_small(days_df, batch_count)
    )
    return views.of_batches(
        broadcast_if_small(latest_df, batch_count), period_dfs
    ).combined(keep_unpriced=True, earlier=existing_df)


def start_ingest_to_served(
    warehouse: Warehouse,
    responses: DataFrame,
    every: str | None = None,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    layout: Layout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Ingest responses like :func:`start_ingest`, and refresh the serving table after each micro-batch.

    The refresh is driven by stored data, not by the micro-batch, so a failure between the two steps loses nothing.
    """

    def load_and_refresh(batch_df: DataFrame, _: int) -> None:
        process_responses(warehouse, feeds, responses=batch_df)
        refresh_serving_table(warehouse, layout)

    return start_stream(
        responses, warehouse, "ingest_to_served", load_and_refresh, every
    )


def start_latest_refresh(
    warehouse: Warehouse,
    headers: DataFrame,
    every: str | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> StreamingQuery:
    """Append a stream of batch headers whose period rows are already stored, and refresh the serving table.

    Existing headers are left unchanged, including their raw body. Each affected day is recomputed from all its
    headers, so arrival order does not matter.
    """

    def append_and_refresh(batch_df: DataFrame, _: int) -> None:
        if warehouse.write_count(LOAD_RUNS):
            reserve_batch_ids(warehouse, "latest_refresh", batch_df)
        existing_df = warehouse.read(BATCHES).where(
            build_date_filter(batch_df, "delivery_date")
        )
        warehouse.append(
            BATCHES,
            batch_df.dropDuplicates(["batch_id"]).join(
                existing_df, "batch_id", "left_anti"
            ),
        )
        refresh_serving_table(warehouse, layout)

    return start_stream(headers, warehouse, "latest_refresh", append_and_refresh, every)


def _get_latest_price_responses(responses: DataFrame) -> DataFrame:
    """Return the arrival order key (``last``) and ``entries`` of the latest valid price response per market and day."""
    entries = flatten(
        array_compact(col(PRICE.period_table_name)[PRICE.area_maps[0].key])
    )
    return (
        parse_bodies(responses, [PRICE])
        .where(col("error").isNull() & col("market").isNotNull())
        .groupBy(*DELIVERY_DAY_COLUMNS)
        .agg(
            F.max(_arrival_order_key()).alias("last"),
            max_by(entries, _arrival_order_key()).alias("entries"),
        )
    )


def _arrival_order_key() -> Column:
    return struct("created", "request_id")


def _compute_daily_price_updates(
    latest_responses_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute price statistics per area from each day's latest response, if it is newer than the stored one."""
    affected_df = existing_df.where(
        build_date_filter(latest_responses_df, "delivery_date")
    )
    stored_arrivals_df = affected_df.groupBy(*DELIVERY_DAY_COLUMNS).agg(
        F.max(_arrival_order_key()).alias("held")
    )
    return (
        latest_responses_df.join(stored_arrivals_df, DELIVERY_DAY_COLUMNS, "left")
        .where(col("held").isNull() | (col("held") < col("last")))
        .select(*DELIVERY_DAY_COLUMNS, "last.*", inline_outer("entries"))
        .groupBy(*DELIVERY_DAY_COLUMNS, "created", "request_id", "area_code")
        .agg(
            count("price").alias("periods"),
            exact_mean("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def start_daily_prices(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily price statistics directly from a stream of responses, without waiting for a processing run.

    For each market and day, the last valid response to arrive replaces all areas. Ties go to the highest request id.
    """

    def upsert_daily_prices(batch_df: DataFrame, _: int) -> None:
        requests_df = work_queue.with_parser(
            warehouse.read_extract(OPEN_REQUESTS, renew=False),
            warehouse.read(ENDPOINTS),
        )
        price_requests_df = requests_df.where(col("parser_fn") == PRICE.parser).select(
            "request_id", "parser_fn"
        )
        with cached(
            _get_latest_price_responses(
                work_queue.with_response(price_requests_df, batch_df)
            )
        ) as latest_df:
            warehouse.replace(
                DAILY_PRICES,
                _compute_daily_price_updates(latest_df, warehouse.read(DAILY_PRICES)),
            )

    return start_stream(
        responses, warehouse, DAILY_PRICES.name, upsert_daily_prices, every
    )


def read_daily_prices(warehouse: Warehouse) -> DataFrame:
    """Read the statistics written by :func:`start_daily_prices`, one row per market, day and area."""
    return (
        warehouse.read(DAILY_PRICES)
        .where(col("area_code").isNotNull())
        .select(*_AREA_STATS_COLUMNS)
    )
