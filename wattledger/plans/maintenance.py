"""Table maintenance jobs for loaded data.

Headers are always deleted before their period rows, so readers never see a partial batch. If a job is
interrupted between the two steps, rerun it to complete the deletion.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql.functions import col

from wattledger.feeds import FEEDS_BY_NAME, STANDARD_FEEDS, Feed
from wattledger.functions.clock import Day, parse_day
from wattledger.operators.batch_audits import superseded_batches
from wattledger.operators.latest import dated_periods, feed_batches
from wattledger.plans.parallel import run_concurrently
from wattledger.plans.processing import (
    finish_interrupted_runs,
    list_stale_staging_folders,
)
from wattledger.sources.tables import BATCHES, Table
from wattledger.sources.warehouse import Warehouse


def purge_superseded(
    warehouse: Warehouse, cutoff_date: Day, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> None:
    """Delete superseded batches for days before ``cutoff_date``, along with the feeds' orphaned period rows.

    The serving views and the request log are unaffected. Tables with no rows to delete are not rewritten.
    """
    cutoff_date = parse_day(cutoff_date)
    finish_interrupted_runs(warehouse)
    for table in dict.fromkeys(feed.header_table for feed in feeds):
        headers = warehouse.read(table)
        superseded_ids = superseded_batches(
            BATCHES.conform(headers), cutoff_date
        ).select("batch_id")
        if not superseded_ids.isEmpty():
            warehouse.rewrite(
                table, headers.join(superseded_ids, "batch_id", "left_anti")
            )

    def delete_orphaned_periods(feed: Feed) -> None:
        periods = warehouse.read_stored(feed.period_table).drop("delivery_date")
        retained_batches = feed_batches(warehouse, feed).select(
            "batch_id", "delivery_date"
        )
        if (
            not periods.select("batch_id")
            .distinct()
            .join(retained_batches, "batch_id", "left_anti")
            .isEmpty()
        ):
            warehouse.rewrite(
                feed.period_table, periods.join(retained_batches, "batch_id")
            )

    run_concurrently(warehouse.spark, delete_orphaned_periods, feeds)


def reset_feed(warehouse: Warehouse, feed: Feed) -> None:
    """Delete every batch of a feed. The request log is unchanged, so processed requests are not reloaded."""
    finish_interrupted_runs(warehouse)
    warehouse.rewrite(
        feed.header_table,
        warehouse.read(feed.header_table).where(col("feed") != feed.name),
    )
    warehouse.rewrite(
        feed.period_table, feed.period_table.stored.empty(warehouse.spark)
    )


def compact(
    warehouse: Warehouse,
    tables: Iterable[Table],
    min_writes: int = 2,
    feeds: Iterable[Feed] = FEEDS_BY_NAME.values(),
) -> list[str]:
    """Compact each table with at least ``min_writes`` writes into a single write; return those tables' names.

    Tables not partitioned by date are sorted by their key, or else by their first column, so that lookups skip
    most files. Inherited period rows of the ``feeds`` are assigned their delivery date during the rewrite.
    """
    finish_interrupted_runs(warehouse)
    fragmented_tables = [
        table for table in tables if warehouse.write_count(table) >= min_writes
    ]
    feed_by_table = {feed.period_table_name: feed for feed in feeds}

    def compact_table(table: Table) -> None:
        df = (
            dated_periods(warehouse, feed_by_table[table.name])
            if table.name in feed_by_table
            else warehouse.read_stored(table)
        )
        warehouse.rewrite(
            table,
            df if table.day else df.orderBy(*table.key or list(table.columns)[:1]),
        )

    run_concurrently(warehouse.spark, compact_table, fragmented_tables)
    return [table.name for table in fragmented_tables]


def reclaimable_folders(warehouse: Warehouse) -> list[str]:
    """List the folders that the warehouse no longer reads. Deleting them is left to the owner."""
    return warehouse.retired_folders() + list_stale_staging_folders(warehouse)
