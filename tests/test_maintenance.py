"""Tests for purging superseded batches, resetting feeds and compacting tables."""

from tests.support.builders import make_body, header, hour, make_pending_requests
from tests.support.results import rows, values
from wattledger.feeds import CORE_TABLES, FLOW, PRICE
from wattledger.operators.views import VIEW_NAMES, LatestViews
from wattledger.plans.drills import simulate_crash_before_write
from wattledger.plans.maintenance import (
    compact,
    purge_superseded,
    reclaimable_folders,
    reset_feed,
)
from wattledger.plans.processing import process_responses
from wattledger.sources.tables import BATCHES, REQUEST_LOG, RESPONSES


def test_purge_preserves_views_and_is_idempotent(warehouse_on, awkward_dir):
    warehouse = warehouse_on(awkward_dir)

    def collect_views() -> list:
        return [rows(LatestViews(warehouse).named(name)) for name in VIEW_NAMES]

    views_before = collect_views()
    batch_count_before = warehouse.read(BATCHES).count()
    for _ in range(2):
        purge_superseded(warehouse, "2026-01-01")
        assert [
            warehouse.write_count(table) for table in (REQUEST_LOG, *CORE_TABLES)
        ] == [0, 1, 1, 1, 1, 1, 1]
        assert reclaimable_folders(warehouse) == []
    assert warehouse.read(BATCHES).count() < batch_count_before
    assert collect_views() == views_before


def test_interrupted_purge_completes_on_rerun(warehouse_of):
    warehouse = warehouse_of(
        da_batch=[header(1), header(2)],
        da_price_hourly=[hour(n, 0, "UK", n) for n in (1, 2)],
    )
    assert simulate_crash_before_write(
        PRICE.period_table,
        lambda failing_warehouse: purge_superseded(failing_warehouse, "2026-01-01"),
        warehouse,
    )
    assert values(warehouse.read(BATCHES), "batch_id") == [2]
    purge_superseded(warehouse, "2026-01-01")
    assert values(warehouse.read(PRICE.period_table), "batch_id") == [2]


def test_reset_clears_one_feed_without_reusing_batch_ids(warehouse_of):
    warehouse = warehouse_of(
        **make_pending_requests(
            {n: (feed, make_body(feed)) for n, feed in enumerate([PRICE, FLOW, FLOW])}
        )
    )
    process_responses(
        warehouse, responses=warehouse.read(RESPONSES).where("id < 2"), lineage=False
    )
    log_before = rows(warehouse.read(REQUEST_LOG))

    reset_feed(warehouse, FLOW)
    assert warehouse.read(FLOW.period_table).isEmpty()
    assert warehouse.read(PRICE.period_table).count() == 2
    assert rows(warehouse.read(REQUEST_LOG)) == log_before

    process_responses(warehouse)
    assert rows(warehouse.read(BATCHES), "batch_id", "feed") == [
        (1, "price"),
        (3, "flow"),
    ]


def test_compaction_preserves_rows_and_makes_old_folders_reclaimable(warehouse_of):
    warehouse = warehouse_of(
        **make_pending_requests(
            {request_id: (PRICE, make_body(PRICE)) for request_id in (1, 2)}
        )
    )
    process_responses(
        warehouse, [PRICE], responses=warehouse.read(RESPONSES).where("id = 1")
    )
    assert simulate_crash_before_write(
        REQUEST_LOG,
        lambda failing_warehouse: process_responses(failing_warehouse, [PRICE]),
        warehouse,
    )

    tables = (REQUEST_LOG, BATCHES, PRICE.period_table)
    assert compact(warehouse, [*tables, FLOW.period_table]) == [
        table.name for table in tables
    ]
    assert [warehouse.write_count(table) for table in tables] == [1, 1, 1]
    assert [warehouse.read(table).count() for table in tables] == [2, 2, 4]
    assert values(warehouse.read(REQUEST_LOG), "success") == [True, True]
    active_files = [
        path for table in tables for path in warehouse.read(table).inputFiles()
    ]
    reclaimable = reclaimable_folders(warehouse)
    assert len(reclaimable) == 7 and not any(
        folder in path for folder in reclaimable for path in active_files
    )
