"""Tests for importing history by date, partition pruning, and backfilling a column from raw response bodies."""

import json
from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support.builders import DAY, make_body, header, hour, make_pending_requests
from tests.support.results import assert_results_equal, get_physical_plan, rows, values
from tests.support.storage import corrupt_other_days
from wattledger.feeds import CORE_TABLES, FLOW, INDEX, PRICE, VOLUME
from wattledger.operators.inspection import area_states
from wattledger.operators.views import VIEW_NAMES, LatestViews
from wattledger.plans.drills import simulate_crash_before_write
from wattledger.plans.history import backfill_area_states, import_history, quarantine_of
from wattledger.plans.maintenance import compact, purge_superseded
from wattledger.plans.processing import process_responses
from wattledger.queries.workspace import QUEUE_TABLES, create_workspace
from wattledger.sources.tables import BATCHES, RESPONSES, TableFolder
from wattledger.sources.warehouse import ManagedTableView


def test_import_preserves_views_and_date_filter_prunes_partitions(spark, awkward_dir):
    source = TableFolder(spark, awkward_dir)
    warehouse = create_workspace(spark, awkward_dir)
    import_history(source, warehouse)
    for name in VIEW_NAMES:
        assert_results_equal(
            LatestViews(warehouse).named(name), LatestViews(source).named(name)
        )

    expected_df = LatestViews(source).on_date("2025-10-26").combined()
    assert not expected_df.isEmpty() and all(
        corrupt_other_days(warehouse, table, "2025-10-26") for table in CORE_TABLES
    )
    single_day_sql = (
        "SELECT * FROM latest_da_combined WHERE delivery_date = '2025-10-26'"
    )
    assert_results_equal(LatestViews(warehouse).sql(single_day_sql), expected_df)
    assert_results_equal(
        LatestViews(warehouse).on_date("2025-10-26").combined(), expected_df
    )


def test_interrupted_import_resumes_idempotently_and_later_loads_continue_batch_ids(
    spark, folder_of
):
    source = folder_of(
        **make_pending_requests({1: (PRICE, make_body(PRICE))}),
        da_batch=[
            header(1, day=DAY + timedelta(days=9)),
            header(2, day=None),
            header(3, "flow"),
        ],
        da_price_hourly=[
            hour(batch_id, 0, "UK", batch_id) for batch_id in (1, 2, 3, 50)
        ],
    )
    warehouse = create_workspace(spark, source.path, *QUEUE_TABLES)
    assert simulate_crash_before_write(
        BATCHES,
        lambda failing_warehouse: import_history(source, failing_warehouse),
        warehouse,
    )
    for _ in range(2):
        import_history(source, warehouse)
    assert rows(warehouse.read(quarantine_of(BATCHES)), "batch_id", "status") == [
        (2, "undated")
    ]
    quarantined_rows = rows(
        warehouse.read(quarantine_of(PRICE.period_table)), "price", "status"
    )
    assert quarantined_rows == [(2, "undated"), (3, "orphan"), (50, "orphan")]

    process_responses(warehouse)
    stored_rows = rows(
        warehouse.read_stored(PRICE.period_table), "batch_id", "delivery_date"
    )
    assert stored_rows == [(1, DAY + timedelta(days=9)), (51, DAY), (51, DAY)]
    assert values(warehouse.read(BATCHES), "batch_id") == [1, 3, 51]
    assert warehouse.write_count(FLOW.period_table) == 0


def test_import_rejects_conflicting_batch_ids(spark, folder_of, warehouse_on):
    source = folder_of(da_batch=[header(1)])
    conflicting_source = folder_of(da_batch=[header(1, market="N")])
    warehouse = create_workspace(spark, source.path)
    import_history(source, warehouse)
    with pytest.raises(ValueError, match="another batch with the id 1"):
        import_history(conflicting_source, warehouse)
    with pytest.raises(ValueError, match="in place"):
        import_history(source, warehouse_on(source.path))


def test_area_states_use_first_matching_entry_and_survive_purge_and_compaction(
    warehouse_of,
):
    state_payloads = [
        [
            7,
            {"state": "x", "areas": "UK"},
            {"state": "x", "areas": ["uk"]},
            {"state": "Final", "areas": [1, "UK"]},
        ],
        [{"state": 1, "areas": ["UK"]}, {"state": "Final", "areas": ["UK"]}],
        {"state": "Final", "areas": ["UK"]},
    ]
    bodies = {
        n: (PRICE, make_body(PRICE, 1, market=f"M{n}", areaStates=states))
        for n, states in enumerate(state_payloads)
    }
    history = {
        "da_batch": [header(1), header(2)],
        "da_price_hourly": [hour(n, 0, "UK", n) for n in (1, 2)],
    }
    warehouse = warehouse_of(**make_pending_requests(bodies), **history)
    process_responses(warehouse)
    rows_before = rows(warehouse.read(PRICE.period_table))

    backfill_area_states(warehouse)
    version = warehouse.version(PRICE.period_table)
    backfill_area_states(warehouse)
    assert (
        rows(warehouse.read(PRICE.period_table)),
        warehouse.version(PRICE.period_table),
    ) == (rows_before, version)

    purge_superseded(warehouse, "2026-01-01", [PRICE])
    compact(warehouse, [PRICE.period_table], min_writes=1)
    states = rows(warehouse.read_stored(PRICE.period_table), "batch_id", "area_state")
    assert states == [(2, None), (3, "Final"), (4, None), (5, None)]


def make_uk_area_state(state: str) -> dict:
    # This part of the response body is synthetic test data.
    return {"areaStates": [{"state": state, "areas": ["UK", None]}]}


def test_backfill_does_not_copy_source_rows_with_unchanged_state(warehouse_of):
    bodies = {
        n: (PRICE, make_body(PRICE, 1, **make_uk_area_state(state)))
        for n, state in enumerate(["Preliminary", "Final"])
    }
    # A duplicate row, a row with a null area, a row from an undated batch and an orphan row with no batch header.
    source_rows = [
        hour(1, 0, "UK", 1),
        hour(1, 0, "UK", 1),
        hour(1, 0, None, 1),
        hour(2, 0, "UK"),
        hour(3, 0, "UK", 3),
    ]
    warehouse = warehouse_of(
        **make_pending_requests(bodies),
        da_batch=[header(1), header(2, day=None)],
        da_price_hourly=source_rows,
    )
    table = PRICE.period_table
    responses_df = warehouse.read(RESPONSES)
    expected = [
        (1, None),
        (1, None),
        (1, None),
        (2, None),
        (3, None),
        (4, "Preliminary"),
    ]

    process_responses(warehouse, [PRICE], responses=responses_df.where("id = 0"))
    backfill_area_states(warehouse)
    assert rows(warehouse.read_stored(table), "batch_id", "area_state") == expected
    assert any(
        file.endswith(f"/{table.name}.parquet")
        for file in warehouse.read(table).inputFiles()
    )
    assert [
        folder.rpartition("/")[2][:13] for folder in warehouse.retired_folders()
    ] == ["000001-append"]

    # After compaction copies the source rows, a later backfill must not duplicate them.
    compact(warehouse, [table], min_writes=1)
    process_responses(warehouse, [PRICE])
    backfill_area_states(warehouse)
    assert rows(warehouse.read_stored(table), "batch_id", "area_state") == [
        *expected,
        (5, "Final"),
    ]


def test_backfill_extracts_per_feed_states_in_single_scan(warehouse_of):
    warehouse = warehouse_of(
        da_batch=[
            header(1, feed, raw=json.dumps(make_uk_area_state(f"{feed} state")))
            for feed in ("price", "index", "flow", None)
        ],
        **{
            feed.period_table_name: [hour(1, 0, "UK", 1), hour(1, 0, None, 2)]
            for feed in (PRICE, INDEX, VOLUME)
        },
    )
    with patch(
        "wattledger.plans.history.area_states", wraps=area_states
    ) as area_states_spy:
        backfill_area_states(warehouse)
    assert [
        get_physical_plan(call.args[0]).count("ReadSchema")
        for call in area_states_spy.call_args_list
    ] == [1]
    states = [
        values(warehouse.read_stored(feed.period_table), "area_state")
        for feed in (PRICE, INDEX, VOLUME)
    ]
    assert states == [["price state", None], ["index state", None], [None, None]]
    assert warehouse.write_count(VOLUME.period_table) == 0


def test_upsertable_table_rejects_partial_rewrite(warehouse_of):
    managed_view = ManagedTableView(warehouse_of())
    with pytest.raises(ValueError, match="rewritten whole"):
        managed_view.rewrite(BATCHES, managed_view.read(BATCHES))
