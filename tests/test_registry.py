"""Tests that merging endpoint definitions is equivalent to applying them sequentially."""

import pytest

from tests.support.results import assert_results_equal, collect_records, rows, run_sql
from wattledger.plans.fetching import queue_daily_requests
from wattledger.plans.registering import (
    insert_missing_endpoints,
    register_market,
    register_url_builders,
    upsert_endpoints,
)
from wattledger.queries.requesting import endpoint_insert_missing, endpoint_upsert
from wattledger.sources.tables import ENDPOINT_CHANGES, ENDPOINTS, URL_BUILDERS


@pytest.mark.parametrize(
    ("query", "updates"), [(endpoint_upsert, True), (endpoint_insert_missing, False)]
)
def test_merge_equals_applying_changes_in_order(spark, data_dir, query, updates):
    existing_endpoints = collect_records(
        run_sql(
            data_dir, "SELECT * EXCLUDE (created_at), false AS is_new FROM api_endpoint"
        )
    )
    expected = {row["code"]: row for row in existing_endpoints}
    next_id = max(row["endpoint_id"] for row in existing_endpoints) + 1
    for change in collect_records(
        run_sql(
            data_dir,
            "SELECT * EXCLUDE (change_id) FROM endpoint_change ORDER BY change_id",
        )
    ):
        if change["code"] is None or change["parser_fn"] is None:
            continue
        if change["code"] not in expected:
            defaults = {
                "endpoint_id": next_id,
                "http_headers": "{}",
                "is_active": True,
                "is_new": True,
            }
            expected[change["code"]] = change | defaults
            next_id += 1
        elif updates:
            updated_fields = {
                name: change[name]
                for name in ("url_builder_fn", "date_offset", "parser_fn")
            }
            expected[change["code"]] |= updated_fields | {"is_active": True}

    actual = collect_records(query(spark, data_dir))
    assert len(actual) == len(expected)
    assert {row["code"]: row for row in actual} == expected


@pytest.mark.parametrize("merge", [upsert_endpoints, insert_missing_endpoints])
def test_merge_is_idempotent_and_preserves_created_at(warehouse_on, awkward_dir, merge):
    warehouse = warehouse_on(awkward_dir)
    original_creation_times = set(rows(warehouse.read(ENDPOINTS), "code", "created_at"))
    rejected_df = merge(warehouse, warehouse.read(ENDPOINT_CHANGES))
    rows_after_first_merge = rows(warehouse.read(ENDPOINTS))
    merge(warehouse, warehouse.read(ENDPOINT_CHANGES))
    assert rows(warehouse.read(ENDPOINTS)) == rows_after_first_merge
    assert original_creation_times < set(
        rows(warehouse.read(ENDPOINTS), "code", "created_at")
    )
    assert_results_equal(
        rejected_df,
        run_sql(
            awkward_dir,
            "SELECT DISTINCT * FROM endpoint_change WHERE code || parser_fn IS NULL",
        ),
    )


def test_url_builder_requires_exactly_one_pattern(spark, warehouse_of):
    warehouse = warehouse_of(url_builder=[("a", "old"), ("b", "kept")])
    register_url_builders(
        warehouse, spark.createDataFrame([("a", "new")] * 2, URL_BUILDERS.ddl)
    )
    for invalid_rows in ([("c", "x"), ("c", "y")], [("c", None)], [(None, "x")]):
        with pytest.raises(ValueError):
            register_url_builders(
                warehouse, spark.createDataFrame(invalid_rows, URL_BUILDERS.ddl)
            )
    assert rows(warehouse.read(URL_BUILDERS)) == [("a", "new"), ("b", "kept")]


def test_registered_market_queues_six_day_ahead_requests(warehouse_of):
    warehouse = warehouse_of()
    for _ in range(2):
        register_market(warehouse, "GB", "https://feeds.example/")
    queued = rows(queue_daily_requests(warehouse, "2025-06-01"), "request_id", "url")
    assert [url.removeprefix("https://feeds.example/") for _, url in queued] == [
        "DayAheadPrices?date=2025-06-02&market=GB&currency=GBP&deliveryArea=NO2,UK",
        "DayAheadPriceIndices?date=2025-06-02&market=GB&indexNames=NO2,UK&currency=GBP&resolutionInMinutes=60",
        "DayAheadVolumes/multiple?date=2025-06-02&market=GB&deliveryAreas=NO2,UK",
        "DayAheadCapacities?date=2025-06-02&market=GB&deliveryArea=NO2",
        "DayAheadFlow?date=2025-06-02&market=GB&deliveryArea=NO2",
        "DayAheadFlow?date=2025-06-02&market=GB&deliveryArea=UK",
    ]
