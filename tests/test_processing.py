"""Tests for response processing: stored output and exactly-once writes."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from tests.support.builders import (
    DAY,
    parse_utc,
    make_body,
    header,
    hour,
    make_pending_requests,
)
from tests.support.results import (
    assert_results_equal,
    rows,
    run_sql,
    run_statement,
    values,
)
from wattledger.feeds import (
    CAPACITY,
    CORE_TABLES,
    DELIVERY_DATE,
    FLOW,
    INDEX,
    INTRADAY,
    MARKET,
    PRICE,
    STANDARD_FEEDS,
    VOLUME,
    AreaMap,
    Feed,
    Field,
)
from wattledger.operators.latest import batches_with_stats
from wattledger.plans.drills import simulate_crash_before_write
from wattledger.plans.processing import (
    LoadSummary,
    process_responses,
    replay_failures,
    list_stale_staging_folders,
)
from wattledger.queries import loading
from wattledger.queries.bodies import (
    payload_preview,
    payload_schema_drift,
    published_block_audit,
    response_scan,
)
from wattledger.queries.statements import load_all_statements
from wattledger.sources.tables import BATCHES, LOAD_RUNS, REQUEST_LOG, RESPONSES

# One valid body per feed, plus one deliberately truncated body.
BODIES = {
    request_id: (feed, make_body(feed))
    for request_id, feed in enumerate(STANDARD_FEEDS, 11)
} | {16: (PRICE, "{")}


def list_files(warehouse) -> set[Path]:
    return {path for path in Path(warehouse.root.path).rglob("*") if path.is_file()}


def snapshot_tables(warehouse) -> list:
    return [
        rows(warehouse.read(table).drop("processed_at"))
        for table in (REQUEST_LOG, *CORE_TABLES)
    ]


def assert_ids_are_new_and_increasing(result_df, data_dir):
    max_id_sql = "SELECT max(batch_id) AS id FROM (FROM da_batch UNION ALL BY NAME FROM api_request_log)"
    batch_ids = values(run_sql(data_dir, max_id_sql), "id")
    batch_ids += [
        batch_id
        for _, batch_id in sorted(set(rows(result_df, "request_id", "batch_id")))
    ]
    assert len(batch_ids) > 1 and batch_ids == sorted(set(batch_ids))


def test_processed_request_log_matches_reference_sql(spark, data_dir):
    log_df = loading.process_responses(spark, data_dir)
    is_accepted = col("request_id").isin(
        values(run_statement(data_dir, "appended_batches"), "request_id")
    )
    assert_results_equal(
        log_df.withColumn("batch_id", when(~is_accepted, col("batch_id"))),
        run_statement(data_dir, "processed_log"),
    )
    assert_ids_are_new_and_increasing(log_df.where(is_accepted), data_dir)


@pytest.mark.parametrize(
    ("query", "feed"),
    [
        (loading.ingest_prices, PRICE),
        (loading.ingest_indices, INDEX),
        (loading.ingest_volumes, VOLUME),
        (loading.ingest_capacities, CAPACITY),
        (loading.ingest_flows, FLOW),
    ],
)
def test_ingested_feed_rows_match_reference_sql(spark, data_dir, query, feed):
    ingested_df = query(spark, data_dir)
    headers_sql, periods_sql = (
        load_all_statements()[f"{feed.name}_{suffix}"]
        for suffix in ("batches", "hourly")
    )
    expected = run_sql(
        data_dir, f"FROM ({headers_sql}) LEFT JOIN ({periods_sql}) USING (request_id)"
    )
    assert_results_equal(ingested_df.drop("batch_id"), expected)
    assert_ids_are_new_and_increasing(ingested_df, data_dir)


def test_appended_batches_match_reference_sql_and_lineage(spark, data_dir):
    appended_df = loading.core_append(spark, data_dir)
    lineage_df = loading.request_lineage(spark, data_dir)
    assert_results_equal(
        appended_df.drop("batch_id"), run_statement(data_dir, "appended_batches")
    )
    assert rows(lineage_df) == rows(
        appended_df, "request_id", "batch_id", "delivery_date", "stored_rows"
    )


def test_processing_is_idempotent(warehouse_of):
    warehouse = warehouse_of(**make_pending_requests(BODIES))
    assert process_responses(warehouse) == LoadSummary(
        accepted=5, rejected=1, batch_floor=0
    )
    files_after_first_run = list_files(warehouse)
    assert process_responses(warehouse).accepted == 0
    assert list_files(warehouse) == files_after_first_run
    assert rows(warehouse.read(LOAD_RUNS), "accepted", "rejected") == [(5, 1)]
    assert list_stale_staging_folders(warehouse) == []


def test_batch_header_stores_raw_body(warehouse_of):
    warehouse = warehouse_of(**make_pending_requests(BODIES))
    process_responses(warehouse)
    assert (
        rows(warehouse.read(BATCHES), "request_id", "raw")
        == rows(warehouse.read(RESPONSES), "id", "content")[:5]
    )


@pytest.mark.parametrize(
    "stop_at",
    [VOLUME.period_table, LOAD_RUNS, BATCHES, REQUEST_LOG],
    ids=lambda t: t.name,
)
def test_crashed_run_recovers_from_persisted_state(warehouse_of, stop_at):
    baseline = warehouse_of(**make_pending_requests(BODIES))
    crashed = warehouse_of(**make_pending_requests(BODIES))
    process_responses(baseline)

    assert simulate_crash_before_write(stop_at, process_responses, crashed)
    assert set(values(batches_with_stats(crashed), "stored_rows")) <= {2}
    # Restart without the responses or feeds from the first run.
    process_responses(crashed, [INTRADAY], responses=RESPONSES.empty(crashed.spark))
    assert snapshot_tables(crashed) == snapshot_tables(baseline)
    assert process_responses(crashed).accepted == 0
    assert len(list_stale_staging_folders(crashed)) == 1


def test_late_arriving_response_gets_higher_batch_id(warehouse_of):
    warehouse = warehouse_of(
        **make_pending_requests(
            {1: (PRICE, make_body(PRICE)), 2: (PRICE, make_body(PRICE))}
        )
    )
    process_responses(warehouse, responses=warehouse.read(RESPONSES).where("id = 2"))
    process_responses(warehouse)
    batch_id_by_request = dict(rows(warehouse.read(BATCHES), "request_id", "batch_id"))
    assert batch_id_by_request[1] > batch_id_by_request[2]


def test_new_batch_ids_do_not_collide_with_orphaned_period_rows(warehouse_of):
    orphan_row = hour(50, 0, "UK", 9)
    warehouse = warehouse_of(
        **make_pending_requests({1: (PRICE, make_body(PRICE))}),
        da_batch=[header(49)],
        da_price_hourly=[orphan_row],
    )
    assert process_responses(warehouse).batch_floor == 50


def test_extreme_request_ids_get_small_batch_ids(warehouse_of):
    request_ids = [-(2**63), 0, 2**63 - 1]
    warehouse = warehouse_of(
        **make_pending_requests(
            {request_id: (PRICE, make_body(PRICE)) for request_id in request_ids}
        )
    )
    process_responses(warehouse)
    assert rows(warehouse.read(BATCHES), "request_id", "batch_id") == list(
        zip(request_ids, [1, 2, 3], strict=True)
    )


def test_loading_without_lineage_logs_only_status(warehouse_of):
    warehouse = warehouse_of(**make_pending_requests(BODIES))
    process_responses(warehouse, [PRICE], skip_other_parsers=True, lineage=False)
    processed_df = warehouse.read(REQUEST_LOG).where("processed_at IS NOT NULL")
    assert rows(processed_df, "request_id", "success") == [(11, True), (16, False)]
    assert set(rows(processed_df, "batch_id", "delivery_date", "record_count")) == {
        (None, None, None)
    }


def test_replay_loads_failed_requests_for_newly_registered_feed(warehouse_of):
    warehouse = warehouse_of(
        **make_pending_requests(BODIES | {17: (INTRADAY, make_body(INTRADAY))})
    )
    process_responses(warehouse)
    assert values(warehouse.read(REQUEST_LOG).where("NOT success"), "note") == [
        "invalid_json",
        "unknown_parser",
    ]
    successful_rows = rows(warehouse.read(REQUEST_LOG).where("success"))

    feeds = (*STANDARD_FEEDS, INTRADAY)
    assert [replay_failures(warehouse, feeds).accepted for _ in range(2)] == [1, 0]
    log_df = warehouse.read(REQUEST_LOG)
    assert rows(log_df.where("request_id < 16")) == successful_rows
    assert rows(log_df.where("request_id = 17"), "success", "note", "record_count") == [
        (True, None, 2)
    ]
    assert warehouse.read(INTRADAY.period_table).count() == 2
    assert warehouse.read(BATCHES).count() == 5


def test_loads_feed_with_custom_schema(warehouse_of):
    reserve_feed = Feed(
        name="reserve",
        parser="parse_reserve",
        header=(
            MARKET,
            DELIVERY_DATE,
            Field("productCode", "product", default="standard"),
        ),
        period_list="auctions",
        area_maps=(
            AreaMap("zones", "zone", members={"up": "up_mw", "down": "down_mw"}),
        ),
        period_table_name="reserve_hourly",
        header_table_name="reserve_batch",
    )
    auctions = [{"deliveryStart": "2025-06-02T00:00:00Z", "zones": {"Z": {"up": "3"}}}]
    warehouse = warehouse_of(
        **make_pending_requests(
            {1: (reserve_feed, make_body(reserve_feed, auctions=auctions))}
        )
    )
    process_responses(warehouse, [PRICE, reserve_feed])
    headers_df = warehouse.read(reserve_feed.header_table)
    assert rows(headers_df, "feed", "delivery_date", "product") == [
        ("reserve", DAY, "standard")
    ]
    assert rows(warehouse.read(reserve_feed.period_table)) == [
        (1, parse_utc("2025-06-02"), None, "Z", Decimal(3), None)
    ]


def test_adversarial_bodies_do_not_fail_jobs(spark, folder_of):
    # Inject synthetic values designed to break parsers into every field that is read from a body.
    adversarial_values = [
        "[" * 990 + "]" * 990,
        '{"a":' * 990 + "1" + "}" * 990,
        '{"a":' * 190 + "1" + "}" * 190,
        "9" * 5_000,
        "1e-999999999",
        '"' + "9" * 100_000 + '"',
        '"\\u0000\\ud800"',
        '{"\\ud800": 1, "\\ud801": 2}',
        '"0000-01-01"',
        '"1582-10-10T00:00:00Z"',
        '"9999-12-31T23:59:59-18:00"',
        '"2025-06-02T00:00:00+99:99"',
    ]
    bodies = []
    for feed in (PRICE, VOLUME):
        valid_body = make_body(feed, hours=1)
        (period,) = valid_body[feed.period_list]
        templates = [
            valid_body | {key: "@"}
            for key in (*valid_body, "version", "blockPriceAggregates")
        ]
        templates += [
            valid_body | {feed.period_list: [period | {key: "@"}]} for key in period
        ] + [make_body(feed, value="@")]
        bodies += [
            (feed, json.dumps(body).replace('"@"', value))
            for body in templates
            for value in adversarial_values
        ]
    input_dir = folder_of(**make_pending_requests(dict(enumerate(bodies)))).path

    assert values(loading.process_responses(spark, input_dir), "processed") == [
        True
    ] * len(bodies)
    for query in (
        payload_preview,
        payload_schema_drift,
        published_block_audit,
        response_scan,
    ):
        query(spark, input_dir).write.format("noop").mode("append").save()
