"""Tests that streaming results match batch results for any micro-batch split, including after restarts and retries."""

import json
import os
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, median

from tests.support.builders import (
    DAY,
    parse_utc,
    make_body,
    header,
    hour,
    make_period,
    make_pending_requests,
    write_file,
)
from tests.support.results import assert_results_equal, rows, run_statement, values
from tests.support.storage import corrupt_other_days, corrupt_data_pages
from wattledger.feeds import CORE_TABLES, FLOW, INDEX, PRICE, VOLUME
from wattledger.operators.views import LatestViews
from wattledger.plans.drills import simulate_crash_before_write
from wattledger.plans.maintenance import compact
from wattledger.plans.processing import (
    OPEN_REQUESTS,
    finish_interrupted_runs,
    process_responses,
)
from wattledger.queries.bodies import response_scan
from wattledger.queries.loading import ingest_to_combined
from wattledger.queries.streams import stream_ingest
from wattledger.sources.landing import (
    read_corrupt_records,
    write_landing,
    read_landing,
    read_landing_stream,
)
from wattledger.sources.tables import (
    BATCHES,
    REQUEST_LOG,
    RESPONSES,
    Table,
    TableFolder,
)
from wattledger.streaming import loading, watching
from wattledger.streaming.replay import replay

NINE = parse_utc("2025-06-01T09:00")


class LandingZone:
    def __init__(self, spark, folder, table: Table):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = count()
        self.stream = read_landing_stream(spark, str(folder), table, "parquet")

    def deliver(self, *records):
        write_file(self.folder / "_arriving", self.table, records)
        return (self.folder / "_arriving").rename(
            self.folder / f"{next(self.numbers)}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table: LandingZone(spark, tmp_path / table.name, table)


def crash_before_writing(table: Table, start_job, warehouse, *streams) -> None:
    with pytest.raises(StreamingQueryException):
        simulate_crash_before_write(
            table,
            lambda failing_warehouse: start_job(
                failing_warehouse, *streams
            ).awaitTermination(),
            warehouse,
        )


def test_replayed_responses_are_loaded_exactly_once(spark, data_dir):
    loaded_df = stream_ingest(spark, data_dir)
    assert_results_equal(
        loaded_df.drop("batch_id"), run_statement(data_dir, "streamed_outcomes")
    )
    batch_ids = values(loaded_df.where("success"), "batch_id")
    assert None not in batch_ids and len(set(batch_ids)) == len(batch_ids)


def test_ingest_resumes_after_crash_and_skips_duplicates(warehouse_of, landing):
    tables = make_pending_requests(
        {request_id: (PRICE, make_body(PRICE)) for request_id in (1, 2)}
    )
    first, second = tables.pop("http_response")
    warehouse = warehouse_of(**tables)
    responses = landing(RESPONSES)

    responses.deliver(second)
    crash_before_writing(REQUEST_LOG, loading.start_ingest, warehouse, responses.stream)
    # Backdate the new file so its modification time is decades earlier than the previous file's.
    os.utime(responses.deliver(first, second), (1e6, 1e6))
    loading.start_ingest(warehouse, responses.stream).awaitTermination()
    assert rows(warehouse.read(BATCHES), "batch_id", "request_id") == [(1, 2), (2, 1)]
    assert warehouse.read(PRICE.period_table).count() == 4


def test_running_ingest_picks_up_requests_logged_after_start(
    spark, warehouse_of, landing
):
    tables = make_pending_requests(
        {request_id: (PRICE, make_body(PRICE)) for request_id in (1, 2)}
    )
    warehouse = warehouse_of(api_endpoint=tables["api_endpoint"])
    responses = landing(RESPONSES)
    query = loading.start_ingest(
        warehouse, responses.stream, every="100 milliseconds", feeds=(PRICE,)
    )
    try:
        for request, response in zip(
            tables["api_request_log"], tables["http_response"], strict=True
        ):
            warehouse.append(
                REQUEST_LOG,
                spark.createDataFrame(
                    [request[:2]], "request_id long, endpoint_id long"
                ),
            )
            responses.deliver(response)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(REQUEST_LOG), "success") == [True, True]


def test_serving_table_refreshes_after_each_micro_batch(warehouse_of, landing):
    warehouse = warehouse_of(
        da_price_hourly=[hour(n, n, "UK", n) for n in (1, 2, 3, 5)]
    )
    headers = landing(BATCHES)
    for batch_id, expected in [(2, [2]), (1, [2]), (3, [3]), (4, []), (5, [5])]:
        headers.deliver(header(batch_id))
        if batch_id == 3:
            crash_before_writing(
                loading.build_serving_table(),
                loading.start_latest_refresh,
                warehouse,
                headers.stream,
            )
        loading.start_latest_refresh(warehouse, headers.stream).awaitTermination()
        assert (
            values(warehouse.read(loading.build_serving_table()), "uk_gbp") == expected
        )
    assert values(warehouse.read(BATCHES), "batch_id") == [1, 2, 3, 4, 5]


def test_streamed_header_preserves_raw_body_and_its_batch_id_is_not_reused(
    warehouse_of, landing
):
    warehouse = warehouse_of(
        **make_pending_requests({n: (PRICE, make_body(PRICE)) for n in (7, 8)})
    )
    headers = landing(BATCHES)
    process_responses(warehouse, responses=warehouse.read(RESPONSES).where("id = 7"))
    headers.deliver(header(1), header(20))
    loading.start_latest_refresh(warehouse, headers.stream).awaitTermination()
    process_responses(warehouse)
    raw_body = json.dumps(make_body(PRICE))
    stored_rows = rows(warehouse.read(BATCHES), "batch_id", "request_id", "raw")
    assert stored_rows == [(1, 7, raw_body), (20, None, None), (21, 8, raw_body)]


def test_micro_batches_in_request_order_match_single_batch_run(
    spark, awkward_dir, warehouse_on
):
    warehouse = warehouse_on(awkward_dir)
    source = TableFolder(spark, awkward_dir)
    is_second_half = col("id") > source.read(RESPONSES).agg(median("id")).first()[0]
    replay(
        loading.start_ingest_to_served,
        warehouse,
        source,
        [RESPONSES],
        2,
        is_second_half.cast("int"),
    )
    assert_results_equal(
        warehouse.read(loading.build_serving_table()),
        ingest_to_combined(spark, awkward_dir),
    )


def test_micro_batch_reads_only_affected_days_and_open_requests(
    spark, warehouse_of, landing, monkeypatch
):
    monkeypatch.setattr("wattledger.sources.warehouse.EXTRACT_LAG", 1)
    days = [DAY + timedelta(days=offset) for offset in (*range(30), 2, 30)]
    tables = make_pending_requests(
        {n: (PRICE, make_body(PRICE, 1, n, day=day)) for n, day in enumerate(days)}
    )
    log = [
        (*request[:2], parse_utc(f"{day}T09:05"))
        for request, day in zip(tables["api_request_log"], days, strict=True)
    ]
    warehouse = warehouse_of(api_endpoint=tables["api_endpoint"])
    responses = landing(RESPONSES)
    warehouse.append(
        REQUEST_LOG,
        spark.createDataFrame(log, ["request_id", "endpoint_id", "requested_at"]),
    )
    responses.deliver(*tables["http_response"][:30])
    loading.start_ingest_to_served(warehouse, responses.stream).awaitTermination()

    assert values(warehouse.read_extract(OPEN_REQUESTS), "request_id") == [30, 31]
    assert corrupt_other_days(warehouse, REQUEST_LOG) > 30
    assert [
        corrupt_other_days(warehouse, table, days[2])
        for table in (BATCHES, PRICE.period_table)
    ] == [29, 29]
    responses.deliver(*tables["http_response"][29:])
    crash_before_writing(
        loading.build_serving_table(),
        loading.start_ingest_to_served,
        warehouse,
        responses.stream,
    )
    loading.start_ingest_to_served(warehouse, responses.stream).awaitTermination()
    prices_by_day = dict(
        rows(warehouse.read(loading.build_serving_table()), "delivery_date", "uk_gbp")
    )
    assert prices_by_day == {day: n for n, day in enumerate(days)}
    assert None not in values(
        warehouse.read(BATCHES).where(col("delivery_date") == days[2]), "raw"
    )


def test_refresh_preserves_other_feeds_without_scanning_their_history(
    folder_of, warehouse_on
):
    bodies = [
        (PRICE, make_body(PRICE, 0)),
        (FLOW, make_body(FLOW, 1, 9)),
        (PRICE, make_body(PRICE, 2, 3)),
    ]
    flow_headers = [
        header(3, "flow", delivery_area="UK"),
        header(4, "flow", delivery_area="NO2"),
    ]
    history = folder_of(
        **make_pending_requests(dict(enumerate(bodies))),
        da_batch=[header(1), header(2, "volume"), *flow_headers],
        da_price_hourly=[hour(1, 0, "UK", 1), hour(1, 0, "NO2", 2)],
        da_vol_hourly=[hour(2, offset, "UK", 7 + offset) for offset in range(3)],
        da_flow_hourly=[
            hour(batch_id, offset, "X", batch_id)
            for batch_id in (3, 4)
            for offset in range(2)
        ],
    )
    warehouse = warehouse_on(history.path)
    loading.refresh_serving_table(warehouse)
    columns = (
        "uk_gbp",
        "no2_gbp",
        "uk_buy_mwh",
        "uk_total_import_mwh",
        "no2_total_import_mwh",
    )
    for request_id, expected in enumerate(
        [[], [], [(3, None, 7, 3, 9), (3, None, 8, 3, None)]]
    ):
        for table in CORE_TABLES:
            # Only the first run reads the inherited batch headers, to find the maximum batch ID.
            if request_id or table is not BATCHES:
                corrupt_data_pages(Path(history.path, f"{table.name}.parquet"))
        process_responses(
            warehouse,
            responses=warehouse.read(RESPONSES).where(col("id") == request_id),
        )
        loading.refresh_serving_table(warehouse)
        assert rows(warehouse.read(loading.build_serving_table()), *columns) == expected


@pytest.mark.parametrize(
    "compacted", [[], [loading.build_serving_table()], [INDEX.period_table]]
)
def test_serving_table_matches_view_for_edge_case_rows_and_superseded_batch(
    spark, warehouse_of, compacted
):
    def make_edge_case_rows(batch_id: int) -> list[tuple]:
        _, start, end = hour(batch_id, 0)
        bounds = [
            (start, end),
            (start, end),
            (start, None),
            (None, end),
            (None, None),
            hour(0, batch_id)[1:],
        ]
        return [
            (batch_id, *interval, area, batch_id)
            for interval in bounds
            for area in ("UK", None)
        ]

    bodies = [
        (INDEX, make_body(INDEX, 3)),
        (PRICE, make_body(PRICE, market=None)),
        (FLOW, make_body(FLOW)),
    ]
    warehouse = warehouse_of(
        **make_pending_requests(dict(enumerate(bodies))),
        da_batch=[
            header(1),
            header(1),
            header(2, VOLUME.name),
            header(None, INDEX.name),
            header(3, None),
        ],
        da_price_hourly=make_edge_case_rows(1),
        da_vol_hourly=make_edge_case_rows(2),
    )
    # Before recovery, add an empty flow batch that supersedes the one the interrupted run will write.
    assert simulate_crash_before_write(BATCHES, process_responses, warehouse)
    warehouse.append(
        BATCHES,
        spark.createDataFrame(
            [header(50, FLOW.name, delivery_area="NO2")], BATCHES.ddl
        ),
    )
    warehouse.rewrite(BATCHES, warehouse.read(BATCHES))
    loading.refresh_serving_table(warehouse)
    finish_interrupted_runs(warehouse)
    compact(warehouse, compacted, min_writes=1)
    loading.refresh_serving_table(warehouse)
    serving_df = warehouse.read(loading.build_serving_table())
    assert rows(serving_df, "uk_idx_gbp", "no2_total_import_mwh") == 2 * [
        (1.5, None)
    ] + 3 * [(None, None)]
    assert_results_equal(serving_df, LatestViews(warehouse).combined())


def test_refresh_handles_min_and_max_dates(warehouse_of, landing):
    warehouse = warehouse_of(da_price_hourly=[hour(n, 0, "UK", n) for n in (1, 2)])
    headers = landing(BATCHES)
    headers.deliver(header(1, day=date.min), header(2, day=date.max))
    loading.start_latest_refresh(warehouse, headers.stream).awaitTermination()
    assert values(warehouse.read(loading.build_serving_table()), "delivery_date") == [
        date.min,
        date.max,
    ]


def test_latest_price_response_overwrites_its_delivery_day(warehouse_of, landing):
    def make_response(request_id: int, minute: int | None, *areas: str) -> tuple:
        body = make_body(
            PRICE, multiAreaEntries=[make_period(PRICE, NINE, request_id, areas)]
        )
        return (
            request_id,
            200,
            json.dumps(body),
            None,
            None if minute is None else NINE.replace(minute=minute),
        )

    warehouse = warehouse_of(
        **make_pending_requests(
            {request_id: (PRICE, None) for request_id in range(1, 6)}
        )
    )
    responses = landing(RESPONSES)
    for new_responses, expected in [
        ([make_response(4, 10, "A", "B")], [("A", 4), ("B", 4)]),
        ([make_response(1, 20, "B"), make_response(5, None, "C")], [("B", 1)]),
        ([make_response(2, 20), make_response(4, 10, "A", "B")], []),
    ]:
        responses.deliver(*new_responses)
        loading.start_daily_prices(warehouse, responses.stream).awaitTermination()
        assert (
            rows(loading.read_daily_prices(warehouse), "area_code", "request_id")
            == expected
        )


def test_request_and_response_match_when_either_arrives_after_restart(
    warehouse_of, landing
):
    warehouse = warehouse_of()
    log = landing(REQUEST_LOG)
    responses = landing(RESPONSES)

    def run_response_match() -> list[tuple]:
        watching.start_response_match(
            warehouse, log.stream, responses.stream
        ).awaitTermination()
        return rows(warehouse.read(watching.RESPONSE_MATCHES), "request_id", "arrival")

    log.deliver((1, 7, NINE))
    responses.deliver((2, 200, "", None, NINE.replace(minute=5)))
    assert run_response_match() == [(1, "missing")]
    assert values(warehouse.read(watching.UNMATCHED), "request_id") == [1, 2]
    log.deliver((2, 7, NINE))
    responses.deliver((1, 200, "", None, NINE.replace(year=2026)))
    crash_before_writing(
        watching.UNMATCHED,
        watching.start_response_match,
        warehouse,
        log.stream,
        responses.stream,
    )
    responses.deliver((2, 200, "", None, NINE.replace(minute=5)))
    assert run_response_match() == [(1, "late"), (2, "on_time")]
    assert warehouse.read(watching.UNMATCHED).isEmpty()


def test_daily_status_reads_only_affected_days_and_is_idempotent_on_retry(
    warehouse_of, landing
):
    warehouse = warehouse_of()
    log = landing(REQUEST_LOG)
    first, middle, last = (NINE + timedelta(days=offset) for offset in range(3))
    log.deliver((1, 7, first), (2, 7, middle))
    watching.start_daily_status(warehouse, log.stream).awaitTermination()
    assert corrupt_other_days(warehouse, watching.ENDPOINT_STATUS, first.date()) == 1
    log.deliver((3, 7, first), (4, 7, last))
    crash_before_writing(
        watching.LIVE_STATUS, watching.start_daily_status, warehouse, log.stream
    )
    watching.start_daily_status(warehouse, log.stream).awaitTermination()
    daily_counts = rows(
        warehouse.read(watching.LIVE_STATUS), "request_date", "total_logged"
    )
    assert daily_counts == [(first.date(), 2), (middle.date(), 1), (last.date(), 1)]


def test_response_rates_do_not_double_count_retried_micro_batch(warehouse_of, landing):
    warehouse = warehouse_of()
    responses = landing(RESPONSES)
    responses.deliver((1, 200, "ø", None, NINE))
    watching.start_response_rates(warehouse, responses.stream).awaitTermination()
    responses.deliver((1, 200, "ø", None, NINE), (2, 200, None, None, NINE))
    crash_before_writing(
        watching.RESPONSE_RATES,
        watching.start_response_rates,
        warehouse,
        responses.stream,
    )
    watching.start_response_rates(warehouse, responses.stream).awaitTermination()
    assert rows(warehouse.read(watching.RESPONSE_RATES)) == [(NINE, 200, 2, 2, 1)]


def test_json_lines_round_trip_preserves_values_and_isolates_corrupt_records(
    spark, awkward_dir, tmp_path
):
    responses_df = TableFolder(spark, awkward_dir).read(RESPONSES)
    write_landing(responses_df, str(tmp_path / "first"))
    # Deliberately truncated JSON line.
    (tmp_path / "damaged.json").write_text('{"content": "cut o\n')
    assert_results_equal(read_landing(spark, str(tmp_path), RESPONSES), responses_df)
    assert read_landing(spark, str(tmp_path), RESPONSES).count() == responses_df.count()
    (corrupt_record,) = read_corrupt_records(spark, str(tmp_path), RESPONSES).collect()
    assert corrupt_record.line == '{"content": "cut o' and corrupt_record.file.endswith(
        "damaged.json"
    )


def test_large_body_round_trips_through_json_lines(spark, folder_of):
    body = json.dumps({"market": "M", "notice": "x" * 20_100_000})
    result_df = response_scan(spark, folder_of(http_response=[(7, 200, body)]).path)
    assert rows(result_df) == [(7, 200, len(body), "object", "M", None)]
