"""Tests for queueing requests and storing their responses. No test opens a network connection."""

import io
import json
import os
import time
import urllib.error
import urllib.request
from datetime import datetime
from email.message import Message
from itertools import accumulate
from zoneinfo import ZoneInfo

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.support.builders import parse_utc
from tests.support.results import assert_results_equal, rows, run_sql, values
from wattledger.plans import fetching
from wattledger.queries import requesting
from wattledger.queries.statements import load_all_statements
from wattledger.sources.tables import (
    FETCH_FAILURES,
    FETCH_QUEUE,
    REQUEST_LOG,
    RESPONSES,
)
from wattledger.sources.transport import Response, HttpTransport, Request, Transport

ENDPOINT = {
    "endpoint_id": 1,
    "code": "E",
    "url_template": "https://feeds.example/x",
    "http_headers": '{"Accept": "application/json"}',
    "parser_fn": "parse_da_price",
    "is_active": True,
}


def assert_ids_continue_sequence(
    queued_df, data_dir, order=("target_date", "endpoint_id")
):
    max_id_sql = "SELECT max(id) AS id FROM (SELECT id FROM http_response UNION SELECT request_id FROM api_request_log)"
    (max_id,) = values(run_sql(data_dir, max_id_sql), "id")
    ids = [request_id for *_, request_id in rows(queued_df, *order, "request_id")]
    assert ids == list(range(max_id + 1, max_id + 1 + len(ids)))


def test_daily_fetch(spark, data_dir):
    queued_df = requesting.daily_fetch(spark, data_dir)
    assert_results_equal(
        queued_df.drop("request_id", "requested_at"),
        run_sql(data_dir, load_all_statements()["request_plan_daily"]),
    )
    assert set(values(queued_df, "requested_at")) == {parse_utc("2025-11-03T09:05")}
    assert_ids_continue_sequence(queued_df, data_dir, order=["endpoint_id"])


def test_backfill(spark, data_dir):
    queued_df = requesting.backfill_fetch(spark, data_dir)
    expected = run_sql(
        data_dir, load_all_statements()["request_plan_backfill"]
    ).drop_columns("http_headers")
    assert_results_equal(queued_df.drop("request_id"), expected)
    assert_ids_continue_sequence(queued_df, data_dir)


def test_gaps_are_queued_as_planned(spark, data_dir):
    queued_df = requesting.gap_backfill_fetch(spark, data_dir)
    plan_sql = f"({load_all_statements()['backfill_gap_plan']}) JOIN api_endpoint USING (endpoint_id)"
    expected = run_sql(
        data_dir, f"SELECT endpoint_id, missing_date, url, http_headers FROM {plan_sql}"
    )
    assert_results_equal(queued_df.drop("request_id"), expected)
    assert_ids_continue_sequence(
        queued_df.withColumnRenamed("missing_date", "target_date"), data_dir
    )


def test_log_append_preserves_existing_rows_and_leaves_new_outcomes_null(
    spark, data_dir
):
    existing_log = run_sql(data_dir, "FROM api_request_log")
    log_df = requesting.request_log_append(spark, data_dir)
    is_new = col("request_id") > max(values(existing_log, "request_id"))
    assert_results_equal(log_df.where(~is_new), existing_log)
    outcomes_df = log_df.where(is_new).drop(
        "request_id", "endpoint_id", "requested_at", "url"
    )
    assert set(rows(outcomes_df)) == {(None,) * 6}


def test_run_date_validation_and_default(warehouse_of):
    warehouse = warehouse_of(api_endpoint=[ENDPOINT])
    with pytest.raises(ValueError):
        fetching.queue_daily_requests(warehouse, "03/11/2025")
    assert fetching.queue_backfill(
        warehouse, lit(True), "2025-06-02", "2025-06-01"
    ).isEmpty()
    assert warehouse.read(REQUEST_LOG).isEmpty()

    date_before = datetime.now(ZoneInfo("Europe/London")).date()
    fetching.queue_daily_requests(warehouse)
    (target_date,) = values(warehouse.read(FETCH_QUEUE), "target_date")
    assert date_before <= target_date <= datetime.now(ZoneInfo("Europe/London")).date()


def make_stub_transport(handler) -> Transport:
    class StubTransport(Transport):
        def send(self, request: Request) -> Response:
            return handler(request)

    return StubTransport()


def make_log_rows(count: int) -> list[dict]:
    return [
        {"request_id": n, "endpoint_id": 1, "url": f"https://feeds.example/{n}"}
        for n in range(count)
    ]


def test_transport_receives_url_and_headers(warehouse_of):
    orphan_request = {"request_id": 1, "url": "https://stray.example"}
    warehouse = warehouse_of(api_endpoint=[ENDPOINT], api_request_log=[orphan_request])
    fetching.queue_daily_requests(warehouse, "2025-06-01")
    fetching.fetch_responses(
        warehouse,
        make_stub_transport(
            lambda request: Response(200, json.dumps([request.url, request.headers]))
        ),
    )
    assert list(map(json.loads, values(warehouse.read(RESPONSES), "content"))) == [
        ["https://feeds.example/x", {"Accept": "application/json"}],
        ["https://stray.example", {}],
    ]


def test_restart_fetches_only_missing_responses(warehouse_of):
    def flaky_handler(request: Request) -> Response:
        if request.request_id in (2, 7):
            raise TimeoutError("too slow")
        return Response(200, "first")

    warehouse = warehouse_of(api_endpoint=[ENDPOINT], api_request_log=make_log_rows(10))
    assert (
        fetching.fetch_responses(
            warehouse, make_stub_transport(flaky_handler), wave_size=4
        )
        == 10
    )
    assert rows(warehouse.read(FETCH_FAILURES), "id", "error_msg") == [
        (n, "TimeoutError: too slow") for n in (2, 7)
    ]

    stable_transport = make_stub_transport(lambda _: Response(503, "second"))
    assert [
        fetching.fetch_responses(warehouse, stable_transport) for _ in range(2)
    ] == [2, 0]
    stored_responses = rows(warehouse.read(RESPONSES), "id", "content")
    assert stored_responses == [
        (request_id, "second" if request_id in (2, 7) else "first")
        for request_id in range(10)
    ]
    assert warehouse.read(FETCH_FAILURES).isEmpty()


def test_responses_are_stored_exactly_once_despite_worker_crashes(warehouse_of):
    def crashing_handler(request: Request) -> Response:
        if request.request_id >= 35 and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return Response(200, f"attempt {TaskContext.get().attemptNumber()}")

    warehouse = warehouse_of(api_endpoint=[ENDPOINT], api_request_log=make_log_rows(40))
    fetching.fetch_responses(warehouse, make_stub_transport(crashing_handler))
    assert values(warehouse.read(RESPONSES), "id") == list(range(40))
    assert "attempt 1" in values(warehouse.read(RESPONSES), "content")


@pytest.mark.parametrize("limit", [1, 3, 20])
def test_concurrent_requests_stay_within_limit(warehouse_of, limit):
    def timed_handler(_: Request) -> Response:
        start = time.monotonic()
        time.sleep(0.03)
        return Response(200, json.dumps([[start, 1], [time.monotonic(), -1]]))

    warehouse = warehouse_of(api_endpoint=[ENDPOINT], api_request_log=make_log_rows(60))
    fetching.fetch_responses(
        warehouse, make_stub_transport(timed_handler), max_in_flight=limit
    )
    events = sorted(
        event
        for content in values(warehouse.read(RESPONSES), "content")
        for event in json.loads(content)
    )
    assert len(events) == 120
    assert max(accumulate(delta for _, delta in events)) <= limit


def test_http_transport_retries_transient_errors(monkeypatch):
    def make_http_error(status: int, body: str) -> urllib.error.HTTPError:
        return urllib.error.HTTPError(
            "https://feeds.example", status, "", Message(), io.BytesIO(body.encode())
        )

    pending_errors, calls = [], []

    def fake_urlopen(http_request, timeout):
        calls.append(http_request)
        raise pending_errors.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(pause_seconds=0)
    request = Request(1, "https://feeds.example", '{"Accept": "x"}')

    pending_errors[:] = [
        TimeoutError(),
        make_http_error(429, "wait"),
        make_http_error(503, "still busy"),
    ]
    assert transport.send(request) == Response(503, "still busy")
    pending_errors[:] = [make_http_error(404, "ingen dør")]
    assert transport.send(request) == Response(404, "ingen dør")
    assert [call.get_header("Accept") for call in calls] == ["x"] * 4
    pending_errors[:] = [TimeoutError()] * 3
    with pytest.raises(TimeoutError):
        transport.send(request)
    with pytest.raises(ValueError):
        transport.send(request._replace(url="file:///some/file"))
