"""Tests for the audits and log reports, using small tables with hand-calculated expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.builders import (
    DAY,
    HOUR,
    parse_utc,
    make_body,
    header,
    hour,
    make_period,
    make_pending_requests,
)
from tests.support.results import rows
from wattledger.feeds import CAPACITY, FLOW, PRICE
from wattledger.queries import audits, bodies, monitoring

NEXT_DAY = DAY + timedelta(days=1)
MIDNIGHT = parse_utc(DAY.isoformat())


def make_request(request_id: int, endpoint_id: int | None = 1, **extra_fields) -> dict:
    return {"request_id": request_id, "endpoint_id": endpoint_id, **extra_fields}


def test_lineage_audit_reports_first_applicable_finding(answer):
    logged_batches = [
        (1, DAY, 1),
        (9, DAY, 5),
        (1, NEXT_DAY, 7),
        (1, None, 1),
        (1, DAY, None),
        (2, None, 0),
        (2, None, 1),
    ]
    log = [
        make_request(n, batch_id=b, delivery_date=day, record_count=count)
        for n, (b, day, count) in enumerate(logged_batches)
    ]
    result_df = answer(
        audits.lineage_audit,
        api_request_log=[*log, make_request(7)],
        da_batch=[header(1), header(2, "flow", day=None), header(3)],
        da_price_hourly=[hour(1, 0, "UK", 1), hour(2, 0, "UK", 1)],
    )
    assert rows(result_df) == [
        (1, 2, "date_differs", "price", 7, 1),
        (1, 3, "date_differs", "price", 1, 1),
        (1, 4, "count_differs", "price", None, 1),
        (2, 6, "count_differs", "flow", 1, 0),
        (3, None, "unlogged", "price", None, 0),
        (9, 1, "batch_missing", None, 5, None),
    ]


def test_stale_batch_audit_ignores_nulls_and_other_areas(answer):
    result_df = answer(
        audits.stale_latest_batches,
        da_batch=[
            header(1, version=2),
            header(2, updated_at=MIDNIGHT + HOUR),
            header(3, version=1, delivery_area="ignored for prices"),
            header(4, "flow", updated_at=MIDNIGHT + HOUR, version=1),
            header(5, "flow", updated_at=MIDNIGHT, version=1),
            header(6, "flow", delivery_area="UK", version=0),
            header(7, market=None, version=2),
            header(8, market=None, version=1),
        ],
        da_price_hourly=[hour(1, 0, "UK", 1), hour(2, 0, "UK", 1)],
    )
    assert rows(result_df) == [
        (3, "price", "M", DAY, True, False, True, 2),
        (5, "flow", "M", DAY, False, True, False, 5),
    ]


def test_duplicate_batches_require_identical_rows(answer):
    values_by_batch = {
        1: ("UK", None),
        2: ("UK", 0),
        3: ("UK", None),
        4: ("uk", None),
        7: ("UK", None),
        8: ("UK", None),
    }
    result_df = answer(
        audits.redundant_batches,
        da_batch=[
            *(header(n, version=n) for n in (1, 2, 3, 4, 5, 6, 7, 9)),
            header(8, day=NEXT_DAY),
        ],
        da_price_hourly=[
            *(hour(n, 0, *values) for n, values in values_by_batch.items()),
            (9, MIDNIGHT, None, "UK", None),
        ],
    )
    assert rows(result_df, "batch_id", "first_batch_id") == [(3, 1), (6, 5), (7, 1)]


def test_header_totals_audit_flags_only_differences_above_tolerance(answer):
    result_df = answer(
        audits.header_totals_audit,
        da_batch=[
            header(
                1,
                "capacity",
                total_import="3.05",
                total_export="3.949999",
                total_net_pos=99,
            ),
            header(2, "flow", market=None, total_import=1, total_net_pos=-2),
        ],
        da_capacity_hourly=[hour(1, 0, "X", 1, "X", 4), hour(1, 1, "X", 2, "X", None)],
        da_flow_hourly=[hour(2, 0, "X", None, 50, 2)],
    )
    assert rows(
        result_df, "batch_id", "measure", "market", "header_total", "period_sum"
    ) == [
        (1, "export", "M", Decimal("3.949999"), 4),
        (2, "import", None, 1, 0),
        (2, "net", None, -2, 2),
    ]


def test_flow_mirror_audit_compares_imports_with_counterpart_exports(answer):
    result_df = answer(
        audits.flow_mirror_audit,
        da_batch=[
            header(n, "flow", delivery_area=area)
            for n, area in enumerate(["a", "a", "B"], 1)
        ],
        da_flow_hourly=[
            hour(1, 0, "B", 99, 99),
            *(hour(2, offset, "B", 10, 3) for offset in range(4)),
            *(
                hour(3, 0, "a", 3, 10),
                hour(3, 1, "a", 5, 17),
                hour(3, 2, "a", None, 50),
                hour(3, 3, "A", 0, 0),
            ),
        ],
    )
    assert rows(result_df) == [("M", DAY, "B", "a", 2, 1, 7)]


def test_flow_coverage_counts_all_batches_per_case_sensitive_area(answer):
    area_days = [("UK", DAY), ("UK", DAY), ("UK", NEXT_DAY), ("uk", None), (None, DAY)]
    batches = [
        header(n, "flow", day=day, delivery_area=area)
        for n, (area, day) in enumerate(area_days)
    ]
    result_df = answer(
        audits.flow_coverage,
        da_batch=[*batches, header(9, "capacity", delivery_area="UK")],
    )
    assert rows(result_df) == [
        ("UK", 3, DAY, NEXT_DAY),
        ("uk", 1, None, None),
        (None, 1, DAY, DAY),
    ]


def test_price_density_divides_by_utc_date_difference(answer):
    prices = [hour(1, offset, "UK", None) for offset in (-1, 0, 1, 2, 24)]
    prices += [hour(2, offset, "UK ", 1) for offset in (0, 23)]
    assert rows(answer(audits.price_density, da_price_hourly=prices)) == [
        ("UK", 5, MIDNIGHT - HOUR, MIDNIGHT + 24 * HOUR, 2, 2),
        ("UK ", 2, MIDNIGHT, MIDNIGHT + 23 * HOUR, 0, None),
    ]


def test_published_blocks_are_reconciled_with_periods_starting_within_them(answer):
    def make_block(
        name: str, end: str = "2025-06-02T02:00:00Z", area: str = "UK", **overrides
    ) -> dict:
        price_stats = {area: {"average": 15, "min": 10, "max": 20} | overrides}
        bounds = {"deliveryStart": "2025-06-02T00:00:00Z", "deliveryEnd": end}
        return {"blockName": name, **bounds, "averagePricePerArea": price_stats}

    blocks = [
        make_block("near", average=15.01),
        make_block("off", average=15.02),
        7,
        make_block("quoted", min="10"),
    ]
    blocks += [
        make_block("endless", end="soon"),
        make_block("other", area="uk", average=None),
    ]
    periods = [
        make_period(PRICE, MIDNIGHT + offset * HOUR, price)
        for offset, price in enumerate([10, 20, 99])
    ]
    body = make_body(PRICE, multiAreaEntries=periods, blockPriceAggregates=blocks)
    result_df = answer(
        bodies.published_block_audit,
        **make_pending_requests(
            {1: (PRICE, body), 2: (PRICE, body | {"version": "x"})}
        ),
    )
    assert rows(result_df) == [
        (1, 2, "UK", "off", 2, 15.02, 15),
        (1, 4, "UK", "quoted", 2, 15, 15),
        (1, 5, "UK", "endless", 0, 15, None),
        (1, 6, "uk", "other", 0, None, None),
    ]


def test_schema_drift_counts_each_well_formed_object_once(answer):
    payloads = [
        '{"a": 1, "b": null}',
        '{"\\u0061": 1e999, "A": []}',
        '{"a": "1", "b": {}}',
        '{"a": 1, "a": 1}',
        "[1]",
    ]
    tables = make_pending_requests(
        {request_id: (PRICE, payload) for request_id, payload in enumerate(payloads)}
    )
    timestamps = [MIDNIGHT, MIDNIGHT + HOUR, None, MIDNIGHT, MIDNIGHT]
    tables["http_response"] = 2 * [
        (*row, None, ts)
        for row, ts in zip(tables["http_response"], timestamps, strict=True)
    ]
    assert rows(answer(bodies.payload_schema_drift, **tables).drop("parser_fn")) == [
        ("A", "array", 1, 3, MIDNIGHT + HOUR, MIDNIGHT + HOUR),
        ("a", "number", 2, 3, MIDNIGHT, MIDNIGHT + HOUR),
        ("a", "string", 1, 3, None, None),
        ("b", "null", 1, 3, MIDNIGHT, MIDNIGHT),
        ("b", "object", 1, 3, None, None),
    ]


def test_flows_explode_to_one_row_per_connection_and_keep_duplicate_periods(answer):
    multi_connection_period = make_period(
        FLOW, MIDNIGHT, "-1.0000005", areas=["A", "a"]
    )
    body = make_body(
        FLOW,
        flows=[
            multi_connection_period,
            make_period(FLOW, MIDNIGHT, areas=[]),
            make_period(FLOW, MIDNIGHT, None),
        ],
    )
    result_df = answer(
        bodies.flow_all_connections,
        **make_pending_requests({1: (FLOW, body), 2: (FLOW, json.dumps(body)[:-1])}),
    )
    assert rows(
        result_df,
        "request_id",
        "period_no",
        "connection_area",
        "flow_import",
        "flow_export",
    ) == [
        (1, 1, "A", Decimal("-1.000001"), 2),
        (1, 1, "a", Decimal("-1.000001"), 2),
        (1, 3, "UK", None, 2),
    ]


def test_capacities_explode_to_every_import_export_pair(answer):
    connections = {
        "importsByConnection": {"A": 1, "B": 2},
        "exportsByConnection": {"A": 3, "C": 4},
    }
    period = make_period(CAPACITY, MIDNIGHT) | connections
    body = make_body(
        CAPACITY, capacities=[period | {"exportsByConnection": {}}, period]
    )
    result_df = answer(
        bodies.capacity_all_connections, **make_pending_requests({1: (CAPACITY, body)})
    )
    columns = (
        "period_no",
        "import_connection_area",
        "export_connection_area",
        "import_value",
        "export_value",
    )
    assert rows(result_df, *columns) == [
        (2, "A", "A", 1, 3),
        (2, "A", "C", 1, 4),
        (2, "B", "A", 2, 3),
        (2, "B", "C", 2, 4),
    ]


def test_outages_are_two_or_more_consecutive_unsuccessful_requests_regardless_of_time_gap(
    answer,
):
    def midnight_after(days: int):
        return MIDNIGHT + timedelta(days=days)

    history = [
        (1, 0, False),
        (2, 0, True),
        (9, 1, None),
        (3, 40, False),
        (4, 40, True),
        (5, 40, False),
        (6, 41, False),
    ]
    log = [
        make_request(n, requested_at=midnight_after(offset), success=success)
        for n, offset, success in history
    ]
    log += [
        make_request(7, success=True),
        *(make_request(n, None, requested_at=midnight_after(0)) for n in (10, 11)),
    ]
    assert rows(answer(monitoring.endpoint_outages, api_request_log=log)) == [
        (5, 1, midnight_after(40), midnight_after(41), 2, 2, None),
        (9, 1, midnight_after(1), midnight_after(40), 2, 1, midnight_after(40)),
    ]


def test_reliability_handles_month_boundary_late_threshold_and_tied_notes(answer):
    month_end = parse_utc("2025-06-30T23:59:59")
    outcomes = [
        {"success": True, "processed_at": month_end + timedelta(seconds=delay)}
        for delay in (600, 600.5)
    ]
    outcomes += [
        {"success": True},
        {"note": "a"},
        *({"success": False, "note": note} for note in ("a", "B", None, None)),
    ]
    log = [
        make_request(request_id, requested_at=month_end, **outcome)
        for request_id, outcome in enumerate(outcomes)
    ]
    log += [
        make_request(20, requested_at=parse_utc("2025-07-01")),
        make_request(21),
        make_request(22, 2, requested_at=month_end),
    ]
    result_df = answer(
        monitoring.endpoint_reliability, api_request_log=log, api_endpoint=[(1, "E")]
    )
    assert rows(result_df) == [
        (1, date(2025, 6, 1), "E", 8, 3, 4, 1, 1, 600.25, "B"),
        (1, date(2025, 7, 1), "E", 1, 0, 0, 1, 0, None, None),
    ]


def test_request_coverage_uses_url_parameters_of_flow_requests_only(answer):
    def make_url(day: str) -> str:
        return f"https://feeds.example/flow?date={day}&deliveryArea=UK"

    log = [
        make_request(n, success=True, url=make_url(day))
        for n, day in enumerate(["2025-06-02", "2025-06-02", "2025-13-45"])
    ]
    log += [
        make_request(3, url=make_url("2025-01-01")),
        make_request(4, success=False, delivery_date=DAY),
        make_request(5, 2, url=make_url("")),
    ]
    endpoints = [
        {"endpoint_id": 1, "parser_fn": FLOW.parser},
        {"endpoint_id": 2, "parser_fn": PRICE.parser},
    ]
    assert rows(
        answer(monitoring.request_coverage, api_request_log=log, api_endpoint=endpoints)
    ) == [
        (False, None, 1, None, None),
        (True, "UK", 3, "2025-06-02", "2025-13-45"),
        (None, "UK", 1, "2025-01-01", "2025-01-01"),
    ]


@pytest.mark.parametrize("unresolved_only", [False, True])
def test_response_audit_returns_deduplicated_responses_for_logged_requests(
    answer, unresolved_only
):
    responses = [
        (1, None, None, "timed out", MIDNIGHT),
        (2, 500, "", None, None),
        (3, 200, "{}", None, None),
    ]
    log = [make_request(1, None), make_request(2, 77, success=False), make_request(4)]
    result_df = answer(
        monitoring.response_audit,
        unresolved_only,
        api_request_log=log,
        http_response=2 * responses,
    )
    expected = [
        (1, None, True, None, None, "timed out", MIDNIGHT),
        (2, 77, False, 500, "", None, None),
    ]
    assert rows(result_df) == (expected[:1] if unresolved_only else expected)
