"""Tests for alerts, outbox messages, report publishing and the daily cycle."""

from datetime import date, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support.builders import (
    DAY,
    parse_utc,
    make_body,
    header,
    hour,
    make_pending_requests,
)
from tests.support.results import assert_results_equal, rows, run_statement, values
from tests.support.storage import corrupt_other_days
from wattledger.feeds import FLOW, PRICE, STANDARD_FEEDS
from wattledger.operators import restatement
from wattledger.operators.health import Rules, request_issues
from wattledger.operators.views import Layout
from wattledger.plans.drills import simulate_crash_before_write
from wattledger.plans.monitoring import (
    CORRECTIONS,
    check_health,
    publish_report,
    report_table,
    restate_report,
    run_daily_cycle,
    write_outbox,
)
from wattledger.queries.monitoring import daily_alerts
from wattledger.queries.workspace import create_workspace
from wattledger.sources.tables import ALERTS, BATCHES, ENDPOINTS, OUTBOX, REQUEST_LOG

RUN_DAY = DAY - timedelta(days=1)
ENDPOINT = {
    "endpoint_id": 1,
    "code": "E",
    "market": "M",
    "parser_fn": "parse_da_price",
    "is_active": True,
}


def make_successful_requests(ids: range, day=RUN_DAY, **overrides) -> list[dict]:
    timestamp = parse_utc(f"{day}T09:05")
    defaults = {
        "endpoint_id": 1,
        "requested_at": timestamp,
        "processed_at": timestamp,
        "success": True,
        "record_count": 24,
    }
    return [{"request_id": request_id, **defaults, **overrides} for request_id in ids]


def test_daily_alerts_for_full_log(spark, data_dir):
    alerts_df = daily_alerts(spark, data_dir)
    assert_results_equal(
        alerts_df.drop("alert_id"), run_statement(data_dir, "unhealthy_days")
    )
    assert values(alerts_df, "alert_id") == list(range(1, alerts_df.count() + 1))


@pytest.mark.parametrize(
    ("good", "failed", "issues"),
    [(6, 0, []), (6, 1, []), (5, 0, [[]]), (5, 1, [["1: parser‐error (no detail)"]])],
)
def test_healthy_day_requires_six_successful_loads(warehouse_of, good, failed, issues):
    log = make_successful_requests(range(good)) + make_successful_requests(
        range(10, 10 + failed), success=False, record_count=None
    )
    warehouse = warehouse_of(api_endpoint=[ENDPOINT], api_request_log=log)
    check_health(warehouse)
    assert values(warehouse.read(ALERTS), "issues") == issues


@pytest.mark.parametrize(
    ("real_day_length", "flagged"), [(False, [1, 2, 3]), (True, [3, 4])]
)
def test_record_count_check_supports_dst_aware_day_length(
    folder_of, real_day_length, flagged
):
    loads = [
        (None, 24),
        (date(2025, 3, 30), 46),
        (date(2025, 10, 26), 25),
        (DAY, 25),
        (date(2025, 10, 26), 24),
    ]
    (base_request,) = make_successful_requests(range(1))
    log = [
        base_request | {"request_id": n, "delivery_date": day, "record_count": count}
        for n, (day, count) in enumerate(loads)
    ]
    issues_df = request_issues(
        folder_of(api_request_log=log).read(REQUEST_LOG),
        Rules(real_day_length=real_day_length),
    )
    assert values(issues_df, "request_id") == flagged


def test_rechecking_day_replaces_its_alerts_and_outbox_message(spark, warehouse_of):
    log = make_successful_requests(range(5)) + make_successful_requests(
        range(10, 12), DAY
    )
    warehouse = warehouse_of(api_endpoint=[ENDPOINT], api_request_log=log)
    check_health(warehouse)
    first_alerts = rows(warehouse.read(ALERTS))
    check_health(warehouse)
    assert rows(warehouse.read(ALERTS)) == first_alerts
    write_outbox(warehouse)
    assert rows(warehouse.read(OUTBOX), "run_date", "outcome") == [
        (RUN_DAY, "silent"),
        (DAY, "silent"),
    ]

    warehouse.append(
        REQUEST_LOG,
        spark.createDataFrame(make_successful_requests(range(5, 6)), REQUEST_LOG.ddl),
    )
    check_health(warehouse, RUN_DAY, RUN_DAY)
    write_outbox(warehouse, RUN_DAY, RUN_DAY)
    assert rows(warehouse.read(ALERTS), "alert_date", "alert_id") == [(DAY, 2)]
    assert rows(warehouse.read(OUTBOX), "run_date", "outcome") == [
        (RUN_DAY, "success"),
        (DAY, "silent"),
    ]


@pytest.mark.parametrize("is_active", [True, False])
def test_missed_fetch_run_alerts_only_for_active_markets(warehouse_of, is_active):
    endpoint = ENDPOINT | {"is_active": is_active}
    warehouse = warehouse_of(
        api_endpoint=[endpoint], api_request_log=make_successful_requests(range(6))
    )
    check_health(warehouse, DAY, DAY)
    assert warehouse.read(ALERTS).isEmpty()
    check_health(warehouse, DAY, DAY, Rules(watch_active=True))
    assert rows(warehouse.read(ALERTS), "alert_date", "total_logged") == (
        [(DAY, 0)] if is_active else []
    )


def test_single_day_health_check_matches_full_check(spark, sample_dir):
    warehouse = create_workspace(spark, sample_dir, REQUEST_LOG, ENDPOINTS)
    check_health(warehouse, "2025-11-02", "2025-11-02")
    expected_df = (
        daily_alerts(spark, sample_dir)
        .where("alert_date = '2025-11-02'")
        .drop("alert_id")
    )
    assert not expected_df.isEmpty()
    assert_results_equal(
        warehouse.read(ALERTS).drop("alert_id", "created_at"), expected_df
    )


def test_health_check_prunes_log_partitions(spark, warehouse_of):
    warehouse = warehouse_of(api_endpoint=[ENDPOINT])
    days = [DAY + timedelta(days=offset) for offset in (-9, -5, 0, 7)]
    for request_id, day in enumerate(days):
        warehouse.replace(
            REQUEST_LOG,
            spark.createDataFrame(
                make_successful_requests([request_id], day), REQUEST_LOG.ddl
            ),
        )
    check_health(warehouse, days[0], days[0])
    assert corrupt_other_days(warehouse, REQUEST_LOG, DAY) == 3
    check_health(warehouse, RUN_DAY, DAY)
    assert rows(warehouse.read(ALERTS), "alert_date", "total_logged") == [
        (days[0], 1),
        (RUN_DAY, 0),
        (DAY, 1),
    ]


def test_digest_numbers_issues_across_alerts(warehouse_of):
    alert = {"market": "M", "alert_date": RUN_DAY}
    alerts = [
        alert | {"alert_id": 10, "issues": ["b", None]},
        alert | {"alert_id": 9, "issues": ["b"]},
    ]
    warehouse = warehouse_of(api_daily_alerts=alerts)
    write_outbox(warehouse)
    assert rows(warehouse.read(OUTBOX), "subject", "body") == [
        (
            "[ALERT] API Daily Issues for 2025-06-01",
            "The following issues were logged on 2025-06-01:\n\n1. b\n2. b\n3. None",
        )
    ]


def test_republishing_overwrites_only_target_day(spark, warehouse_of):
    warehouse = warehouse_of(
        api_endpoint=[ENDPOINT],
        api_request_log=make_successful_requests(range(1))
        + make_successful_requests(range(1, 2), DAY),
        da_batch=[header(1), header(2, day=DAY + timedelta(days=1))],
        da_price_hourly=[hour(1, 0, "UK", 1), hour(2, 24, "UK", 2)],
    )
    for day in (RUN_DAY, DAY, DAY):
        publish_report(warehouse, day, day)
    published = values(warehouse.read(report_table()), "delivery_start")
    assert published == ["2025-06-02 00:00:00+00:00", "2025-06-03 00:00:00+00:00"]

    warehouse.append(BATCHES, spark.createDataFrame([header(3)], BATCHES.ddl))
    publish_report(warehouse, RUN_DAY, RUN_DAY)
    assert values(warehouse.read(report_table()), "delivery_date") == ["2025-06-03"]


def test_restatement_rewrites_only_changed_days_in_delivery_order(spark, warehouse_of):
    warehouse = warehouse_of(
        api_endpoint=[ENDPOINT],
        api_request_log=make_successful_requests(range(1))
        + make_successful_requests(range(1, 2), DAY),
        da_batch=[header(1), header(2, day=DAY + timedelta(days=1))],
        da_price_hourly=[
            hour(1, 0, "UK", 1),
            hour(1, 1, "UK", 2),
            hour(1, 2, "UK", 3),
            hour(2, 24, "UK", 4),
        ]
        + [hour(3, 2, "UK", 5), hour(3, 1, "UK", 2), hour(3, 23, "UK", 6)]
        + [hour(3, hour_index, "X", 1) for hour_index in range(22, 2, -1)],
    )
    publish_report(warehouse)
    files_before = set(warehouse.read(report_table()).inputFiles())
    warehouse.append(BATCHES, spark.createDataFrame([header(3)], BATCHES.ddl))

    assert simulate_crash_before_write(report_table(), restate_report, warehouse)
    change_cols = "row_change", "row_no", "old_value", "new_value"
    expected = [
        ("added", 23, None, 6),
        ("changed", 2, 3, 5),
        ("removed", None, 1, None),
    ]
    assert rows(restate_report(warehouse), *change_cols) == expected
    assert restate_report(warehouse).isEmpty()
    assert rows(warehouse.read(CORRECTIONS), *change_cols) == expected

    (new_file,) = set(warehouse.read(report_table()).inputFiles()) - files_before
    starts = pq.read_table(new_file)["delivery_start"].drop_null().to_pylist()
    assert starts == [
        f"2025-06-02 {hour_index:02d}:00:00+00:00" for hour_index in range(1, 24)
    ]


def test_restatement_compares_only_days_with_changed_loads(spark, warehouse_of):
    def make_edge_case_rows(batch_id: int) -> list[tuple]:
        _, start, end = hour(batch_id, 0)
        return [
            (batch_id, *bounds, "UK", batch_id)
            for bounds in [(start, end), (start, end), (start, None), (None, None)]
        ]

    warehouse = warehouse_of(
        api_endpoint=[ENDPOINT],
        api_request_log=make_successful_requests(range(1))
        + make_successful_requests(range(1, 2), DAY),
        da_batch=[
            header(1),
            header(1),
            header(None),
            header(2, day=DAY + timedelta(days=1)),
        ],
        da_price_hourly=[
            row for batch_id in (1, 2, 3) for row in make_edge_case_rows(batch_id)
        ],
    )
    publish_report(warehouse)
    late_batches = [header(3), header(3), header(4, market=None), header(5, day=None)]
    warehouse.append(BATCHES, spark.createDataFrame(late_batches, BATCHES.ddl))
    for expected in [[(1, 1, 3), (2, 1, 3), (3, 1, 3)], []]:
        with patch.object(
            restatement, "differing_days", wraps=restatement.differing_days
        ) as differing_days_spy:
            assert (
                rows(restate_report(warehouse), "row_no", "old_value", "new_value")
                == expected
            )
        for compared_df in differing_days_spy.call_args.args:
            assert values(compared_df, "delivery_date") == [DAY.isoformat()] * len(
                expected
            )


def test_restatement_detects_changes_without_new_loads(spark, warehouse_of):
    warehouse = warehouse_of(
        api_endpoint=[ENDPOINT],
        api_request_log=make_successful_requests(range(1)),
        da_batch=[header(1)],
        da_price_hourly=[hour(1, 0, "UK", 1)],
    )
    table = report_table()
    change_cols = ("row_change", "old_value", "new_value")
    assert rows(restate_report(warehouse), *change_cols) == [("added", None, 1)]

    warehouse.replace(table, warehouse.read(table).withColumn("uk_gbp", lit(9)))
    assert rows(restate_report(warehouse), *change_cols) == [("changed", 9, 1)]

    assert restate_report(warehouse, layout=Layout(zone="Europe/Berlin")).isEmpty()
    assert values(warehouse.read(table), "time_window_gmt") == ["02:00 - 03:00"]

    warehouse.append(
        ALERTS, spark.createDataFrame([("M", RUN_DAY)], ["market", "alert_date"])
    )
    assert rows(restate_report(warehouse), *change_cols) == [("removed", 1, None)]
    assert warehouse.read(table).isEmpty()


def make_daily_responses(price_body) -> dict:
    bodies = [
        (feed, price_body if feed is PRICE else make_body(feed, hours=24))
        for feed in (*STANDARD_FEEDS, FLOW)
    ]
    return make_pending_requests(
        dict(enumerate(bodies)), requested_at=parse_utc(f"{RUN_DAY}T09:05")
    )


@pytest.mark.parametrize(
    ("hours", "outcome", "counts"),
    [(24, "success", [6, 0, 1, 24]), (23, "alert", [6, 1, 1, 0])],
)
def test_daily_cycle_is_idempotent(warehouse_of, hours, outcome, counts):
    warehouse = warehouse_of(**make_daily_responses(make_body(PRICE, hours)))
    for _ in range(2):
        assert rows(
            run_daily_cycle(warehouse, RUN_DAY), "outcome", "published_rows"
        ) == [(outcome, counts[-1])]
        assert [
            warehouse.read(table).count()
            for table in (BATCHES, ALERTS, OUTBOX, report_table())
        ] == counts


def test_no_success_message_when_report_write_fails(warehouse_of):
    warehouse = warehouse_of(**make_daily_responses(make_body(PRICE, 24)))
    assert simulate_crash_before_write(
        report_table(),
        lambda failing_warehouse: run_daily_cycle(failing_warehouse, RUN_DAY),
        warehouse,
    )
    assert warehouse.read(OUTBOX).isEmpty()
