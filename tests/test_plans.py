"""Tests for the physical plan properties that determine query scalability."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.support.builders import HOUR, parse_utc
from tests.support.results import get_physical_plan
from wattledger.operators import ordered
from wattledger.operators.pruning import covering_ranges
from wattledger.queries.catalog import all_queries
from wattledger.queries.statements import load_all_statements

QUERIES = all_queries()
READ_ONLY = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("audits", "bodies", "serving", "market"))
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_scan(plan: str, table: str) -> str:
    (scan,) = (block for block in plan.split("\n\n") if f"/{table}.parquet]" in block)
    return scan


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cross_join_single_partition_or_row_udf(
    spark, awkward_dir, settings, name
):
    settings(NO_BROADCAST)
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
    # The only broadcast that bypasses Spark's size check is a single day's batches, which are counted first.
    assert "BroadcastExchange" not in plan or name == "combined_for_date"


def test_filter_on_parsed_column_does_not_reparse_json(spark, awkward_dir):
    headers_df = QUERIES["price_batches"](spark, awkward_dir).where(
        col("market") == "M"
    )
    assert get_physical_plan(headers_df).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    ["payload_validation", "payload_preview", "published_block_audit", "response_scan"],
)
def test_body_is_parsed_and_hashed_once(spark, awkward_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert (
        plan.count("parseJson"),
        plan.count("xxhash64"),
        plan.count("read_unusual("),
    ) == (1, 1, 1)


def test_pending_requests_prunes_content_column_and_pushes_down_filter(
    spark, awkward_dir
):
    plan = get_physical_plan(QUERIES["pending_requests"](spark, awkward_dir))
    assert "content" not in find_scan(plan, "http_response")
    assert "IsNull(processed_at)" in find_scan(plan, "api_request_log")


@pytest.mark.parametrize("table", ["price", "idx_price", "vol", "capacity", "flow"])
def test_single_day_query_pushes_down_batch_id_ranges(spark, awkward_dir, table):
    plan = get_physical_plan(QUERIES["combined_for_date"](spark, awkward_dir))
    assert "GreaterThanOrEqual(batch_id," in find_scan(plan, f"da_{table}_hourly")


def test_covering_ranges_split_at_largest_gaps():
    ranges = [(90, 95), (1, 2), (4, 4), (50, 60), (61, 70)]
    assert covering_ranges(ranges, 1) == [(1, 95)]
    assert covering_ranges(ranges, 3) == [(1, 4), (50, 70), (90, 95)]
    assert covering_ranges(ranges, 9) == sorted(ranges)


@pytest.mark.parametrize(
    "name",
    ["alert_issues", "endpoint_outages", "endpoint_reliability", "price_revisions"],
)
def test_windows_over_skew_prone_keys_use_blocks(spark, awkward_dir, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )
    assert windows and all("_block" in window for window in windows)


def test_skewed_endpoint_window_carries_over_one_row_per_day(answer):
    log_rows = [
        (i, 1, parse_utc("2025-06-01") + i * HOUR / 50) for i in range(3 * 24 * 50)
    ]
    with patch.object(
        ordered, "join_null_safe", wraps=ordered.join_null_safe
    ) as join_spy:
        assert answer(
            QUERIES["endpoint_outages"], api_request_log=log_rows
        ).first().requests == len(log_rows)
    _, carryover_df, _ = join_spy.call_args.args
    assert carryover_df.count() == 3


def test_top_prices_are_limited_before_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["price_spikes"](spark, awkward_dir)
    )
