"""Small-scale tests for the mechanisms that bound memory use and shuffle size on large tables."""

import re
from datetime import timedelta

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, input_file_name, lit, sin, when

from tests.support.builders import DAY, header, hour
from tests.support.results import get_physical_plan, rows, values
from wattledger.feeds import PRICE
from wattledger.models import features
from wattledger.models.linear import fit_ridge_regression
from wattledger.operators import pruning, restatement, spreading
from wattledger.operators.views import FEED_VIEWS
from wattledger.plans import exporting, fetching, history
from wattledger.plans.monitoring import report_table
from wattledger.queries import audits, market, serving
from wattledger.sources.tables import REQUEST_LOG
from wattledger.streaming import loading


def test_capacities_are_not_broadcast_despite_small_file_size(answer):
    capacity_df = answer(
        serving.latest_da_capacity,
        da_batch=[header(1, "capacity"), header(2, "capacity")],
        da_capacity_hourly=[
            hour(batch_id, 0, "UK", batch_id, "UK", 5) for batch_id in (1, 2)
        ],
    )
    assert "Broadcast" not in get_physical_plan(capacity_df)
    assert rows(capacity_df, "no2_to_uk_mwh", "uk_to_no2_mwh") == [(2, 5)]


@pytest.fixture
def many(spark, monkeypatch) -> int:
    """Set ROWS_PER_TASK to 2 and return a row count that needs more tasks than Spark's default parallelism."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2)
    return 2 * (spark.sparkContext.defaultParallelism + 10)


def get_max_shuffle_partitions(df: DataFrame, first_key: str) -> int:
    """Return the largest partition count among shuffles on the given leading key that AQE cannot coalesce."""
    counts = re.findall(
        rf"hashpartitioning\({first_key}#.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )
    return max(map(int, counts), default=0)


def make_one_price_per_market(num_markets: int) -> dict[str, list]:
    return {
        "da_batch": [header(i, market=f"M{i}") for i in range(num_markets)],
        "da_price_hourly": [hour(i, 0, "UK", i) for i in range(num_markets)],
    }


def test_regression_matches_spark_ml_without_caching_training_data(spark, monkeypatch):
    feature_columns = {"wave": sin("id"), "saw": col("id") % 7, "flat": lit(2.0)}
    training_df = (
        spark.range(300)
        .withColumns(feature_columns)
        .withColumn("label", 3 * col("wave") - col("saw") + cos("id"))
    )
    assembled_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(training_df)
    expected_df = (
        LinearRegression(solver="normal", regParam=0.3)
        .fit(assembled_df)
        .transform(assembled_df)
    )
    monkeypatch.setattr(
        type(training_df), "persist", lambda *_: pytest.fail("the examples were cached")
    )
    prediction = fit_ridge_regression(
        training_df, col("label"), feature_columns, ridge=0.3
    )
    assert (
        expected_df.agg(F.max(F.abs(prediction - col("prediction")))).first()[0] < 1e-9
    )
    assert training_df.select(
        fit_ridge_regression(training_df, lit(0.1), feature_columns)
    ).first()[0] == pytest.approx(0.1)


def test_forecast_window_partitions_scale_with_row_count(answer, many):
    forecast_df = answer(market.price_forecast, DAY, **make_one_price_per_market(many))
    assert get_max_shuffle_partitions(forecast_df, "market") == many // 2


def test_large_backfill_writes_request_log_in_parallel(warehouse_of, many):
    warehouse = warehouse_of(api_endpoint=[(1, "FLOWS")])
    queued_df = fetching.queue_backfill(
        warehouse, lit(True), DAY, DAY + timedelta(days=many - 1)
    )
    assert rows(queued_df, "request_id", "target_date") == [
        (1 + day, DAY + timedelta(days=day)) for day in range(many)
    ]
    rows_per_file_df = (
        warehouse.read(REQUEST_LOG)
        .select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) <= 3


def test_hourly_grid_partitions_scale_with_row_count(answer, many):
    grid_df = answer(market.hourly_price_series, **make_one_price_per_market(many))
    assert get_max_shuffle_partitions(grid_df, "market") == many // 2
    assert grid_df.count() == 24 * many


def test_previous_day_join_does_not_reshuffle_series(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    days = [DAY + timedelta(days=i) for i in range(3)]
    series_df = spark.createDataFrame(
        [(name, day) for name in "MN" for day in days], ["market", "delivery_date"]
    )
    daily_df = spark.createDataFrame(
        [("M", days[0], 0.5), ("M", None, 0.7)], ["market", "delivery_date", "load"]
    )
    joined_df = features.with_previous_day(
        series_df.repartition("market"), daily_df, ["market"]
    )
    assert not re.search(
        r"hashpartitioning\(.*delivery_date", get_physical_plan(joined_df)
    )
    assert joined_df.count() == 6
    assert rows(joined_df.dropna(), "market", "delivery_date", "load") == [
        ("M", days[1], 0.5)
    ]


def test_price_revision_partitions_scale_with_row_count(answer, many):
    tables = make_one_price_per_market(many) | {
        "da_batch": [header(i) for i in range(many)]
    }
    revisions_df = answer(market.price_revisions, **tables)
    assert get_max_shuffle_partitions(revisions_df, "batch_id") == many // 2
    assert rows(revisions_df, "old_price", "new_price") == [
        (i, i + 1) for i in range(many - 1)
    ]


def test_price_spike_partitions_scale_with_row_count(answer, many):
    spikes_df = answer(market.price_spikes, 2, **make_one_price_per_market(many))
    assert get_max_shuffle_partitions(spikes_df, "batch_id") == many // 2
    assert rows(spikes_df, "place", "price") == [(1, many - 1), (2, many - 2)]


def test_energy_balance_partitions_scale_with_row_count(answer, many):
    balance_df = answer(
        market.area_energy_balance,
        da_batch=[header(1, "flow", delivery_area="UK"), header(2, "volume")],
        da_flow_hourly=[hour(1, i, "NO2", 3, 1) for i in range(many)],
        da_vol_hourly=[hour(2, i, "UK", 7, 4) for i in range(many)],
    )
    assert get_max_shuffle_partitions(balance_df, "partner_id") == 3 * many // 2
    assert rows(
        balance_df, "periods", "net_bought_mwh", "net_import_mwh", "max_gap"
    ) == [(many, 3 * many, 2 * many, 1)]


def test_flow_mirror_audit_partitions_scale_with_row_count(answer, many):
    flow_reports = [(1, "NO2", 3, 1), (2, "UK", 1, 5)]
    audit_df = answer(
        audits.flow_mirror_audit,
        da_batch=[
            header(1, "flow", delivery_area="UK"),
            header(2, "flow", delivery_area="NO2"),
        ],
        da_flow_hourly=[
            hour(batch_id, i, *report)
            for batch_id, *report in flow_reports
            for i in range(many)
        ],
    )
    assert get_max_shuffle_partitions(audit_df, "market") == many
    assert rows(audit_df, "periods", "mismatches", "max_gap") == [(many, many, 2)]


def test_concurrent_view_exports_do_not_broadcast(folder_of, tmp_path, monkeypatch):
    exported_views = []
    monkeypatch.setattr(
        exporting, "write_export", lambda view, *_: exported_views.append(view)
    )
    exporting.export_views(
        folder_of(**make_one_price_per_market(2)), FEED_VIEWS, str(tmp_path)
    ).raise_failures()
    assert ["Broadcast" in get_physical_plan(view) for view in exported_views] == [
        False
    ] * len(FEED_VIEWS)


@pytest.mark.parametrize(
    ("limit", "estimate", "join"),
    [(1, "-1", "BroadcastHashJoin"), (0, "10m", "SortMergeJoin")],
)
def test_join_strategy_depends_on_replaced_day_count(
    spark, warehouse_of, settings, monkeypatch, limit, estimate, join
):
    warehouse = warehouse_of()
    table = loading.build_serving_table()
    columns = ["market", "delivery_date", "uk_gbp"]
    warehouse.rewrite(
        table, spark.createDataFrame([("M", DAY, 1), ("N", DAY, 2)], columns)
    )
    warehouse.replace(table, spark.createDataFrame([("M", DAY, 3)], columns))
    settings({"spark.sql.autoBroadcastJoinThreshold": estimate})
    monkeypatch.setattr("wattledger.sources.warehouse._MAX_BROADCAST_KEYS", limit)
    assert join in get_physical_plan(warehouse.read(table))
    assert rows(warehouse.read(table), "market", "uk_gbp") == [("M", 3), ("N", 2)]


def test_prunes_unselected_batches_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(pruning, "_MAX_BROADCAST_KEYS", 10)
    periods_df = spark.range(-200, 200).toDF("batch_id")
    selected_df = periods_df.where("batch_id % 3 = 0")
    monkeypatch.setattr(pruning, "_MAX_BROADCAST_MASKS", 10)
    assert rows(
        pruning.select_batches(selected_df).thin_out(periods_df), "batch_id"
    ) == rows(selected_df, "batch_id")
    monkeypatch.setattr(pruning, "_MAX_BROADCAST_MASKS", 2)
    fallback_df = pruning.select_batches(selected_df).thin_out(periods_df)
    assert "Broadcast" not in get_physical_plan(fallback_df)
    assert selected_df.subtract(fallback_df).isEmpty()


def test_report_diff_partitions_scale_with_row_count(spark, many):
    days_df = spark.range(many).select(
        col("id").alias("market"), lit(DAY).alias("delivery_date")
    )
    old_df = report_table().conform(days_df)
    new_df = report_table().conform(
        days_df.withColumn("uk_gbp", when(col("market") == 1, 5))
    )
    diff_df = restatement.differing_days(old_df, new_df)
    assert get_max_shuffle_partitions(diff_df, "market") >= many
    assert rows(
        restatement.build_corrections(diff_df), "market", "measure", "new_value"
    ) == [("1", "uk_gbp", 5)]


def test_area_state_backfill_does_not_shuffle_by_area(
    warehouse_of, settings, monkeypatch
):
    # Synthetic response body.
    raw_body = '{"areaStates": [{"state": "Final", "areas": ["UK", 7]}, {"state": "Late", "areas": ["UK"]}]}'
    warehouse = warehouse_of(
        da_batch=[header(1, raw=raw_body)],
        da_price_hourly=[hour(1, 0, "UK", 1), hour(1, 0, "NO2", 2)],
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    captured_writes = []
    monkeypatch.setattr(
        warehouse,
        "rewrite",
        lambda _, df: captured_writes.append((get_physical_plan(df), df.toArrow())),
    )
    history.backfill_area_states(warehouse, [PRICE])
    [(plan, rewritten)] = captured_writes
    assert not re.search(r"hashpartitioning\(.*area_code", plan)
    assert rows(rewritten, "area_code", "area_state") == [
        ("NO2", None),
        ("UK", "Final"),
    ]


def test_price_blocks_are_aggregated_within_batch_partitions(answer, many):
    blocks_df = answer(market.price_blocks, **make_one_price_per_market(many))
    assert get_max_shuffle_partitions(blocks_df, "batch_id") == many // 2
    assert not re.search(r"hashpartitioning\(.*area_code", get_physical_plan(blocks_df))
    assert sorted(values(blocks_df.where("block_name = 'Base'"), "avg_price")) == list(
        range(many)
    )
