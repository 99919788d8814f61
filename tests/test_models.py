"""Tests that the models outperform their baselines on held-out days without data leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from tests.support.builders import HOUR, parse_utc, header
from tests.support.results import assert_results_equal, rows, run_statement
from wattledger.models import backtest, forecasts
from wattledger.operators.latest import current_prices
from wattledger.queries import market
from wattledger.sources.tables import TableFolder

CUTOFF = date(2025, 10, 22)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    ("query", "held_out", "lowest", "error_ratio"),
    [
        (market.price_forecast, "held_out_prices", -np.inf, 0.9),
        (market.volume_forecast, "held_out_volumes", 0, 0.6),
    ],
)
def test_value_forecasts(
    spark, data_dir, sample_dir, query, held_out, lowest, error_ratio
):
    result_df = query(spark, data_dir)
    assert_results_equal(result_df.drop("forecast"), run_statement(data_dir, held_out))
    pdf = to_pandas(result_df)[["actual", "naive", "forecast"]].astype(float)
    assert np.isfinite(pdf.forecast).all() and pdf.forecast.min() >= lowest
    if data_dir == sample_dir:
        assert (pdf.forecast - pdf.actual).abs().mean() < error_ratio * (
            pdf.naive - pdf.actual
        ).abs().mean()


def test_negative_price_risk(spark, data_dir, sample_dir):
    result_df = market.negative_price_risk(spark, data_dir)
    assert_results_equal(
        result_df.drop("probability"), run_statement(data_dir, "held_out_negatives")
    )
    pdf = to_pandas(result_df)
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample_dir:
        negative_price_count = pdf.is_negative.sum()
        mean_rank_excess = (
            pdf.probability.rank()[pdf.is_negative].mean()
            - (negative_price_count + 1) / 2
        )
        assert mean_rank_excess / (len(pdf) - negative_price_count) > 0.9


def test_split_risk(spark, data_dir, sample_dir):
    result_df = market.congestion_forecast(spark, data_dir)
    assert_results_equal(
        result_df.drop("probability"), run_statement(data_dir, "held_out_splits")
    )
    pdf = to_pandas(result_df)
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample_dir:
        ((base_rate,),) = rows(run_statement(data_dir, "earlier_split_share"))
        assert ((pdf.probability - pdf.is_split) ** 2).mean() < 0.9 * (
            (base_rate - pdf.is_split) ** 2
        ).mean()


@pytest.mark.parametrize(
    "predict",
    [
        lambda prices_df, _: forecasts.forecast_values(prices_df, "price", CUTOFF).drop(
            "actual"
        ),
        lambda prices_df, _: forecasts.negative_price_risk(prices_df, CUTOFF).drop(
            "is_negative"
        ),
        lambda prices_df, links_df: forecasts.price_split_risk(
            prices_df, links_df, CUTOFF
        ).drop("is_split"),
    ],
    ids=["price", "negative", "split"],
)
def test_predictions_do_not_use_same_day_or_future_data(spark, awkward_dir, predict):
    prices_df = current_prices(TableFolder(spark, awkward_dir))
    links_df = market.link_utilisation(spark, awkward_dir)
    expected_df = predict(prices_df, links_df)
    (first_date,) = expected_df.agg(F.min("delivery_date")).first()
    is_first_day = col("delivery_date") == first_date
    is_held_out = col("delivery_date") >= first_date
    perturbed_df = prices_df.withColumn(
        "price", when(is_held_out, -length("area_code")).otherwise(col("price"))
    )
    assert_results_equal(
        predict(perturbed_df, links_df.where(~is_held_out)).where(is_first_day),
        expected_df.where(is_first_day),
    )


def test_forecasts_handle_missing_history_before_cutoff(spark, awkward_dir):
    prices_df = current_prices(TableFolder(spark, awkward_dir)).where(
        col("delivery_date") >= CUTOFF
    )
    assert np.isfinite(
        to_pandas(forecasts.forecast_values(prices_df, "price", CUTOFF)).forecast
    ).all()
    assert set(
        to_pandas(forecasts.negative_price_risk(prices_df, CUTOFF)).probability
    ) == {0.5}


def test_risk_is_near_zero_without_negative_price_history(spark, awkward_dir):
    prices_df = current_prices(TableFolder(spark, awkward_dir)).withColumn(
        "price", F.abs("price")
    )
    assert (
        to_pandas(forecasts.negative_price_risk(prices_df, CUTOFF))
        .probability.between(0, 0.01)
        .all()
    )


def test_extreme_prices_yield_valid_probabilities(spark, awkward_dir):
    prices_df = current_prices(TableFolder(spark, awkward_dir)).withColumn(
        "price", col("price") * 10**9
    )
    assert (
        to_pandas(forecasts.negative_price_risk(prices_df, CUTOFF))
        .probability.between(0, 1)
        .all()
    )


def test_shape_clusters(spark, data_dir, sample_dir):
    expected = rows(run_statement(data_dir, "daily_curves"))
    actual = rows(market.price_shape_clusters(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]

    shapes = np.array([row[3] for row in expected])
    shapes = (shapes - shapes.mean(axis=1, keepdims=True)) / shapes.std(
        axis=1, keepdims=True
    )
    clusters, labels = np.unique([row[3] for row in actual], return_inverse=True)
    centroids = np.array(
        [shapes[labels == label].mean(axis=0) for label in range(len(clusters))]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    actual_distances = np.array([row[4] for row in actual])
    assert set(clusters) <= {0, 1, 2, 3}
    assert np.allclose(actual_distances, distances[np.arange(len(labels)), labels])
    assert np.mean(actual_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    if data_dir == sample_dir:
        assert (actual_distances**2).sum() <= 0.6 * (
            (shapes - shapes.mean(axis=0)) ** 2
        ).sum()


def test_backtest_selects_best_model_per_market(spark, data_dir, sample_dir):
    scores = to_pandas(market.forecast_backtest(spark, data_dir))
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("backtest_*"))
    assert np.isfinite(scores.mae).all()
    assert (scores.groupby(["market", "week_start"]).model.nunique() == 5).all()
    assert (scores[scores.is_chosen].groupby("market").model.nunique() == 1).all()
    best_mae = scores.groupby("market").overall_mae.transform("min")
    assert (scores.overall_mae == best_mae)[scores.is_chosen].all()
    if data_dir == sample_dir:
        errors = (scores.mae * scores.periods).groupby(scores.model).sum()
        assert errors["calendar"] < errors["autoregression"] < errors["yesterday"]


def test_backtest_uses_point_in_time_data(folder_of):
    """With prices rising by 1 a day for five weeks, late corrections change the actuals but not the forecasts."""
    monday = date(2025, 6, 2)

    def compute_weekly_mae(corrected_days: range) -> pd.DataFrame:
        loads = [(day, day, -15 * HOUR) for day in range(35)] + [
            (day, day + 500, 999 * HOUR) for day in corrected_days
        ]
        tables = {"da_batch": [], "da_price_hourly": [], "api_request_log": []}
        for batch_id, (day, price, processing_offset) in enumerate(loads):
            midnight = parse_utc(monday.isoformat()) + timedelta(days=day)
            log_row = {
                "request_id": batch_id,
                "batch_id": batch_id,
                "success": True,
                "processed_at": midnight + processing_offset,
            }
            tables["api_request_log"].append(log_row)
            tables["da_batch"].append(header(batch_id, day=midnight.date()))
            tables["da_price_hourly"] += [
                (batch_id, midnight + n * HOUR, None, "UK", 100 + price)
                for n in range(20)
            ]
        scores = to_pandas(backtest.weekly_scores(folder_of(**tables)))
        return scores.pivot(index="week_start", columns="model", values="mae")

    original_mae = compute_weekly_mae(range(0))
    corrected_mae = compute_weekly_mae(range(14, 21))
    assert list(original_mae.index) == [
        monday + timedelta(weeks=week) for week in range(1, 5)
    ]
    assert (original_mae.yesterday == 1).all()
    assert (original_mae.autoregression < original_mae.like_days).all()
    corrected_week = monday + timedelta(weeks=2)
    assert (corrected_mae.loc[corrected_week] > 490).all()
    assert np.allclose(
        corrected_mae.drop(corrected_week), original_mae.drop(corrected_week)
    )
