"""Market analysis and forecasts."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics import (
    correlation,
    cross_feed,
    network,
    price_history,
    price_series,
    price_summaries,
)
from wattledger.analytics.storage import Battery, compute_arbitrage_profits
from wattledger.feeds import CAPACITY, FLOW, PRICE, VOLUME, Feed
from wattledger.functions.clock import Day, parse_day
from wattledger.models import backtest, forecasts, shapes
from wattledger.operators.latest import current_prices, current_values, feed_batches
from wattledger.sources.tables import REQUEST_LOG
from wattledger.sources.warehouse import open_tables

# Train/test split: models are trained on earlier delivery dates and tested from this date onwards.
FIRST_TEST_DAY = "2025-10-22"


def _read_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_prices(open_tables(spark, data_dir))


def _history(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return feed_batches(tables, feed), tables.read(feed.period_table)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that were added, removed or changed by a re-fetch."""
    return price_history.price_revisions(*_history(spark, data_dir, PRICE))


def prices_as_of(
    spark: SparkSession, data_dir: str, cutoff: time = time(12)
) -> DataFrame:
    """Return prices as of a UTC cutoff time on the day before delivery, alongside their current values."""
    request_log_df = open_tables(spark, data_dir).read(REQUEST_LOG)
    return price_history.get_prices_as_of(
        *_history(spark, data_dir, PRICE), request_log_df, cutoff
    )


def hourly_price_series(
    spark: SparkSession, data_dir: str, max_age_hours: int = 6
) -> DataFrame:
    """Resample prices of any period length to an hourly series, filling short gaps."""
    return price_series.resample_hourly(
        _read_current_prices(spark, data_dir), max_age_hours
    )


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive negative-price periods in each area."""
    return price_series.find_negative_episodes(_read_current_prices(spark, data_dir))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing seven-day price level and volatility per area."""
    return price_series.compute_rolling_stats(open_tables(spark, data_dir))


def price_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Detect prices that are outliers for their area and hour of day."""
    return price_series.detect_anomalies(
        _read_current_prices(spark, data_dir), threshold
    )


def price_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily base, peak and other block prices per area."""
    return price_summaries.compute_block_prices(open_tables(spark, data_dir))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices by market, area and month, with subtotals, for dashboards."""
    return price_summaries.compute_monthly_rollup(open_tables(spark, data_dir))


def prices_in_euro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each area's daily mean price to euros at the published rate, falling back to the last known rate."""
    return price_summaries.compute_daily_means_in_euro(open_tables(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the highest-priced periods per area, across all markets that quote the area."""
    return price_summaries.get_top_price_periods(
        _read_current_prices(spark, data_dir), top
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate price duration curve per area, across markets."""
    return price_summaries.compute_duration_curves(
        _read_current_prices(spark, data_dir)
    )


def area_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise price correlations between the areas of each market."""
    return correlation.compute_area_correlation(_read_current_prices(spark, data_dir))


def index_price_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basis between each hourly index and the auction prices it spans, for any period length."""
    return cross_feed.compute_index_basis(open_tables(spark, data_dir))


def volume_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buy volume, turnover and volume-weighted price per area."""
    return cross_feed.compute_volume_weighted_prices(open_tables(spark, data_dir))


def price_volume_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of buy volume to price per area."""
    return cross_feed.compute_volume_sensitivity(open_tables(spark, data_dir))


def link_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interconnector's utilisation of offered capacity and how often it was congested."""
    return cross_feed.compute_link_utilisation(open_tables(spark, data_dir))


def congestion_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly congestion rent per link: its flows valued at the price spread between its two areas."""
    return cross_feed.compute_congestion_rent(open_tables(spark, data_dir))


def area_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's net buy volume with its net import across all links."""
    return cross_feed.compute_energy_balance(open_tables(spark, data_dir))


def storage_arbitrage(
    spark: SparkSession,
    data_dir: str,
    power_mw: float = 1.0,
    capacity_mwh: float = 2.0,
    efficiency: float = 0.9,
) -> DataFrame:
    """Compute the maximum battery arbitrage profit per area and day at the latest prices."""
    return compute_arbitrage_profits(
        open_tables(spark, data_dir), Battery(power_mw, capacity_mwh, efficiency)
    )


def price_coupled_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of connected areas that cleared at the same price in each period."""
    return network.find_coupled_zones(
        _read_current_prices(spark, data_dir), *_history(spark, data_dir, FLOW)
    )


def widest_transfer_paths(
    spark: SparkSession, data_dir: str, source: str = "UK"
) -> DataFrame:
    """Compute the maximum single-path capacity and the hop count from the source area to every other area."""
    return network.find_widest_paths(
        network.build_transfer_edges(*_history(spark, data_dir, CAPACITY)), source
    )


def price_forecast(
    spark: SparkSession, data_dir: str, first_test_day: Day = FIRST_TEST_DAY
) -> DataFrame:
    """Return day-ahead price forecasts for the test days, with the actual and previous-day prices."""
    return forecasts.forecast_values(
        _read_current_prices(spark, data_dir), "price", parse_day(first_test_day)
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, first_test_day: Day = FIRST_TEST_DAY
) -> DataFrame:
    """Return day-ahead buy volume forecasts for the test days, with the actual and previous-day volumes."""
    volumes_df = current_values(open_tables(spark, data_dir), VOLUME)
    return forecasts.forecast_values(
        volumes_df, "buy_mwh", parse_day(first_test_day), lowest=0.0
    )


def negative_price_risk(
    spark: SparkSession, data_dir: str, first_test_day: Day = FIRST_TEST_DAY
) -> DataFrame:
    """Return the predicted probability of a negative price and the actual outcome for each period of the test days."""
    return forecasts.negative_price_risk(
        _read_current_prices(spark, data_dir), parse_day(first_test_day)
    )


def congestion_forecast(
    spark: SparkSession, data_dir: str, first_test_day: Day = FIRST_TEST_DAY
) -> DataFrame:
    """Return the predicted probability of a price split between the two main areas, with the actual outcome."""
    utilisation_df = link_utilisation(spark, data_dir)
    return forecasts.price_split_risk(
        _read_current_prices(spark, data_dir), utilisation_df, parse_day(first_test_day)
    )


def price_shape_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster daily price curves by shape."""
    return shapes.cluster_shapes(
        shapes.daily_shapes(open_tables(spark, data_dir)), clusters
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five price models per market, refitting and scoring weekly, and flag the best model."""
    return backtest.select_best_models(
        backtest.weekly_scores(open_tables(spark, data_dir))
    )
