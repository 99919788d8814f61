"""Day-ahead forecasts, trained on delivery dates before a cutoff and applied to dates on or after it.

One model is shared by all markets, so even a market with one day of history gets a forecast. Predictions use only
the calendar and earlier delivery dates. Results include the actual outcome, so they also serve as a holdout test.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    signum,
)

from wattledger.models import features
from wattledger.models.linear import fit_logistic_regression, fit_ridge_regression
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS

_AREA_PERIOD_KEYS = [*DELIVERY_DAY_COLUMNS, "area_code", "delivery_start"]

# Scale of the asinh price transform: roughly linear within this distance of zero and logarithmic beyond it.
_NEAR_ZERO_PRICE = 25.0


def _train_test_split(
    series: DataFrame,
    value: Column,
    cutoff: date,
    keys: Sequence[str] = features.SERIES_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split at the cutoff into train and test sets with history features. Each reads only the dates it needs."""
    day = col("delivery_date")
    is_train = day < cutoff
    is_recent = day >= cutoff - timedelta(days=features.HISTORY_DAYS)
    train_count, recent_count = series.agg(
        count_if(is_train), count_if(is_recent)
    ).first()
    return (
        features.with_history(series.where(is_train), value, keys, train_count),
        features.with_history(series.where(is_recent), value, keys, recent_count).where(
            day >= cutoff
        ),
    )


def forecast_values(
    series: DataFrame, measure: str, cutoff: date, lowest: float | None = None
) -> DataFrame:
    """Forecast a measure per market, area and period, alongside a ``naive`` forecast: the value 24 hours earlier.

    The model predicts the deviation from the baseline for that time of day and day type.
    """
    train_df, test_df = _train_test_split(
        series.select(*_AREA_PERIOD_KEYS, measure), col(measure), cutoff
    )
    feature_cols = features.level_features() | features.calendar_features(4)
    forecast = features.from_scaled_deviation(
        fit_ridge_regression(train_df, features.scaled_deviation(measure), feature_cols)
    )
    return test_df.select(
        *_AREA_PERIOD_KEYS,
        col(measure).alias("actual"),
        col("previous").alias("naive"),
        greatest(forecast, lit(lowest)).alias("forecast"),
    )


def negative_price_risk(prices: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that a period clears below zero, from its time of week and its area's recent prices."""
    train_df, test_df = _train_test_split(
        prices.select(*_AREA_PERIOD_KEYS, "price"), col("price"), cutoff
    )
    level_cols = (
        "previous",
        "usual",
        "recent_mean",
        "recent_low",
        "day_mean",
        "day_low",
    )
    feature_cols = {
        name: signum(name) * asinh(F.abs(name) / _NEAR_ZERO_PRICE)
        for name in level_cols
    }
    feature_cols |= features.weekly_profile(2)
    is_negative = col("price") < 0
    probability = fit_logistic_regression(train_df, is_negative, feature_cols)
    return test_df.select(
        *_AREA_PERIOD_KEYS,
        is_negative.alias("is_negative"),
        probability.alias("probability"),
    )


def price_split_risk(
    prices: DataFrame,
    link_utilisation: DataFrame,
    cutoff: date,
    areas: tuple[str, str] = ("UK", "NO2"),
) -> DataFrame:
    """Predict the probability that two linked areas clear at different prices, as they do when the link is congested.

    ``link_utilisation`` is the output of :func:`wattledger.analytics.cross_feed.compute_link_utilisation`.
    """
    labels = (
        prices.where(col("area_code").isin(*areas))
        .groupBy(*DELIVERY_DAY_COLUMNS, "delivery_start")
        .agg(
            count("*").alias("areas"),
            (F.min("price") < F.max("price")).alias("is_split"),
        )
        .where(col("areas") == 2)
    )
    congestion = (
        link_utilisation.where(
            col("delivery_area").isin(*areas) & col("connection_area").isin(*areas)
        )
        .groupBy(*DELIVERY_DAY_COLUMNS)
        .agg((F.sum("full_periods") / F.sum("periods")).alias("full_share"))
    )
    datasets = _train_test_split(labels, col("is_split"), cutoff, ["market"])
    train_df, test_df = (
        features.with_previous_day(df, congestion, ["market"]) for df in datasets
    )
    feature_cols = {
        name: col(name) for name in ("previous", "usual", "recent_mean", "day_mean")
    }
    feature_cols |= {
        "full_share": coalesce("full_share", "day_mean"),
        **features.weekly_profile(2),
    }
    probability = fit_logistic_regression(
        train_df, col("is_split"), feature_cols, ridge=0.01
    )
    return test_df.select(
        *DELIVERY_DAY_COLUMNS,
        "delivery_start",
        "is_split",
        probability.alias("probability"),
    )
