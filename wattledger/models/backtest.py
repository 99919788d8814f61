"""Walk-forward backtest comparing price models in each market.

For each week, a model is fitted on all earlier weeks and evaluated on that week. Refitting does not rescan
history: least squares needs only the Gram matrix of its inputs, and weekly Gram matrices are additive. Models use
point-in-time data as of the forecast time and are evaluated against the currently served prices.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import time

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
)

from wattledger.analytics.cross_feed import compute_link_utilisation
from wattledger.analytics.price_history import (
    align_known_and_served_prices,
    flag_known_batches,
)
from wattledger.feeds import PRICE, VOLUME
from wattledger.functions.logic import all_not_null
from wattledger.models import features
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS, latest_rows
from wattledger.sources.scratch import materialize, staging
from wattledger.sources.shipping import register_pickle_by_value
from wattledger.sources.tables import BATCHES, REQUEST_LOG, Table, TableReader

# UTC deadline for the day-ahead forecast, just before the daily fetch retrieves the actual prices.
FORECAST_TIME = time(9)

# Each market's fit uses the pooled history of all markets as a prior, weighted as at most this many rows.
_POOLED_ROWS = 2_000
_RIDGE = 1.0

_AREA_PERIOD_KEYS = [*DELIVERY_DAY_COLUMNS, "area_code", "delivery_start"]
_WEEK_KEYS = ["market", "week"]
# Columns needed for fitting and scoring: those constant per series and day, and those that vary by period.
_DAY_COLUMNS = [
    *_WEEK_KEYS,
    "delivery_date",
    "day_mean",
    "scale",
    "net_demand",
    "full_share",
]
_PERIOD_COLUMNS = [
    "has_like_days",
    "hour",
    "price",
    "known",
    "previous",
    "recent_mean",
    "usual",
]


@dataclass(frozen=True)
class _BatchFilteredTables:
    """Table reader that restricts the batches table to the given ``headers``."""

    spark: SparkSession
    tables: TableReader
    headers: DataFrame

    def read(self, table: Table) -> DataFrame:
        return self.headers if table is BATCHES else self.tables.read(table)


def _model_features() -> dict[str, dict[str, Column]]:
    """Return the features of each fitted model. Each feature set extends the previous one."""
    autoregression = {"constant": lit(1.0), **features.level_features()}
    calendar = autoregression | features.calendar_features(3)
    market_state = {
        name: coalesce(name, lit(0.0)) for name in ("net_demand", "full_share")
    }
    return {
        "autoregression": autoregression,
        "calendar": calendar,
        "fundamentals": calendar | market_state,
    }


def _build_backtest_dataset(tables: TableReader) -> DataFrame:
    """Return the current ``price``, point-in-time ``known`` price and lagged features for each area and period."""
    headers = flag_known_batches(
        tables.read(BATCHES), tables.read(REQUEST_LOG), FORECAST_TIME, days_before=0
    )
    headers = materialize(
        headers.select(
            "batch_id", "feed", *DELIVERY_DAY_COLUMNS, "delivery_area", "is_known"
        )
    )
    as_of_tables = _BatchFilteredTables(tables.spark, tables, headers.where("is_known"))
    prices = tables.read(PRICE.period_table)
    aligned = align_known_and_served_prices(
        headers.where(col("feed") == PRICE.name), prices
    )
    aligned = aligned.select(
        *_AREA_PERIOD_KEYS,
        col("new_price").alias("price"),
        col("old_price").alias("known"),
    )

    buy_mwh = col("buy_mwh").cast("double")
    sell_mwh = col("sell_mwh").cast("double")
    net_demand = try_divide(
        F.sum(buy_mwh - sell_mwh), F.sum(F.abs(buy_mwh) + F.abs(sell_mwh))
    )
    demand = (
        latest_rows(as_of_tables, VOLUME)
        .groupBy(*DELIVERY_DAY_COLUMNS, "area_code")
        .agg(net_demand.alias("net_demand"))
    )
    congestion = (
        compute_link_utilisation(as_of_tables)
        .groupBy(*DELIVERY_DAY_COLUMNS, col("delivery_area").alias("area_code"))
        .agg((F.sum("full_periods") / F.sum("periods")).alias("full_share"))
    )
    fundamentals = demand.join(congestion, [*DELIVERY_DAY_COLUMNS, "area_code"], "full")
    dataset = features.with_history(aligned, col("known"), row_count=prices.count())
    return features.with_previous_day(dataset, fundamentals, features.SERIES_KEYS)


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _triangle_to_symmetric(triangle: np.ndarray, size: int) -> np.ndarray:
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T


def _partial_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = np.column_stack(
            [column.to_numpy() for column in batch.drop_columns(_WEEK_KEYS).columns]
        )
        indexed_keys = pa.table(batch.select(_WEEK_KEYS)).append_column(
            "place", pa.array(np.arange(len(matrix)))
        )
        weeks = indexed_keys.group_by(_WEEK_KEYS, use_threads=False).aggregate(
            [("place", "list")]
        )
        blocks = (
            matrix[row_indices.values.to_numpy()] for row_indices in weeks["place_list"]
        )
        upper_indices = np.triu_indices(matrix.shape[1])
        grams = pa.array([(block.T @ block)[upper_indices] for block in blocks])
        yield from weeks.select(_WEEK_KEYS).append_column("gram", grams).to_batches()


def _weekly_gram_matrices(dataset: DataFrame, columns: list[Column]) -> DataFrame:
    """Compute the upper triangle of the Gram matrix per market and week, over rows with a ``known`` price.

    Each task pre-aggregates its rows, so only the matrices are shuffled. Weeks with no known prices get zeros.
    """
    terms = (column.alias(f"term_{i}") for i, column in enumerate(columns))
    schema = "market string, week int, gram array<double>"
    partial_grams = (
        dataset.where(col("known").isNotNull())
        .select(*_WEEK_KEYS, *terms)
        .mapInArrow(_partial_gram_matrices, schema)
    )
    n_entries = len(columns) * (len(columns) + 1) // 2
    zero_grams = (
        dataset.select(*_WEEK_KEYS)
        .distinct()
        .withColumn("gram", array_repeat(lit(0.0), n_entries))
    )
    gram_sum = vector_to_array(Summarizer.sum(array_to_vector("gram")))
    return (
        partial_grams.unionByName(zero_grams)
        .groupBy(*_WEEK_KEYS)
        .agg(gram_sum.alias("gram"))
    )


def _fit_weekly_weights(
    dataset: DataFrame, columns: list[Column], feature_counts: list[int]
) -> DataFrame:
    """Fit each model's ``weights`` per market and week, training on all earlier weeks.

    ``columns`` starts with the intercept term and ends with the label. Each model uses the first n columns, where
    n is its entry in ``feature_counts``.
    """
    n_columns = len(columns)
    grams = materialize(_weekly_gram_matrices(dataset, columns))
    # Collects one small matrix per calendar week, regardless of the number of markets.
    pooled = (
        grams.groupBy("week").agg(Summarizer.sum(array_to_vector("gram"))).collect()
    )
    pooled_weeks = np.array([week for week, _ in pooled])
    pooled_grams = np.array([gram.toArray() for _, gram in pooled])

    def fit_market(market: pa.Table) -> pa.Table:
        weeks = market["week"].to_numpy()
        market_grams = _to_matrix(market["gram"])
        fits = []
        for week in weeks:
            prior = pooled_grams[pooled_weeks < week].sum(axis=0)
            gram = market_grams[weeks < week].sum(axis=0) + prior * min(
                1.0, _POOLED_ROWS / max(prior[0], 1.0)
            )
            gram = _triangle_to_symmetric(gram, n_columns) + _RIDGE * np.eye(n_columns)
            model_weights = [
                np.linalg.solve(gram[:n, :n], gram[:n, -1]) for n in feature_counts
            ]
            fits.append(model_weights if prior[0] else None)
        return market.select(_WEEK_KEYS).append_column(
            "weights", pa.array(fits, pa.list_(pa.list_(pa.float64())))
        )

    weights = grams.groupBy("market").applyInArrow(
        fit_market, "market string, week int, weights array<array<double>>"
    )
    return weights.where(all_not_null("weights"))


def weekly_scores(tables: TableReader) -> DataFrame:
    """Compute each model's mean absolute error per market and week, excluding the earliest week in the data.

    Two baselines need no fitting: ``yesterday`` predicts the previous day's price and ``like_days`` the ``usual`` one.
    """
    register_pickle_by_value()
    df = _build_backtest_dataset(tables).withColumn(
        "week", unix_date(trunc("delivery_date", "week"))
    )
    # Sort each day's rows together so that day-level columns compress well in files and shuffles.
    df = df.sortWithinPartitions(*features.SERIES_KEYS, "delivery_start").select(
        *_DAY_COLUMNS, *_PERIOD_COLUMNS
    )
    with staging(tables.spark, "backtest") as stage:
        return materialize(_score_weeks(stage(df)))


def _score_weeks(dataset: DataFrame) -> DataFrame:
    models = _model_features()
    columns = [*list(models.values())[-1].values(), features.scaled_deviation("known")]
    weights = _fit_weekly_weights(
        dataset, columns, [len(feature_cols) for feature_cols in models.values()]
    )

    forecasts = {"yesterday": col("previous").cast("double"), "like_days": col("usual")}
    for model_index, (model, feature_cols) in enumerate(models.items()):
        terms = (
            col("weights")[model_index][i] * feature
            for i, feature in enumerate(feature_cols.values())
        )
        forecasts[model] = features.from_scaled_deviation(sum(terms))
    mae_cols = [
        avg(F.abs(forecast - col("price"))).alias(model)
        for model, forecast in forecasts.items()
    ]
    return (
        dataset.where(col("price").isNotNull())
        .join(weights, _WEEK_KEYS)
        .groupBy(*_WEEK_KEYS)
        .agg(count("*").alias("periods"), *mae_cols)
        .withColumn("week_start", date_from_unix_date("week"))
        .unpivot(["market", "week_start", "periods"], list(forecasts), "model", "mae")
    )


def select_best_models(scores: DataFrame) -> DataFrame:
    """Add each model's ``overall_mae`` per market and flag the model with the lowest as ``is_chosen``."""
    model_window = Window.partitionBy("market", "model")
    overall_mae = F.sum(col("mae") * col("periods")).over(model_window) / F.sum(
        "periods"
    ).over(model_window)
    best_model = F.min(struct("overall_mae", "model")).over(
        Window.partitionBy("market")
    )["model"]
    return scores.withColumn("overall_mae", overall_mae).withColumn(
        "is_chosen", col("model") == best_model
    )
