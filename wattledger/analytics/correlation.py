"""Pairwise price correlation between the areas of a market.

A self-join on prices would produce a row for every period and area pair. Instead, each market-month is pivoted
into a period-by-area matrix, and vectorised operations compute one row of moments per pair. Spark then merges
the monthly moments, so a market with a long history is distributed across many tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    sqrt,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from wattledger.functions.measures import MILLION, to_millionths
from wattledger.sources.shipping import register_pickle_by_value

_PAIR_KEY = ["market", "area_a", "area_b"]
_MOMENTS_SCHEMA = (
    "market string, area_a string, area_b string, periods bigint, equal_periods bigint, spread double, "
    "mean_a double, mean_b double, aa double, bb double, ab double, sample_a bigint, sample_b bigint"
)


def _compute_pair_moments(
    prices_a: np.ndarray, prices_b: np.ndarray, shared_mask: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the moments of ``prices_a`` with each column of ``prices_b``, over the rows in ``shared_mask``."""
    periods = shared_mask.sum(axis=0)
    first_rows = shared_mask.argmax(axis=0)
    sample_a = prices_a[first_rows]
    sample_b = prices_b[first_rows, np.arange(len(first_rows))]
    prices_a = prices_a[:, None]
    # Shift each series by one of its own values so that a constant series has exactly zero variance.
    shifted_a = ((prices_a - sample_a) * shared_mask).astype(float)
    shifted_b = ((prices_b - sample_b) * shared_mask).astype(float)
    shifted_mean_a = shifted_a.sum(axis=0) / periods
    shifted_mean_b = shifted_b.sum(axis=0) / periods
    centred_a = (shifted_a - shifted_mean_a) * shared_mask
    centred_b = (shifted_b - shifted_mean_b) * shared_mask
    return {
        "periods": periods,
        "equal_periods": ((prices_a == prices_b) & shared_mask).sum(axis=0),
        "spread": (np.abs(prices_a - prices_b) * shared_mask).sum(axis=0, dtype=float),
        "mean_a": sample_a + shifted_mean_a,
        "mean_b": sample_b + shifted_mean_b,
        "aa": (centred_a * centred_a).sum(axis=0),
        "bb": (centred_b * centred_b).sum(axis=0),
        "ab": (centred_a * centred_b).sum(axis=0),
        "sample_a": sample_a,
        "sample_b": sample_b,
    }


def _compute_monthly_moments(month: pa.Table) -> pa.Table:
    areas = pc.unique(month["area_code"]).sort()
    column_indices = pc.index_in(month["area_code"], areas).to_numpy()
    _, start_indices = np.unique(month["start"].to_numpy(), return_inverse=True)
    _, row_indices = np.unique(
        start_indices * 32 + month["day_of_month"].to_numpy(), return_inverse=True
    )
    prices = np.zeros((row_indices.max() + 1, len(areas)), dtype=np.int64)
    has_price = np.zeros(prices.shape, dtype=bool)
    prices[row_indices, column_indices], has_price[row_indices, column_indices] = (
        month["units"].to_numpy(),
        True,
    )

    chunks = []
    for area in range(len(areas)):
        area_rows = np.flatnonzero(has_price[:, area])
        other_areas = (
            area + 1 + np.flatnonzero(has_price[area_rows, area + 1 :].any(axis=0))
        )
        moments = _compute_pair_moments(
            prices[area_rows, area],
            prices[area_rows][:, other_areas],
            has_price[area_rows][:, other_areas],
        )
        chunks.append(
            {
                "area_a": np.full(len(other_areas), area),
                "area_b": other_areas,
                **moments,
            }
        )
    pairs = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    pairs |= {side: areas.take(pairs[side]) for side in ("area_a", "area_b")}
    return pa.table(
        {"market": pa.repeat(month["market"][0], len(pairs["periods"])), **pairs}
    )


def compute_area_correlation(prices: DataFrame, min_periods: int = 24) -> DataFrame:
    """Compute the equal-price count, mean absolute spread and correlation per market and area pair.

    Only periods shared by both areas are used. The correlation is null if either price is constant.
    """
    register_pickle_by_value()
    monthly_moments = (
        prices.select(
            "market",
            trunc("delivery_date", "month").alias("month"),
            dayofmonth("delivery_date").alias("day_of_month"),
            unix_micros("delivery_start").alias("start"),
            "area_code",
            to_millionths("price").alias("units"),
        )
        .groupBy("market", "month")
        .applyInArrow(_compute_monthly_moments, _MOMENTS_SCHEMA)
    )
    periods = col("periods")
    pair_window = Window.partitionBy(*_PAIR_KEY)

    def offset_from_pooled_mean(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(periods * mean).over(pair_window) / F.sum(periods).over(
            pair_window
        )

    def pooled_comoment(x: str, y: str) -> Column:
        return F.sum(col(x + y) + periods * col(f"drift_{x}") * col(f"drift_{y}"))

    def has_variance(side: str) -> Column:
        return (F.max(side + side) > 0) | (
            F.min(f"sample_{side}") < F.max(f"sample_{side}")
        )

    correlation = try_divide(
        pooled_comoment("a", "b"),
        sqrt(pooled_comoment("a", "a") * pooled_comoment("b", "b")),
    )
    return (
        monthly_moments.withColumns(
            {
                "drift_a": offset_from_pooled_mean("a"),
                "drift_b": offset_from_pooled_mean("b"),
            }
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(periods).alias("periods"),
            F.sum("equal_periods").alias("equal_periods"),
            (F.sum("spread") / F.sum(periods) / MILLION).alias("mean_abs_spread"),
            when(has_variance("a") & has_variance("b"), correlation).alias(
                "correlation"
            ),
        )
        .where(periods >= min_periods)
    )
