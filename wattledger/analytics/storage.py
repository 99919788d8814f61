"""Optimal battery arbitrage profit at the current prices."""

from bisect import insort
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from wattledger.feeds import PRICE
from wattledger.functions.clock import MICROS_PER_HOUR, micros_between
from wattledger.functions.logic import all_not_null
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS, feed_batches, latest_batch
from wattledger.sources.shipping import register_pickle_by_value
from wattledger.sources.tables import TableReader

# Profits below this threshold are treated as rounding error.
_MIN_PROFIT = 1e-6


@dataclass(frozen=True)
class Battery:
    """Battery model. Charging and discharging share ``power_mw``; ``efficiency`` is the fraction of purchased energy stored."""

    power_mw: float = 1.0
    capacity_mwh: float = 2.0
    efficiency: float = 0.9

    def __post_init__(self) -> None:
        if self.power_mw < 0 or self.capacity_mwh < 0 or not 0 < self.efficiency <= 1:
            raise ValueError(
                "a battery needs power and capacity of 0 or more, and an efficiency above 0 and up to 1"
            )

    def best_profit(self, periods: Iterable[tuple[float, float]]) -> float:
        """Return the exact maximum profit over ``(price, hours)`` periods, starting and ending empty.

        The running optimum is concave in the final state of charge, so it is stored as the profit for ending empty
        plus ``cost_curve``, a sorted list of (marginal cost, amount) segments for additional charge. Each period sells
        at full power, adds segments for reversing that sale and for buying, then fills the sale from the cheapest ones.
        """
        profit, cost_curve = 0.0, []
        for price, hours in periods:
            energy = self.power_mw * hours
            if price >= 0:
                insort(cost_curve, (price, energy))
                insort(cost_curve, (price / self.efficiency, energy * self.efficiency))
            else:
                # At negative prices the battery is paid to charge, so it runs at full power and sells what it cannot store.
                insort(
                    cost_curve,
                    (2 * price / (1 + self.efficiency), energy * (1 + self.efficiency)),
                )
            remaining_capacity = self.capacity_mwh
            remaining_segments = []
            for cost, amount in cost_curve:
                sold = min(amount, energy)
                energy -= sold
                profit += (price - cost) * sold
                if (stored := min(amount - sold, remaining_capacity)) > 0:
                    remaining_capacity -= stored
                    remaining_segments.append((cost, stored))
            cost_curve = remaining_segments
        return profit if profit >= _MIN_PROFIT else 0.0


def compute_arbitrage_profits(tables: TableReader, battery: Battery) -> DataFrame:
    """Compute the battery's maximum ``profit`` per market, day and area.

    Uses the latest batch's periods with a non-null price and a positive duration. Each group is one area of one
    response body, so it is collected map-side and stays small.
    """

    def compute_daily_profits(prices: pa.Array, hours: pa.Array) -> pa.Array:
        days = zip(prices.to_pylist(), hours.to_pylist(), strict=True)
        return pa.array(
            [battery.best_profit(zip(*day, strict=True)) for day in days], pa.float64()
        )

    register_pickle_by_value()
    hours = micros_between("delivery_start", "delivery_end") / MICROS_PER_HOUR
    period = struct(
        "delivery_start",
        col("price").cast("double").alias("price"),
        hours.alias("hours"),
    )
    return (
        tables.read(PRICE.period_table)
        .where(all_not_null("price") & (col("delivery_end") > col("delivery_start")))
        .groupBy("batch_id", "area_code")
        .agg(count("*").alias("periods"), sort_array(collect_list(period)).alias("day"))
        .join(latest_batch(feed_batches(tables, PRICE), carry=["currency"]), "batch_id")
        .withColumn(
            "profit",
            arrow_udf(compute_daily_profits, "double")("day.price", "day.hours"),
        )
        .select(*DELIVERY_DAY_COLUMNS, "area_code", "currency", "periods", "profit")
    )
