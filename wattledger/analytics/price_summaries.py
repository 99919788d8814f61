"""Summaries of :func:`wattledger.operators.latest.current_prices` for traders and dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from wattledger.feeds import PRICE
from wattledger.functions.aggregates import exact_mean
from wattledger.functions.clock import MARKET_ZONE, local_hour
from wattledger.functions.measures import DECIMAL
from wattledger.operators.frames import join_null_safe
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    daily_price_figures,
    feed_batches,
    filter_dated_batches,
)
from wattledger.operators.ordered import exact_quantiles
from wattledger.sources.tables import TableReader

# Traded blocks as hour ranges in Central European time (start inclusive, end exclusive).
BLOCK_HOURS = {
    "Base": (0, 24),
    "Overnight": (0, 8),
    "Extended peak": (8, 24),
    "Peak": (8, 20),
    "Block 3+4": (8, 16),
    "Block 5": (16, 20),
    "Block 6": (20, 24),
}

DURATION_CURVE_QUANTILES = {
    "p01": 0.01,
    "p10": 0.1,
    "p50": 0.5,
    "p90": 0.9,
    "p99": 0.99,
}

_AREA_DAY_KEY = [*DELIVERY_DAY_COLUMNS, "area_code"]


def _partial_aggregates() -> list[Column]:
    return [
        count("*").alias("periods"),
        F.sum("price").alias("total"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def _final_aggregates() -> list[Column]:
    return [
        (F.sum("total").cast("double") / F.sum("periods")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def compute_block_prices(
    tables: TableReader,
    blocks: Mapping[str, tuple[int, int]] = BLOCK_HOURS,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Compute each area's daily mean, minimum and maximum price per block.

    Both occurrences of the hour repeated at the end of DST are included. Prices are pre-aggregated per segment
    between block boundaries, and only those partial aggregates are exploded into blocks.
    """
    bounds = {0, *(hour for hours in blocks.values() for hour in hours)}
    segment_starts = lit(
        [max(bound for bound in bounds if bound <= hour) for hour in range(24)]
    )
    matching_blocks = [
        when(col("stretch").between(start, end - 1), name)
        for name, (start, end) in blocks.items()
    ]
    segment = get(segment_starts, local_hour("delivery_start", zone)).alias("stretch")
    return (
        daily_price_figures(tables, *_partial_aggregates(), by=[segment])
        .withColumn("block_name", explode(array(*matching_blocks)))
        .where(col("block_name").isNotNull())
        # Each day has one current batch. Grouping by batch_id as well avoids shuffling the exploded rows.
        .groupBy("batch_id", *_AREA_DAY_KEY, "block_name")
        .agg(F.sum("periods").alias("periods"), *_final_aggregates())
        .drop("batch_id")
    )


def compute_monthly_rollup(tables: TableReader) -> DataFrame:
    """Aggregate prices by market, area and month with subtotals. Markets are never combined, as currencies differ."""
    keys = ["market", "area_code", "month_start"]
    daily_stats = daily_price_figures(
        tables,
        *_partial_aggregates(),
        count_if(col("price") < 0).alias("negative_periods"),
    )
    daily_stats = daily_stats.withColumn("month_start", trunc("delivery_date", "month"))
    # Ordered by grouping_id, whose two low bits indicate whether area and month are rolled up.
    grains = {
        "area_month": keys,
        "area": keys[:2],
        "month": ["market", "month_start"],
        "market": keys[:1],
    }
    rollup = daily_stats.groupingSets(list(grains.values()), *keys).agg(
        get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
        F.sum("periods").alias("periods"),
        F.sum("negative_periods").alias("negative_periods"),
        *_final_aggregates(),
    )
    return rollup.select("grain", *rollup.drop("grain").columns)


def compute_daily_means_in_euro(tables: TableReader) -> DataFrame:
    """Convert each area's daily mean price to euros using its market's last published rate for the currency.

    Rates come from any batch for that day or earlier, including superseded batches.
    """
    has_rate = col("currency").isNotNull() & (col("exchange_rate") > 0)
    quote = struct(col("delivery_date").alias("date"), "batch_id", "exchange_rate")
    as_of_window = Window.partitionBy("market", "currency").orderBy("delivery_date")
    quotes = (
        filter_dated_batches(feed_batches(tables, PRICE))
        .groupBy(*DELIVERY_DAY_COLUMNS, "currency")
        .agg(F.max(when(has_rate, quote)).alias("quote"))
        .withColumn("quote", F.max("quote").over(as_of_window))
    )
    daily_means = daily_price_figures(tables, exact_mean("price").alias("avg_price"))
    is_euro = col("currency") == "EUR"
    return (
        join_null_safe(
            daily_means.select(*_AREA_DAY_KEY, "currency", "avg_price"),
            quotes,
            [*DELIVERY_DAY_COLUMNS, "currency"],
        )
        .withColumn(
            "rate", when(is_euro, 1).otherwise(col("quote.exchange_rate")).cast(DECIMAL)
        )
        .withColumn(
            "rate_date",
            when(is_euro, col("delivery_date")).otherwise(col("quote.date")),
        )
        .withColumn("avg_price_eur", col("avg_price") / col("rate").cast("double"))
        .drop("quote")
    )


def get_top_price_periods(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-priced periods per area and currency, across markets.

    Spark also applies the rank limit in each map task, so even an area quoted by every market shuffles only a few
    rows per task. This applies to limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank_window = Window.partitionBy("area_code", "currency").orderBy(
        desc("price"), "delivery_start", *DELIVERY_DAY_COLUMNS
    )
    return (
        prices.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "area_code",
            "currency",
            "place",
            *DELIVERY_DAY_COLUMNS,
            "delivery_start",
            "price",
        )
    )


def compute_duration_curves(
    prices: DataFrame, quantiles: Mapping[str, float] = DURATION_CURVE_QUANTILES
) -> DataFrame:
    """Compute exact price quantiles per area and currency, across markets and dates.

    Spark's approximate quantile sketch uses doubles, which cannot represent every price exactly.
    """
    curves = exact_quantiles(
        prices, ["area_code", "currency"], "price", floor("price"), quantiles
    )
    return curves.withColumnRenamed("count", "periods")
