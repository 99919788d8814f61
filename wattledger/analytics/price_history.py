"""Price revisions between consecutive batches and point-in-time price queries."""

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_sub,
    inline,
    lit,
    struct,
    when,
)

from wattledger.functions.clock import local_time_to_utc
from wattledger.functions.logic import all_not_null
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS, filter_dated_batches
from wattledger.operators.ordered import with_previous_id
from wattledger.operators.spreading import spread

_AREA_PERIOD_KEY = ["delivery_start", "area_code"]


def _align_batch_prices(
    batch_pairs: DataFrame, prices: DataFrame, old_id_column: str, new_id_column: str
) -> DataFrame:
    """Align the prices of each pair in ``batch_pairs`` by area and period.

    Adds ``old_price``, ``new_price``, ``in_old`` and ``in_new``. Prices are read once, and each is joined to
    the pairs that include its batch (at most two).
    """
    sides = array(
        struct(col(old_id_column).alias("source_id"), lit(False).alias("is_new")),
        struct(col(new_id_column).alias("source_id"), lit(True).alias("is_new")),
    )
    is_new = col("is_new")
    row_count = prices.count()
    source_prices = spread(prices, row_count, "batch_id").withColumnRenamed(
        "batch_id", "source_id"
    )
    paired_prices = source_prices.join(
        batch_pairs.select("*", inline(sides)).hint("merge"), "source_id"
    )
    return (
        spread(paired_prices, row_count, new_id_column)
        .groupBy(*batch_pairs.columns, *_AREA_PERIOD_KEY)
        .agg(
            F.max(when(~is_new, col("price"))).alias("old_price"),
            F.max(when(is_new, col("price"))).alias("new_price"),
            bool_or(~is_new).alias("in_old"),
            bool_or(is_new).alias("in_new"),
        )
    )


def price_revisions(price_batches: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every price added, removed or changed between consecutive batches, including empty batches."""
    batches = filter_dated_batches(price_batches).select(
        "batch_id", *DELIVERY_DAY_COLUMNS
    )
    batch_pairs = with_previous_id(
        batches, "previous_batch_id", "batch_id", keys=DELIVERY_DAY_COLUMNS
    ).where(all_not_null("previous_batch_id"))
    change_kind = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(~col("old_price").eqNullSafe(col("new_price")), "changed")
    )
    return (
        _align_batch_prices(batch_pairs, prices, "previous_batch_id", "batch_id")
        .withColumn("change_kind", change_kind)
        .where(col("change_kind").isNotNull())
        .select(
            "batch_id",
            *_AREA_PERIOD_KEY,
            "previous_batch_id",
            *DELIVERY_DAY_COLUMNS,
            "change_kind",
            "old_price",
            "new_price",
        )
    )


def flag_known_batches(
    batches: DataFrame, request_log: DataFrame, cutoff: time, days_before: int = 1
) -> DataFrame:
    """Add ``is_known``: whether a successful request logged the batch by the UTC ``cutoff`` before delivery."""
    first_seen = (
        request_log.where("success")
        .groupBy("batch_id")
        .agg(F.min("processed_at").alias("known_at"))
    )
    meets_cutoff = col("known_at") <= local_time_to_utc(
        date_sub("delivery_date", days_before), cutoff
    )
    return batches.join(first_seen, "batch_id", "left").withColumn(
        "is_known", meets_cutoff.eqNullSafe(True)
    )


def align_known_and_served_prices(
    price_batches: DataFrame, prices: DataFrame
) -> DataFrame:
    """Align ``old_price`` from each day's last known batch with ``new_price`` from its latest batch.

    Expects batches from :func:`flag_known_batches`. ``batch_id`` is the known batch, and ``in_old`` marks its rows.
    """
    known_id = F.max(when(col("is_known"), col("batch_id")))
    batch_pairs = (
        filter_dated_batches(price_batches)
        .groupBy(*DELIVERY_DAY_COLUMNS)
        .agg(known_id.alias("batch_id"), F.max("batch_id").alias("latest_id"))
    )
    # Most days were not fetched again after the cutoff, so their rows need no alignment.
    is_latest = col("batch_id").eqNullSafe(col("latest_id"))
    unchanged_columns = {
        "old_price": col("price"),
        "new_price": col("price"),
        "in_old": lit(True),
        "in_new": lit(True),
    }
    # Both branches of the union reuse the same shuffle of the price table.
    unchanged = spread(prices, prices.count(), "batch_id").join(
        batch_pairs.where(is_latest).hint("merge"), "batch_id"
    )
    unchanged = unchanged.withColumns(unchanged_columns).drop("price", "delivery_end")
    return unchanged.unionByName(
        _align_batch_prices(
            batch_pairs.where(~is_latest), prices, "batch_id", "latest_id"
        )
    )


def get_prices_as_of(
    price_batches: DataFrame,
    prices: DataFrame,
    request_log: DataFrame,
    cutoff: time = time(12),
) -> DataFrame:
    """Return the prices as of the UTC ``cutoff`` on the day before delivery, alongside the latest prices."""
    aligned_prices = align_known_and_served_prices(
        flag_known_batches(price_batches, request_log, cutoff), prices
    )
    return aligned_prices.where("in_old").select(
        *DELIVERY_DAY_COLUMNS,
        "area_code",
        "delivery_start",
        "batch_id",
        col("old_price").alias("known_price"),
        col("new_price").alias("latest_price"),
        (~col("old_price").eqNullSafe(col("new_price"))).alias("revised"),
    )
