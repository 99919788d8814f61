"""Selection of the latest batch to serve for each delivery day.

Every fetch of a day is stored as a batch. The batch with the highest id supersedes the whole day, regardless of
its version and even if it is partial or empty. Latest batches are therefore selected from the headers, using an
aggregation that combines map-side no matter how often a day was fetched.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from wattledger.feeds import FLOW, PRICE, STANDARD_FEEDS, Feed
from wattledger.functions.logic import all_not_null
from wattledger.operators.frames import union_all
from wattledger.operators.spreading import spread
from wattledger.sources.tables import TableReader

DELIVERY_DAY_COLUMNS = ["market", "delivery_date"]
# Key for tables in which all rows of a market's delivery day are overwritten together.
DAY_KEY = ("delivery_date", "market")


def filter_dated_batches(batches: DataFrame) -> DataFrame:
    """Keep batches with a market and a delivery date. The rest cannot be assigned to a day and are never served."""
    return batches.where(all_not_null(*DELIVERY_DAY_COLUMNS))


def feed_batches(tables: TableReader, feed: Feed) -> DataFrame:
    """Read all batch headers for a feed."""
    return tables.read(feed.header_table).where(col("feed") == feed.name)


def dated_periods(tables: TableReader, feed: Feed) -> DataFrame:
    """Read a feed's period rows with all stored columns. Legacy rows get their date from their header, if any."""
    periods = tables.read_stored(feed.period_table)
    if "delivery_date" in periods.columns:
        return periods
    return periods.join(
        feed_batches(tables, feed).select("batch_id", "delivery_date"),
        "batch_id",
        "left",
    )


def area_of(*feeds: Feed) -> Column:
    """Return a header's ``delivery_area`` if it belongs to one of ``feeds``, otherwise null."""
    return when(col("feed").isin([feed.name for feed in feeds]), col("delivery_area"))


def latest_batch(
    batches: DataFrame, per: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return the highest ``batch_id`` per market, day and ``per`` columns, with that batch's ``carry`` columns."""
    carry_aggs = [max_by(name, "batch_id").alias(name) for name in carry]
    return (
        filter_dated_batches(batches)
        .groupBy(*DELIVERY_DAY_COLUMNS, *per)
        .agg(F.max("batch_id").alias("batch_id"), *carry_aggs)
    )


def served_batches(batches: DataFrame) -> DataFrame:
    """Return the batch served by the views for each feed and day, with the number of batches it superseded.

    Flows are fetched per reporting area, so each ``flow_area`` has its own latest batch.
    """
    return (
        filter_dated_batches(batches)
        .groupBy("feed", *DELIVERY_DAY_COLUMNS, area_of(FLOW).alias("flow_area"))
        .agg(
            F.max("batch_id").alias("batch_id"),
            max_by("version", "batch_id").alias("version"),
            max_by("updated_at", "batch_id").alias("updated_at"),
            (count("*") - 1).alias("superseded"),
        )
    )


def latest_rows(
    tables: TableReader, feed: Feed, per: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Return a feed's period rows joined to each :func:`latest_batch`, partitioned by batch."""
    latest_batches = latest_batch(feed_batches(tables, feed), per, carry)
    periods = tables.read(feed.period_table)
    return spread(periods, periods.count(), "batch_id").join(
        latest_batches.hint("merge"), "batch_id"
    )


def current_values(
    tables: TableReader, feed: Feed, carry: Sequence[str] = ()
) -> DataFrame:
    """Return a feed's latest rows where the main measure is not null."""
    return latest_rows(tables, feed, carry=carry).where(
        col(feed.main_measure).isNotNull()
    )


def current_prices(tables: TableReader) -> DataFrame:
    """Return the non-null prices of the latest batches, with market, delivery date and currency.

    Each market and area has one such price per period, so the size of a series is bounded by its date range, however
    large or skewed the stored history is. The analytics rely on this when applying window functions to a series.
    """
    return current_values(tables, PRICE, carry=["currency"])


def daily_price_figures(
    tables: TableReader, *aggregates: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate :func:`current_prices` by market, day, area and any additional grouping keys in ``by``.

    Prices are pre-aggregated per batch map-side, so only the aggregates are shuffled for the join to the latest
    batches. Additional keys produce too many groups for this to help, so in that case the prices are repartitioned
    once by ``batch_id``, which is kept in the result.
    """
    prices = tables.read(PRICE.period_table)
    if by:
        prices = spread(prices, prices.count(), "batch_id")
    latest = latest_batch(feed_batches(tables, PRICE), carry=["currency"])
    stats = (
        prices.where(all_not_null("price"))
        .groupBy("batch_id", "area_code", *by)
        .agg(*aggregates)
    )
    return (
        stats.join(latest.hint("merge"), "batch_id")
        if by
        else stats.join(latest, "batch_id").drop("batch_id")
    )


def batch_contents(
    tables: TableReader, feeds: Iterable[Feed] = STANDARD_FEEDS
) -> DataFrame:
    """Compute ``stored_rows`` and the main measure's ``measure_sum`` for each feed and non-empty batch."""
    return union_all(
        tables.read(feed.period_table)
        .groupBy("batch_id")
        .agg(
            count("*").alias("stored_rows"),
            F.sum(feed.main_measure).alias("measure_sum"),
        )
        .withColumn("feed", lit(feed.name))
        for feed in feeds
    )


def batches_with_stats(
    tables: TableReader, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> DataFrame:
    """Return every header joined to its :func:`batch_contents`. ``stored_rows`` is 0 for an empty batch."""
    headers = union_all(
        map(tables.read, dict.fromkeys(feed.header_table for feed in feeds))
    )
    batch_stats = headers.join(
        batch_contents(tables, feeds), ["feed", "batch_id"], "left"
    )
    return batch_stats.fillna({"stored_rows": 0})
