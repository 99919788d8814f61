"""Queries for reading and exporting the serving views."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, collect_set, count, lit

from wattledger.analytics.cross_feed import join_area_measures
from wattledger.feeds import CAPACITY, FLOW, INDEX, PRICE, VOLUME
from wattledger.functions.aggregates import wide_sum
from wattledger.functions.clock import HOME_ZONE, Day, window_label
from wattledger.operators.frames import union_all
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    feed_batches,
    latest_batch,
    served_batches,
)
from wattledger.operators.views import (
    DEFAULT_LAYOUT,
    FEED_VIEWS,
    KEY_COLUMNS,
    LatestViews,
    Layout,
    measure_total,
)
from wattledger.plans.exporting import export_views
from wattledger.sources.csv_files import read_export
from wattledger.sources.scratch import create_scratch_folder
from wattledger.sources.tables import BATCHES
from wattledger.sources.warehouse import open_tables

FIRST_PRICES_SQL = """
    SELECT * FROM latest_da_prices
    ORDER BY delivery_start, market, delivery_date, delivery_end NULLS LAST
    LIMIT 100
"""


def _open_latest_views(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> LatestViews:
    return LatestViews(open_tables(spark, data_dir), layout)


def latest_da_combined(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the main view: the latest prices, indices, volumes, capacities and flows per period, in wide format."""
    return _open_latest_views(spark, data_dir, layout).combined()


def latest_da_prices(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest prices for each period, with one column per area."""
    return _open_latest_views(spark, data_dir, layout).of(PRICE)


def latest_da_idx_prices(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest price indices for each period, with one column per area."""
    return _open_latest_views(spark, data_dir, layout).of(INDEX)


def latest_da_volumes(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest buy and sell volumes for each period, pivoted by area."""
    return _open_latest_views(spark, data_dir, layout).of(VOLUME)


def latest_da_capacity(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest interconnector capacity for each period, in both directions."""
    return _open_latest_views(spark, data_dir, layout).of(CAPACITY)


def latest_da_flow(
    spark: SparkSession, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the latest exports and imports for each period, pivoted by reporting area."""
    return _open_latest_views(spark, data_dir, layout).of(FLOW)


def combined_for_date(
    spark: SparkSession, data_dir: str, day: Day | None = "2025-10-26"
) -> DataFrame:
    """Return the combined view for one delivery date; ``None`` means tomorrow."""
    return _open_latest_views(spark, data_dir).on_date(day).combined()


def sql_view_access(
    spark: SparkSession, data_dir: str, sql: str = FIRST_PRICES_SQL
) -> DataFrame:
    """Run a SQL query against any of the six views."""
    return _open_latest_views(spark, data_dir).sql(sql)


def latest_area_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, index, volumes and flows in long format, for all areas rather than just two."""
    return join_area_measures(open_tables(spark, data_dir))


def latest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch served for each feed and date, with the number of batches it superseded."""
    return served_batches(open_tables(spark, data_dir).read(BATCHES))


def latest_batch_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch ID for each market, delivery date and feed."""
    return latest_batch(open_tables(spark, data_dir).read(BATCHES), per=["feed"])


def latest_batch_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest flow batch ID for each market, delivery date and reporting area."""
    return latest_batch(
        feed_batches(open_tables(spark, data_dir), FLOW), per=["delivery_area"]
    )


def time_window_label(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Return all distinct price periods with the local time label used in the views."""
    period_columns = ["delivery_start", "delivery_end"]
    periods = (
        open_tables(spark, data_dir)
        .read(PRICE.period_table)
        .select(*period_columns)
        .distinct()
    )
    return periods.withColumn("time_window_gmt", window_label(*period_columns, zone))


def view_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five feed views to CSV, read them back, and summarize each by market and delivery date."""
    export_dir = create_scratch_folder(spark, "export").path
    export_views(open_tables(spark, data_dir), FEED_VIEWS, export_dir).raise_failures()

    def read_row_stats(view_name: str) -> DataFrame:
        df = read_export(spark, export_dir, DEFAULT_LAYOUT.table(view_name))
        measures = [col(name) for name in df.columns if name not in KEY_COLUMNS]
        non_null_count = reduce(
            add, (measure.isNotNull().cast("int") for measure in measures)
        )
        total = measure_total(df)
        return df.select(
            lit(view_name).alias("view_name"),
            *KEY_COLUMNS,
            non_null_count.alias("count"),
            total.alias("total")
        )

    return (
        union_all(map(read_row_stats, FEED_VIEWS))
        .groupBy("view_name", *DELIVERY_DAY_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.sum("count").alias("value_count"),
            wide_sum("total").alias("value_sum"),
            F.min("delivery_start").alias("first_start"),
            F.max("delivery_end").alias("last_end"),
            # A day has few labels, so collect_set combines them map-side. A distinct count would shuffle every row.
            array_size(collect_set("time_window_gmt")).cast("bigint").alias("labels"),
        )
    )
