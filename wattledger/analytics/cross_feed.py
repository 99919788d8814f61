"""Analyses that join the latest batches of different feeds.

Each day's batches are first matched using the small header tables. One feed's rows are then tagged with their
partner batch id and joined directly to the other feed's table. That table, usually the much larger price table,
is therefore shuffled once, on numeric keys. This avoids key skew even if one market or area dominates the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sequence,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from wattledger.feeds import CAPACITY, FLOW, INDEX, PRICE, VOLUME, Feed
from wattledger.functions.aggregates import exact_mean, has_multiple_values
from wattledger.functions.clock import (
    MICROS_PER_HOUR,
    local_time_to_utc,
    micros_between,
)
from wattledger.functions.logic import all_not_null
from wattledger.functions.measures import DECIMAL
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    current_values,
    feed_batches,
    latest_batch,
    latest_rows,
)
from wattledger.operators.spreading import spread
from wattledger.sources.tables import TableReader

_AREA_PERIOD_KEY = [*DELIVERY_DAY_COLUMNS, "area_code", "delivery_start"]
_PERIOD_COLUMNS = ["delivery_start", "delivery_end"]
_PRICE_KEY = ["partner_id", *_PERIOD_COLUMNS, "area_code"]
_DELIVERY_AREA_KEY = ["delivery_area"]

# Expected range of a delivery date's periods, in hours from its UTC midnight.
_FIRST_HOUR, _LAST_HOUR = -3, 25


def _get_rows_with_partner_id(
    tables: TableReader,
    feed: Feed,
    partner_feed: Feed = PRICE,
    extra_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Return a feed's latest rows with ``partner_id``, the partner feed's latest batch per day and ``extra_keys``."""
    batches = latest_batch(
        feed_batches(tables, feed), _DELIVERY_AREA_KEY if feed is FLOW else ()
    )
    partner_batches = latest_batch(
        feed_batches(tables, partner_feed), extra_keys
    ).withColumnRenamed("batch_id", "partner_id")
    return tables.read(feed.period_table).join(
        batches.join(partner_batches, [*DELIVERY_DAY_COLUMNS, *extra_keys], how),
        "batch_id",
    )


def _rename_to_partner_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("batch_id", "partner_id")


def _read_partner_table(tables: TableReader, feed: Feed) -> DataFrame:
    """Read all rows of a feed. The merge hint keeps Spark from broadcasting a table that only looks small on disk."""
    return _rename_to_partner_id(tables.read(feed.period_table)).hint("merge")


def _read_non_null_prices(tables: TableReader) -> DataFrame:
    return _read_partner_table(tables, PRICE).where(all_not_null("price"))


def _month_start() -> Column:
    return trunc("delivery_date", "month").alias("month_start")


def _decimal_duration_micros(
    start: Column | str = "delivery_start", end: Column | str = "delivery_end"
) -> Column:
    """Return the duration in microseconds as a decimal, so multiplying it by a measure stays exact."""
    return micros_between(start, end).cast("decimal(19,0)")


def _filter_positive_duration(df: DataFrame) -> DataFrame:
    return df.where(col("delivery_end") > col("delivery_start"))


def join_area_measures(tables: TableReader) -> DataFrame:
    """Build the combined view in long format by joining each price to its area's index, volumes and reported flow."""
    df = _rename_to_partner_id(latest_rows(tables, PRICE))
    columns = [*_AREA_PERIOD_KEY, "delivery_end", "price"]
    for feed in (INDEX, VOLUME, FLOW):
        measures = feed.area_maps[0].measures
        feed_df = _get_rows_with_partner_id(tables, feed).withColumnRenamed(
            "delivery_area", "area_code"
        )
        df = df.join(feed_df.select(*_PRICE_KEY, *measures), _PRICE_KEY, "left")
        columns += measures
    return df.select(*columns)


def _hour_bucket(micros_into_day: Column) -> Column:
    """Return the hour of the delivery day, clamped so that an outlier timestamp cannot cause a row explosion."""
    return least(
        greatest(floor(micros_into_day / MICROS_PER_HOUR), lit(_FIRST_HOUR)),
        lit(_LAST_HOUR),
    )


def _explode_hour_buckets(df: DataFrame) -> DataFrame:
    """Explode each period into one row per overlapping hour ``bucket``. Non-positive durations get one null bucket."""
    start, end = (
        micros_between(local_time_to_utc("delivery_date"), bound)
        for bound in _PERIOD_COLUMNS
    )
    buckets = when(end > start, sequence(_hour_bucket(start), _hour_bucket(end - 1)))
    return df.withColumn("first_bucket", _hour_bucket(start)).withColumn(
        "bucket", explode_outer(buckets)
    )


def compute_index_basis(tables: TableReader) -> DataFrame:
    """Compute the difference between each index and the overlap-weighted mean auction price for its period.

    The range join uses hour buckets to avoid a cross join. Each pair is counted only in its first shared bucket.
    """
    join_key = ["partner_id", "bucket", "area_code"]
    quotes = _explode_hour_buckets(
        _filter_positive_duration(_rename_to_partner_id(current_values(tables, PRICE)))
    )
    quotes = quotes.select(
        *join_key, struct("first_bucket", "price", *_PERIOD_COLUMNS).alias("quote")
    )
    # To avoid null-key skew, a day without prices falls back to its own batch id, which also matches no price.
    indices = _get_rows_with_partner_id(tables, INDEX, how="left").withColumn(
        "partner_id", coalesce("partner_id", "batch_id")
    )
    overlap = _decimal_duration_micros(
        greatest("delivery_start", "quote.delivery_start"),
        least("delivery_end", "quote.delivery_end"),
    )
    is_first_shared_bucket = col("quote").isNotNull() & (
        col("bucket") == greatest("first_bucket", "quote.first_bucket")
    )
    return (
        _explode_hour_buckets(indices.where(all_not_null("price_index")))
        .join(quotes, join_key, "left")
        .withColumn("weight", when(is_first_shared_bucket & (overlap > 0), overlap))
        .groupBy(*_AREA_PERIOD_KEY, "price_index")
        .agg(
            count("weight").alias("periods"),
            (F.sum(col("quote.price") * col("weight")) / F.sum("weight"))
            .cast(DECIMAL)
            .alias("auction_price"),
        )
        .withColumn(
            "basis", (col("price_index") - col("auction_price")).cast("decimal(38,6)")
        )
    )


def compute_volume_weighted_prices(tables: TableReader) -> DataFrame:
    """Compute monthly purchased energy, turnover and volume-weighted price per area.

    Volumes are in megawatts, so they are multiplied by the period duration.
    """
    return (
        _filter_positive_duration(_get_rows_with_partner_id(tables, VOLUME))
        .where(all_not_null("buy_mwh"))
        .join(_read_non_null_prices(tables), _PRICE_KEY)
        .withColumn("energy", col("buy_mwh") * _decimal_duration_micros())
        .groupBy("market", "area_code", _month_start())
        .agg(
            count("*").alias("periods"),
            (F.sum("energy").cast("double") / MICROS_PER_HOUR).alias("energy_mwh"),
            (
                F.sum(col("price").cast("double") * col("energy")) / MICROS_PER_HOUR
            ).alias("turnover"),
        )
        .withColumn("weighted_price", try_divide("turnover", "energy_mwh"))
    )


def compute_volume_sensitivity(tables: TableReader, min_periods: int = 24) -> DataFrame:
    """Fit a least-squares regression of buy volume on price per market and area; null if price is constant."""
    covariance = when(has_multiple_values("buy_mwh"), covar_pop("price", "buy_mwh"))
    price_variance = when(has_multiple_values("price"), var_pop("price"))
    slope = try_divide(coalesce(covariance, lit(0.0)), price_variance)
    return (
        _get_rows_with_partner_id(tables, VOLUME)
        .where(all_not_null("buy_mwh"))
        .join(
            _read_non_null_prices(tables), ["partner_id", "delivery_start", "area_code"]
        )
        .groupBy("market", "area_code")
        .agg(
            count("*").alias("periods"),
            slope.alias("slope"),
            (exact_mean("buy_mwh") - slope * exact_mean("price")).alias("intercept"),
            try_divide(covariance**2, price_variance * var_pop("buy_mwh")).alias(
                "r_squared"
            ),
        )
        .where(col("periods") >= min_periods)
    )


def compute_link_utilisation(tables: TableReader) -> DataFrame:
    """Compute each link's daily utilisation of the capacity offered in the dominant flow direction."""
    capacities = (
        _read_partner_table(tables, CAPACITY)
        .where(col("import_connection_area") == col("export_connection_area"))
        .withColumnRenamed("import_connection_area", "connection_area")
    )
    is_importing = col("flow_import") >= col("flow_export")
    flow = greatest("flow_import", "flow_export")
    limit = when(is_importing, col("import_value")).otherwise(col("export_value"))
    return (
        _get_rows_with_partner_id(tables, FLOW, CAPACITY, _DELIVERY_AREA_KEY)
        .join(capacities, ["partner_id", *_PERIOD_COLUMNS, "connection_area"])
        .where(
            all_not_null("flow_import", "flow_export", "import_value", "export_value")
        )
        .groupBy(*DELIVERY_DAY_COLUMNS, "delivery_area", "connection_area")
        .agg(
            count("*").alias("periods"),
            count_if((limit > 0) & (flow >= limit)).alias("full_periods"),
            count_if(flow > limit).alias("over_periods"),
            count_if(limit == 0).alias("closed_periods"),
            try_divide(F.sum(flow).cast("double"), F.sum(limit).cast("double")).alias(
                "utilisation"
            ),
        )
    )


def compute_congestion_rent(tables: TableReader) -> DataFrame:
    """Compute each link's monthly congestion rent: net import times the price difference between its areas.

    A period is adverse if power flowed towards the cheaper area. A link reported by both areas appears twice.
    """
    flows = _filter_positive_duration(_get_rows_with_partner_id(tables, FLOW)).where(
        all_not_null("flow_import", "flow_export")
    )
    # Both joins reuse the same shuffle of the price table.
    for area_column, price_column in (
        ("delivery_area", "own_price"),
        ("connection_area", "other_price"),
    ):
        area_prices = _read_non_null_prices(tables).withColumnsRenamed(
            {"area_code": area_column, "price": price_column}
        )
        flows = flows.join(area_prices, ["partner_id", *_PERIOD_COLUMNS, area_column])
    energy = (col("flow_import") - col("flow_export")).cast("double") * (
        micros_between(*_PERIOD_COLUMNS) / MICROS_PER_HOUR
    )
    rent = energy * (col("own_price") - col("other_price")).cast("double")
    return flows.groupBy(
        "market", "delivery_area", "connection_area", _month_start()
    ).agg(
        count("*").alias("periods"),
        F.sum(energy).alias("net_import_mwh"),
        F.sum(rent).alias("rent"),
        count_if(rent < 0).alias("adverse_periods"),
    )


def compute_energy_balance(tables: TableReader) -> DataFrame:
    """Compute net purchased energy, net import and their largest gap in megawatts per area and day.

    For each link, use the area's own reported flow, falling back to the negated flow reported by the other area.
    """
    inflow = col("flow_import") - col("flow_export")

    def build_endpoint(area_column: str, other_column: str, is_own: bool) -> Column:
        report = struct(
            lit(is_own).alias("is_own"), (inflow if is_own else -inflow).alias("inflow")
        )
        return struct(
            col(area_column).alias("area_code"),
            col(other_column).alias("other"),
            report.alias("report"),
        )

    endpoints = array(
        build_endpoint("delivery_area", "connection_area", True),
        build_endpoint("connection_area", "delivery_area", False),
    )
    reports = (
        _get_rows_with_partner_id(tables, FLOW, VOLUME)
        .where(
            all_not_null("flow_import", "flow_export")
            & (col("connection_area") != col("delivery_area"))
        )
        .select(
            "partner_id", *DELIVERY_DAY_COLUMNS, *_PERIOD_COLUMNS, inline(endpoints)
        )
    )
    # Shuffle each side once and reuse the partitioning for both aggregations and the join.
    row_count = (
        2 * tables.read(FLOW.period_table).count()
        + tables.read(VOLUME.period_table).count()
    )
    volumes = _filter_positive_duration(_read_partner_table(tables, VOLUME)).where(
        all_not_null("buy_mwh", "sell_mwh")
    )
    inflows = (
        spread(reports, row_count, *_PRICE_KEY)
        .groupBy(*_PRICE_KEY, *DELIVERY_DAY_COLUMNS, "other")
        .agg(max_by("report.inflow", "report.is_own").alias("inflow"))
        .groupBy(*_PRICE_KEY, *DELIVERY_DAY_COLUMNS)
        .agg(F.sum("inflow").alias("inflow"))
    )
    net_bought = col("buy_mwh") - col("sell_mwh")

    def sum_energy_mwh(power: Column) -> Column:
        return (F.sum(power * _decimal_duration_micros()) / MICROS_PER_HOUR).cast(
            "decimal(38,6)"
        )

    return (
        spread(volumes, row_count, *_PRICE_KEY)
        .join(inflows, _PRICE_KEY)
        .groupBy(*DELIVERY_DAY_COLUMNS, "area_code")
        .agg(
            count("*").alias("periods"),
            sum_energy_mwh(net_bought).alias("net_bought_mwh"),
            sum_energy_mwh(col("inflow")).alias("net_import_mwh"),
            F.max(F.abs(net_bought - col("inflow")))
            .cast("decimal(38,6)")
            .alias("max_gap"),
        )
    )
