"""Time series analysis of :func:`wattledger.operators.latest.current_prices`.

A series is keyed by market and area. It has one current price per period, about 35,000 a year at the finest
resolution, so window partitions stay small regardless of market size or fetch frequency.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from wattledger.functions.aggregates import exact_mean
from wattledger.functions.clock import (
    MARKET_ZONE,
    local_date,
    local_hour,
    epoch_hour,
    hour_start,
    local_time_to_utc,
)
from wattledger.functions.measures import MILLION, to_millionths
from wattledger.operators.latest import daily_price_figures
from wattledger.operators.spreading import spread
from wattledger.sources.tables import TableReader

SERIES_KEY = ["market", "area_code"]

# Scales a median absolute deviation so that scores of normally distributed prices are z-scores.
_NORMAL_QUARTILE = 0.6745


def resample_hourly(
    prices: DataFrame, max_age_hours: int = 6, zone: str = MARKET_ZONE
) -> DataFrame:
    """Resample to hourly mean prices, covering every hour of each local day on which a series has a price.

    Missing hours are forward-filled from a price at most ``max_age_hours`` old. Each hour with a price
    generates its adjacent grid rows, which avoids joining a calendar table.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    day = local_date(hour_start(col("hour")), zone)
    # Most periods are hourly, so aggregation barely reduces the data. It shares one shuffle with the window.
    hourly_prices = (
        spread(prices, prices.count(), *SERIES_KEY)
        .groupBy(*SERIES_KEY, epoch_hour("delivery_start").alias("hour"))
        .agg(exact_mean("price").alias("price"))
        .withColumns(
            {
                "first_of_day": epoch_hour(local_time_to_utc(day, zone=zone)),
                "first_of_next_day": epoch_hour(
                    local_time_to_utc(date_add(day, 1), zone=zone)
                ),
                "previous": lag(struct("hour", "price")).over(series_window),
                "next_hour": lead("hour").over(series_window),
            }
        )
    )
    has_previous_in_day = col("previous.hour") >= col("first_of_day")
    first_slot = when(has_previous_in_day, col("hour")).otherwise(col("first_of_day"))
    last_slot = least("next_hour", "first_of_next_day") - 1
    fill_source = when(col("slot") < col("hour"), col("previous")).otherwise(
        struct("hour", "price")
    )
    age = col("slot") - fill_source["hour"]
    return hourly_prices.withColumn(
        "slot", explode(sequence(first_slot, last_slot))
    ).select(
        *SERIES_KEY,
        hour_start(col("slot")).alias("hour_start"),
        when(age <= max_age_hours, fill_source["price"]).alias("price"),
        when(age <= max_age_hours, age).cast("int").alias("age_hours"),
    )


def find_negative_episodes(prices: DataFrame) -> DataFrame:
    """Find contiguous runs of negative prices, merging adjacent or overlapping periods, including across days."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "delivery_start", "delivery_date"
    )
    max_previous_end = F.max("delivery_end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        prices.where((col("price") < 0) & (col("delivery_end") > col("delivery_start")))
        .withColumn("after_break", col("delivery_start") > max_previous_end)
        .withColumn("episode", count_if("after_break").over(series_window))
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("delivery_start").alias("episode_start"),
            F.max("delivery_end").alias("episode_end"),
            count("*").alias("periods"),
            F.min("price").alias("min_price"),
        )
        .drop("episode")
    )


def compute_rolling_stats(tables: TableReader, window_days: int = 7) -> DataFrame:
    """Compute the daily mean, previous day's mean, and mean and standard deviation over trailing calendar days.

    The window runs over daily aggregates. Their squared deviations are pooled around the rolling mean, which
    avoids the precision loss of subtracting two sums of squares.
    """
    daily_stats = daily_price_figures(
        tables,
        count("*").alias("periods"),
        F.sum("price").alias("total"),
        exact_mean("price").alias("day_mean"),
        var_pop("price").alias("variance"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    rolling_window = series_window.rangeBetween(1 - window_days, 0)
    rolling_stats = daily_stats.withColumn(
        "day", unix_date("delivery_date")
    ).withColumns(
        {
            "previous_mean": F.max("day_mean").over(series_window.rangeBetween(-1, -1)),
            "week_periods": F.sum("periods").over(rolling_window),
            "week_mean": F.sum("total").over(rolling_window).cast("double")
            / F.sum("periods").over(rolling_window),
            "varies": F.min("lowest").over(rolling_window)
            < F.max("highest").over(rolling_window),
            "week_days": collect_list(struct("periods", "day_mean", "variance")).over(
                rolling_window
            ),
        }
    )

    def add_squared_deviations(acc: Column, day: Column) -> Column:
        return acc + day["periods"] * (
            day["variance"] + (day["day_mean"] - col("week_mean")) ** 2
        )

    sum_of_squares = when(
        col("varies"), aggregate("week_days", lit(0.0), add_squared_deviations)
    ).otherwise(0.0)
    stddev = sqrt(try_divide(sum_of_squares, col("week_periods") - 1)).alias(
        "week_stddev"
    )
    return rolling_stats.select(
        *SERIES_KEY,
        "delivery_date",
        "day_mean",
        "previous_mean",
        "week_periods",
        "week_mean",
        stddev,
    )


def _with_doubled_median(
    df: DataFrame, output_column: str, value_column: str, group_key: list[str]
) -> DataFrame:
    """Add ``group_size`` and twice each group's median. Summing the two middle values keeps the result an integer."""
    rank_window = Window.partitionBy(*group_key).orderBy(value_column)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    middle_value = when(
        F.abs(2 * col("rank") - col("group_size") - 1) <= 1, col(value_column)
    )
    rank_columns = {
        "rank": row_number().over(rank_window),
        "group_size": count("*").over(group_window),
    }
    return df.withColumns(rank_columns).withColumn(
        output_column,
        F.min(middle_value).over(group_window) + F.max(middle_value).over(group_window),
    )


def detect_anomalies(
    prices: DataFrame,
    threshold: float = 3.5,
    min_prices: int = 14,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Return prices that are outliers for their series and hour of the day.

    Uses the modified z-score of Iglewicz and Hoaglin, which is median-based and therefore robust to the
    spikes it detects. Hours with fewer than ``min_prices`` prices or zero median absolute deviation are skipped.
    """
    group_key = [*SERIES_KEY, "hour"]
    scaled_prices = prices.withColumns(
        {"hour": local_hour("delivery_start", zone), "units": to_millionths("price")}
    )
    deviation_x2 = 2 * col("units") - col("median_x2")
    centred_prices = (
        _with_doubled_median(scaled_prices, "median_x2", "units", group_key)
        .where(col("group_size") >= min_prices)
        .withColumn("distance_x2", F.abs(deviation_x2))
    )
    score = _NORMAL_QUARTILE * try_divide(2 * deviation_x2, col("spread_x4"))
    return (
        _with_doubled_median(centred_prices, "spread_x4", "distance_x2", group_key)
        .withColumns({"median_price": col("median_x2") / (2 * MILLION), "score": score})
        .where(F.abs("score") > threshold)
        .select(
            "market",
            "delivery_date",
            "area_code",
            "delivery_start",
            "price",
            "median_price",
            "score",
        )
    )
