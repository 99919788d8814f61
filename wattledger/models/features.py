"""Calendar, lag and rolling-window features for forecasting a delivery period.

A series is one area of one market. Windows over a series use bounded date ranges and share a single shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    date_add,
    lit,
    map_from_entries,
    sin,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from wattledger.functions.clock import (
    MARKET_ZONE,
    local_hour,
    local_time_to_utc,
    micros_between,
)
from wattledger.operators.spreading import spread

SERIES_KEYS = ("market", "area_code")

# Maximum lookback of any feature.
HISTORY_DAYS = 28


def is_weekend() -> Column:
    """Return whether the delivery date is a Saturday or Sunday."""
    return weekday("delivery_date") >= 5


def with_history(
    series: DataFrame,
    value: Column,
    keys: Sequence[str] = SERIES_KEYS,
    row_count: int | None = None,
) -> DataFrame:
    """Add lag and rolling features, keeping only rows with a value 24 hours earlier on the previous delivery date.

    That lagged value is added as ``previous``. ``recent_mean``, ``recent_low`` and the ``usual`` baseline cover the
    same time of day over the lookback window. ``usual`` is the mean over days of the same type (weekend or workday)
    if ``has_like_days``, and ``recent_mean`` otherwise. ``day_mean``, ``day_low`` and a positive ``scale`` cover the
    whole previous day. Triggers a count unless an approximate ``row_count`` is given.
    """
    weekend = is_weekend()
    df = spread(
        series, series.count() if row_count is None else row_count, *keys
    ).withColumns(
        {
            "_value": value,
            "_number": value.cast("double"),
            "_day": unix_date("delivery_date"),
            "_slot": micros_between(
                local_time_to_utc("delivery_date"), "delivery_start"
            ),
        }
    )
    numeric_value = col("_number")
    previous_day_window = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-1, -1)
    df = df.withColumns(
        {
            "day_mean": avg(numeric_value).over(previous_day_window),
            "day_low": F.min(numeric_value).over(previous_day_window),
            "scale": avg(F.abs(numeric_value)).over(previous_day_window) + 1,
        }
    )
    slot_window = Window.partitionBy(*keys, "_slot").orderBy("_day")
    lookback = slot_window.rangeBetween(-HISTORY_DAYS, -1)
    weekend_mean, workday_mean = (
        avg(when(cond, numeric_value)).over(lookback) for cond in (weekend, ~weekend)
    )
    df = df.withColumns(
        {
            "previous": F.max("_value").over(slot_window.rangeBetween(-1, -1)),
            "recent_mean": avg(numeric_value).over(lookback),
            "recent_low": F.min(numeric_value).over(lookback),
            "usual": when(weekend, weekend_mean).otherwise(workday_mean),
        }
    )
    return (
        df.where(col("previous").isNotNull())
        .withColumns(
            {
                "has_like_days": col("usual").isNotNull(),
                "usual": coalesce("usual", "recent_mean"),
            }
        )
        .withColumn("hour", local_hour("delivery_start", MARKET_ZONE))
        .drop("_value", "_number", "_day", "_slot")
    )


def with_previous_day(
    df: DataFrame, daily_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of ``daily_df`` for each row's previous delivery date, or nulls if there is no match.

    ``daily_df`` must have one row per series and date. Its rows are joined as one map per series, which avoids
    reshuffling the output of :func:`with_history`.
    """
    value_cols = daily_df.drop(*keys, "delivery_date").columns
    entry = struct(date_add("delivery_date", 1), struct(*value_cols))
    valid_days = daily_df.where(col("delivery_date").isNotNull())
    series_lookup = valid_days.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("_days")
    )
    joined = df.join(series_lookup.hint("merge"), list(keys), "left")
    enriched = joined.withColumn(
        "_found", try_element_at("_days", col("delivery_date"))
    )
    return enriched.select(*df.columns, "_found.*")


def scaled_deviation(col_name: str, limit: float = 1.0) -> Column:
    """Return a column's deviation from the ``usual`` baseline, divided by ``scale`` and clipped to +/- ``limit``.

    Scaling lets series of any magnitude share a model. Clipping keeps outliers from dominating a least-squares fit.
    """
    deviation = (col(col_name).cast("double") - col("usual")) / col("scale")
    return (
        when(deviation > limit, limit)
        .when(deviation < -limit, -limit)
        .otherwise(deviation)
    )


def from_scaled_deviation(predicted: Column) -> Column:
    """Convert a predicted :func:`scaled_deviation` back to the series' original units."""
    return col("usual") + col("scale") * predicted


def level_features() -> dict[str, Column]:
    """Return the series' recent levels as scaled deviations from the period's baseline."""
    return {
        "from_previous": scaled_deviation("previous", 0.5),
        "from_recent": scaled_deviation("recent_mean", 0.5),
        "from_day": scaled_deviation("day_mean", 3.0),
    }


def profile_features(day_types: dict[str, Column], harmonics: int) -> dict[str, Column]:
    """Return hour-of-day Fourier terms per day type, so a linear model can fit a daily profile for each."""
    fourier_terms = {"level": lit(1.0)}
    for order in range(1, harmonics + 1):
        angle = col("hour") * (order * math.tau / 24)
        fourier_terms |= {f"sin{order}": sin(angle), f"cos{order}": cos(angle)}
    return {
        f"{day_type}_{name}": indicator.cast("double") * term
        for day_type, indicator in day_types.items()
        for name, term in fourier_terms.items()
    }


def weekly_profile(harmonics: int) -> dict[str, Column]:
    """Return separate daily profile features for workdays and weekends."""
    return profile_features(
        {"workday": ~is_weekend(), "weekend": is_weekend()}, harmonics
    )


def calendar_features(harmonics: int) -> dict[str, Column]:
    """Return the weekly profile, Monday and Saturday indicators, and cold-start profiles for unseen day types."""
    weekend = is_weekend()
    is_cold_start = ~col("has_like_days")
    cold_starts = {
        "first_weekend": is_cold_start & weekend,
        "first_workday": is_cold_start & ~weekend,
    }
    transitions = {
        "monday": weekday("delivery_date") == 0,
        "saturday": weekday("delivery_date") == 5,
    }
    return (
        weekly_profile(harmonics)
        | profile_features(transitions, 0)
        | profile_features(cold_starts, harmonics - 1)
    )
