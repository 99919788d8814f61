"""Compare a published report with its recomputed version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from wattledger.functions.measures import DECIMAL
from wattledger.operators.frames import union_all
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS, filter_dated_batches
from wattledger.operators.spreading import spread
from wattledger.operators.views import KEY_COLUMNS, Layout

_PERIOD_KEYS = [*DELIVERY_DAY_COLUMNS, "delivery_start", "delivery_end"]
# A report row takes about as much memory as this many period rows.
_ROW_WEIGHT = 4

CORRECTION_COLUMNS = {
    **{name: KEY_COLUMNS[name] for name in _PERIOD_KEYS},
    "measure": "string",
    "row_change": "string",
    "row_no": "int",
    "old_value": DECIMAL,
    "new_value": DECIMAL,
}


def with_loads(days: DataFrame, batches: DataFrame, layout: Layout) -> DataFrame:
    """Add ``loads`` to each market day: a 128-bit fingerprint of its batches and the view layout.

    Stored batches are immutable, so an unchanged fingerprint means the day's report rows are unchanged.
    """
    hash_inputs = [
        lit(repr(layout)),
        "batch_id",
        "feed",
        "delivery_area",
        "request_id",
        "version",
        "updated_at",
    ]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20,0)")).cast("string")
        for seed in range(2)
    )
    fingerprints_df = (
        filter_dated_batches(batches)
        .groupBy(*DELIVERY_DAY_COLUMNS)
        .agg(concat_ws(" ", *hash_sums).alias("loads"))
    )
    return days.join(fingerprints_df, DELIVERY_DAY_COLUMNS, "left").fillna(
        {"loads": ""}
    )


def days_to_restate(published_df: DataFrame, due_df: DataFrame) -> DataFrame:
    """Return the market days that appear in only one input or whose ``loads`` fingerprint has changed.

    ``loads`` comes from ``due_df`` and is null for days that are not due. Dates are strings, as in a report.
    """
    due_df = due_df.withColumn("delivery_date", col("delivery_date").cast("string"))
    dfs = published_df.withColumnRenamed("loads", "held"), due_df
    days = (
        union_all(dfs)
        .groupBy(*DELIVERY_DAY_COLUMNS)
        .agg(F.max("loads").alias("loads"), F.max("held").alias("held"))
    )
    return days.where(
        col("loads").isNull() | ~col("loads").eqNullSafe(col("held"))
    ).drop("held")


def differing_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return all periods of the market days where two reports differ, with nullable ``old`` and ``new`` row structs.

    ``row_no`` is the period's position among the day's new rows. A single shuffle by market and date, with at most
    one day's periods per key, serves both the aggregation and the windows.
    """
    dfs = old.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))
    # The struct is built after the shuffle to avoid shuffling every key column twice.
    row = struct(*new.columns)
    is_new = col("is_new")
    day_window = Window.partitionBy(*DELIVERY_DAY_COLUMNS)
    ordered_window = day_window.orderBy(
        col("delivery_start").cast("timestamp"), asc_nulls_last("delivery_end")
    )
    return (
        spread(
            union_all(dfs), len(dfs) * old.count() * _ROW_WEIGHT, *DELIVERY_DAY_COLUMNS
        )
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.max(when(~is_new, row)).alias("old"),
            F.max(when(is_new, row)).alias("new"),
        )
        .withColumn(
            "row_no", when(col("new").isNotNull(), count("new").over(ordered_window))
        )
        .withColumn(
            "differs", bool_or(~col("old").eqNullSafe(col("new"))).over(day_window)
        )
        .where("differs")
    )


def build_corrections(diff_df: DataFrame) -> DataFrame:
    """Return one row per changed measure in :func:`differing_days`. A missing row's measures are treated as null."""

    def pair_values(measure: str) -> Column:
        values = (col(side)[measure].alias(f"{side}_value") for side in ("old", "new"))
        return struct(lit(measure).alias("measure"), *values)

    measures = [
        name for name in diff_df.schema["new"].dataType.names if name not in KEY_COLUMNS
    ]
    row_change = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        diff_df.select(
            *_PERIOD_KEYS,
            row_change.alias("row_change"),
            "row_no",
            inline(array(*map(pair_values, measures))),
        )
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            *(
                col(name).cast(data_type)
                for name, data_type in CORRECTION_COLUMNS.items()
            )
        )
    )
