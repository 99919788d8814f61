"""Data quality checks on stored batches: completeness, reconciliation with the log, and cross-batch consistency."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from wattledger.feeds import CAPACITY, FLOW
from wattledger.functions.clock import (
    MARKET_ZONE,
    MICROS_PER_MINUTE,
    local_date,
    day_minutes,
    local_time_to_utc,
    micros_between,
)
from wattledger.functions.logic import any_of, all_not_null
from wattledger.operators.frames import join_null_safe, union_all
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    area_of,
    latest_batch,
    filter_dated_batches,
)
from wattledger.operators.spreading import spread

# Published daily totals are rounded to one decimal place, so they may be off by half a rounding step.
TOTAL_TOLERANCE = Decimal("0.05")

# Batches that share these keys are repeated fetches of the same data.
_FETCH_KEYS = ["feed", *DELIVERY_DAY_COLUMNS, "subject_area"]


def _with_subject_area(batches: DataFrame) -> DataFrame:
    return filter_dated_batches(batches).withColumn(
        "subject_area", area_of(CAPACITY, FLOW)
    )


def superseded_batches(batches: DataFrame, cutoff_date: date) -> DataFrame:
    """Return batches dated before ``cutoff_date`` that were superseded by a later fetch. No view reads them."""
    old_batches = _with_subject_area(batches.where(col("delivery_date") < cutoff_date))
    latest_ids = old_batches.groupBy(*_FETCH_KEYS).agg(
        F.max("batch_id").alias("batch_id")
    )
    return old_batches.join(latest_ids, "batch_id", "left_anti").drop("subject_area")


def area_coverage(batches: DataFrame) -> DataFrame:
    """Return the batch count, including re-fetches, and the delivery date range per reporting area."""
    return batches.groupBy("delivery_area").agg(
        count("*").alias("batch_count"),
        F.min("delivery_date").alias("min_date"),
        F.max("delivery_date").alias("max_date"),
    )


def row_density(periods: DataFrame) -> DataFrame:
    """Compute rows per day for each area, including superseded batches. Days are a difference of UTC dates."""
    return (
        periods.groupBy("area_code")
        .agg(
            count("*").alias("row_count"),
            F.min("delivery_start").alias("min_date"),
            F.max("delivery_start").alias("max_date"),
        )
        .withColumn(
            "num_days", datediff(local_date("max_date"), local_date("min_date"))
        )
        .withColumn("hours_per_day", F.expr("row_count div nullif(num_days, 0)"))
    )


def day_completeness(
    price_batches: DataFrame, prices: DataFrame, zone: str = MARKET_ZONE
) -> DataFrame:
    """Compare the minutes covered by each area's latest prices with the actual length of the delivery day.

    Overlaps are counted once. An area present only in superseded batches of the day is reported with zero coverage.
    """
    area_day_keys = [*DELIVERY_DAY_COLUMNS, "area_code"]
    day_start = local_time_to_utc("delivery_date", zone=zone)
    day_end = local_time_to_utc(date_add("delivery_date", 1), zone=zone)
    latest_batches = latest_batch(price_batches).withColumns(
        {"opens": day_start, "closes": day_end}
    )
    intervals = (
        prices.where(all_not_null("price", "delivery_end"))
        .join(latest_batches, "batch_id")
        .withColumns(
            {
                "start": greatest("delivery_start", "opens"),
                "end": least("delivery_end", "closes"),
            }
        )
        .where(col("start") < col("end"))
    )
    preceding_rows = (
        Window.partitionBy(*area_day_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = micros_between(
        greatest("start", F.max("end").over(preceding_rows)), "end"
    )
    coverage = (
        intervals.withColumn("micros", greatest(newly_covered, lit(0)))
        .groupBy(*area_day_keys)
        .agg(
            floor(F.sum("micros") / MICROS_PER_MINUTE)
            .cast("int")
            .alias("covered_minutes")
        )
    )
    batch_areas = prices.select("batch_id", "area_code").distinct()
    all_area_days = (
        batch_areas.join(filter_dated_batches(price_batches), "batch_id")
        .select(*area_day_keys)
        .distinct()
    )
    return (
        all_area_days.withColumn("day_minutes", day_minutes("delivery_date", zone))
        .join(coverage, area_day_keys, "left")
        .fillna({"covered_minutes": 0})
        .withColumn("is_complete", col("covered_minutes") == col("day_minutes"))
    )


def lineage_mismatches(log: DataFrame, batch_stats: DataFrame) -> DataFrame:
    """Find log rows whose batch is missing or differs in date or row count, and batches missing from the log."""
    logged = log.where(col("batch_id").isNotNull()).select(
        "batch_id",
        "request_id",
        col("delivery_date").alias("logged_date"),
        col("record_count").alias("logged_rows"),
    )
    finding = (
        when(col("feed").isNull(), "batch_missing")
        .when(~col("logged_date").eqNullSafe(col("delivery_date")), "date_differs")
        .when(~col("logged_rows").eqNullSafe(col("stored_rows")), "count_differs")
    )
    stored = batch_stats.select("batch_id", "feed", "delivery_date", "stored_rows")
    # Avoid a full outer join: Spark cannot split its skewed partitions if many log rows reference one batch.
    checked = logged.join(stored, "batch_id", "left").withColumn("finding", finding)
    unlogged = stored.join(
        logged.select("batch_id").distinct(), "batch_id", "left_anti"
    )
    return (
        union_all([checked, unlogged.withColumn("finding", lit("unlogged"))])
        .where(col("finding").isNotNull())
        .select(
            "batch_id", "request_id", "finding", "feed", "logged_rows", "stored_rows"
        )
    )


def stale_latest_batches(batch_stats: DataFrame) -> DataFrame:
    """Find latest batches with a lower version, older update time or fewer rows than a batch they superseded."""

    def has_regressed(column: str) -> Column:
        return (F.max(column) > max_by(column, "batch_id")).eqNullSafe(True)

    flags = {
        "lower_version": "version",
        "older_update": "updated_at",
        "fewer_rows": "stored_rows",
    }
    return (
        _with_subject_area(batch_stats)
        .groupBy(*_FETCH_KEYS)
        .agg(
            F.max("batch_id").alias("batch_id"),
            *(has_regressed(column).alias(flag) for flag, column in flags.items()),
            F.max(struct("stored_rows", "batch_id"))["batch_id"].alias(
                "fullest_batch_id"
            ),
        )
        .where(any_of(map(col, flags)))
        .select("batch_id", "feed", *DELIVERY_DAY_COLUMNS, *flags, "fullest_batch_id")
    )


def duplicate_batches(batches: DataFrame, periods: DataFrame) -> DataFrame:
    """Find batches of a single feed whose rows are identical to those of an earlier batch for the same day.

    Each batch is aggregated map-side into a row count and an order-independent 128-bit fingerprint,
    so duplicates are found by grouping instead of pairwise comparison.
    """
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    hash_inputs = [
        expr
        for name in periods.drop("batch_id").columns
        for expr in (isnull(name), col(name))
    ]
    hashes = {
        "low": xxhash64(*hash_inputs),
        "high": xxhash64(lit("high"), *reversed(hash_inputs)),
    }
    fingerprints = periods.groupBy("batch_id").agg(
        count("*").alias("rows"),
        *(bit_xor(value).alias(name) for name, value in hashes.items()),
    )
    dedup_keys = [*DELIVERY_DAY_COLUMNS, "rows", *hashes]
    hashed = (
        filter_dated_batches(batches)
        .select("batch_id", *DELIVERY_DAY_COLUMNS)
        .join(fingerprints, "batch_id", "left")
    )
    first_batches = hashed.groupBy(*dedup_keys).agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return (
        join_null_safe(hashed, first_batches, dedup_keys)
        .where(col("batch_id") > col("first_batch_id"))
        .select("batch_id", *DELIVERY_DAY_COLUMNS, "first_batch_id")
    )


def header_total_mismatches(
    batches: DataFrame,
    capacities: DataFrame,
    flows: DataFrame,
    tolerance: Decimal = TOTAL_TOLERANCE,
) -> DataFrame:
    """Find capacity and flow batches whose published daily totals differ from their unweighted period sums."""
    total_columns = {
        "import": "total_import",
        "export": "total_export",
        "net": "total_net_pos",
    }

    def compare_totals(
        feed_name: str, periods: DataFrame, measure_columns: dict[str, str]
    ) -> DataFrame:
        period_sums = periods.groupBy("batch_id").agg(
            *(F.sum(name).alias(name) for name in measure_columns.values())
        )
        checks = [
            struct(
                lit(measure).alias("measure"),
                col(total_columns[measure]).alias("header_total"),
                coalesce(name, lit(0)).cast("decimal(38,6)").alias("period_sum"),
            )
            for measure, name in measure_columns.items()
        ]
        headers = batches.where(col("feed") == feed_name).join(
            period_sums, "batch_id", "left"
        )
        return headers.select(
            "batch_id", "feed", *DELIVERY_DAY_COLUMNS, inline(array(*checks))
        )

    comparisons = compare_totals(
        CAPACITY.name, capacities, {"import": "import_value", "export": "export_value"}
    ).unionByName(
        compare_totals(
            FLOW.name,
            flows,
            {"import": "flow_import", "export": "flow_export", "net": "net_pos"},
        )
    )
    return comparisons.where(
        F.abs(col("header_total") - col("period_sum")) > tolerance
    ).select(
        "batch_id",
        "measure",
        "feed",
        *DELIVERY_DAY_COLUMNS,
        "header_total",
        "period_sum",
    )


def flow_symmetry_mismatches(flows: DataFrame) -> DataFrame:
    """Return the mismatch count and maximum difference between both areas' latest flows, per link and day.

    Both reports are normalized to the same direction and grouped, which avoids a self-join and a second scan.
    """
    link_keys = [*DELIVERY_DAY_COLUMNS, "area_a", "area_b"]
    reported_by_a = col("delivery_area") < col("connection_area")
    normalized_flows = (
        flows.where(col("delivery_area") != col("connection_area"))
        .where(all_not_null("flow_import", "flow_export"))
        .withColumns(
            {
                "area_a": least("delivery_area", "connection_area"),
                "area_b": greatest("delivery_area", "connection_area"),
                "into_a": when(reported_by_a, col("flow_import")).otherwise(
                    col("flow_export")
                ),
                "into_b": when(reported_by_a, col("flow_export")).otherwise(
                    col("flow_import")
                ),
            }
        )
    )
    flow_diff = greatest(
        F.max("into_a") - F.min("into_a"), F.max("into_b") - F.min("into_b")
    )
    return (
        spread(normalized_flows, flows.count(), *link_keys)
        .groupBy(*link_keys, "delivery_start")
        .agg(count("*").alias("ends"), flow_diff.alias("gap"))
        .where(col("ends") == 2)
        .groupBy(*link_keys)
        .agg(
            count("*").alias("periods"),
            count_if(col("gap") > 0).alias("mismatches"),
            F.max("gap").cast("decimal(38,6)").alias("max_gap"),
        )
    )
