"""Plan the URLs to request for daily runs, backfills and gap filling."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from wattledger.functions.logic import all_not_null
from wattledger.functions.urls import fill_url_template
from wattledger.operators.ordered import with_sequential_id
from wattledger.sources.tables import FETCH_QUEUE

_REQUESTS_PER_TASK = 250_000


def with_url_pattern(endpoints: DataFrame, builders: DataFrame) -> DataFrame:
    """Add each endpoint's ``url_pattern`` from its builder, or null if the builder is missing or unknown."""
    return endpoints.join(
        builders.withColumnRenamed("builder_fn", "url_builder_fn"),
        "url_builder_fn",
        "left",
    )


def build_url(date_column: str) -> Column:
    """Build the request URL for a row of :func:`with_url_pattern` and the date in ``date_column``."""
    return fill_url_template(
        col("url_pattern"), col(date_column), col("market"), col("areas")
    )


def plan_daily_requests(
    endpoints: DataFrame, builders: DataFrame, run_date: date, first_id: int = 1
) -> DataFrame:
    """Plan one request per active endpoint for the run date plus its offset, with ids starting at ``first_id``.

    An endpoint without a builder uses its static URL. If a URL cannot be built, the request is still planned
    with a null URL, so that the health check reports it.
    """
    active_df = with_sequential_id(
        endpoints.where("is_active"),
        "request_id",
        order=["endpoint_id"],
        first=first_id,
    )
    url = when(col("url_builder_fn").isNull(), col("url_template")).otherwise(
        build_url("target_date")
    )
    return (
        with_url_pattern(active_df, builders)
        .withColumn(
            "target_date", date_add(lit(run_date), coalesce("date_offset", lit(0)))
        )
        .withColumn("url", url)
        .select(*FETCH_QUEUE.columns)
    )


def plan_backfill_requests(
    endpoints: DataFrame,
    builders: DataFrame,
    start_date: date,
    end_date: date,
    first_id: int = 1,
) -> DataFrame:
    """Plan one request per endpoint and date in the inclusive range, with ids ordered by date, then endpoint.

    Active flags, date offsets and static URLs are ignored. Only the endpoints are sorted; each request id is
    derived from the endpoint's position and the date.
    """
    day_count = (end_date - start_date).days + 1
    if day_count < 1:
        return FETCH_QUEUE.empty(endpoints.sparkSession)
    numbered_df = with_sequential_id(
        endpoints, "place", order=["endpoint_id"], first=first_id
    )
    endpoint_count = numbered_df.count()
    # Size the partitions for the exploded requests, which need far more tasks than the endpoints alone.
    num_partitions = 1 + endpoint_count * day_count // _REQUESTS_PER_TASK
    return (
        with_url_pattern(numbered_df, builders)
        .repartition(num_partitions, "endpoint_id")
        .withColumn("day_no", explode(sequence(lit(0), lit(day_count - 1))))
        .withColumn("target_date", date_add(lit(start_date), "day_no"))
        .withColumn(
            "request_id", col("place") + col("day_no").cast("bigint") * endpoint_count
        )
        .withColumn("url", build_url("target_date"))
        .select(*FETCH_QUEUE.columns)
    )


def plan_gap_requests(
    endpoints: DataFrame,
    builders: DataFrame,
    request_log: DataFrame,
    batches: DataFrame,
    end_date: date,
) -> DataFrame:
    """Return each active endpoint's missing dates and their URLs, from its first loaded date through ``end_date``.

    A date counts as loaded if a successful request stored rows for it in a batch that still exists. ``gap_days``
    is the number of consecutive missing days in the gap that the row belongs to.
    """
    loaded_df = (
        request_log.where(
            col("success")
            & (col("record_count") > 0)
            & (col("delivery_date") <= end_date)
        )
        .join(batches, "batch_id", "left_semi")
        .select("endpoint_id", "delivery_date")
        .distinct()
    )
    # After deduplication, an endpoint has one row per date, however often it was fetched.
    next_loaded_date = lead("delivery_date").over(
        Window.partitionBy("endpoint_id").orderBy("delivery_date")
    )
    gap_end = coalesce(date_sub(next_loaded_date, 1), lit(end_date))
    gaps_df = loaded_df.withColumn(
        "gap_days", datediff(gap_end, "delivery_date")
    ).where(col("gap_days") > 0)
    eligible_df = with_url_pattern(endpoints.where("is_active"), builders).where(
        all_not_null("url_pattern", "market", "areas")
    )
    day_offsets = sequence(lit(1), col("gap_days"))
    return (
        gaps_df.join(eligible_df, "endpoint_id")
        .withColumn("days_after", explode(day_offsets))
        .withColumn("missing_date", date_add("delivery_date", "days_after"))
        .select(
            "endpoint_id",
            "missing_date",
            "gap_days",
            build_url("missing_date").alias("url"),
        )
    )
