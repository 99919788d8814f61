"""Live monitoring tables.

Backfills arrive months late and must still be counted, which rules out watermarks. Without them Spark's state store
would grow unbounded, so these streams are stateless. Each micro-batch reads the affected days or ids from stored
tables and upserts the full values of the changed groups, which makes retries idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.clock import (
    MICROS_PER_SECOND,
    epoch_hour,
    hour_start,
    micros_between,
)
from wattledger.operators import health
from wattledger.operators.frames import union_all
from wattledger.operators.log_audits import FETCH_BUFFER_SECONDS
from wattledger.operators.pruning import build_id_range_filter, build_date_filter
from wattledger.sources.scratch import cached
from wattledger.sources.tables import ENDPOINTS, HEALTH_COUNTS, Table
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.runner import start_stream

# Incremental counts from each micro-batch, per endpoint and day.
ENDPOINT_STATUS = Table(
    "live_endpoint_status",
    {"endpoint_id": "bigint", "request_date": "date", **HEALTH_COUNTS},
    day="request_date",
)

LIVE_STATUS = Table(
    "live_status",
    {"market": "string", "request_date": "date", **HEALTH_COUNTS, "healthy": "boolean"},
    key=("request_date", "market"),
)

RESPONSE_MATCHES = Table(
    "response_match",
    {
        "request_id": "bigint",
        "endpoint_id": "bigint",
        "arrival": "string",
        "status_code": "int",
        "wait_micros": "bigint",
    },
    key=("request_id",),
    never_null=("request_id",),
)

# Requests with no response yet, and responses with no request yet.
UNMATCHED = Table(
    "unmatched_id",
    {
        "request_id": "bigint",
        "endpoint_id": "bigint",
        "requested_at": "timestamp",
        "status_code": "int",
        "created": "timestamp",
        "answered": "boolean",
    },
    key=("request_id",),
    never_null=("request_id",),
)

RESPONSE_SIZES = Table(
    "response_size",
    {"hour_start": "timestamp", "id": "bigint", "status_code": "int", "size": "int"},
    day="landing_date",
    day_from="hour_start",
)

RESPONSE_RATES = Table(
    "response_rate",
    {
        "hour_start": "timestamp",
        "status_code": "int",
        "responses": "bigint",
        "content_bytes": "bigint",
        "empty_bodies": "bigint",
    },
    key=("hour_start", "status_code"),
)


def start_daily_status(
    warehouse: Warehouse,
    log: DataFrame,
    every: str | None = None,
    rules: health.Rules = health.DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain daily health counts per market from a stream that delivers each log row exactly once.

    Each micro-batch's counts per endpoint and day are appended idempotently, then rolled up by market for the affected
    days. The endpoint registry is reloaded for every micro-batch and is never joined to the raw log.
    """

    def upsert_daily_status(batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(health.daily_endpoint_counts(batch_df, rules)) as new_counts_df:
            warehouse.append(ENDPOINT_STATUS, new_counts_df, label=str(micro_batch_id))
            endpoint_counts_df = warehouse.read(ENDPOINT_STATUS).where(
                build_date_filter(new_counts_df, "request_date")
            )
        market_counts_df = health.daily_market_counts(
            endpoint_counts_df, warehouse.read(ENDPOINTS)
        )
        warehouse.replace(
            LIVE_STATUS, market_counts_df.withColumn("healthy", rules.is_healthy())
        )

    return start_stream(log, warehouse, LIVE_STATUS.name, upsert_daily_status, every)


def start_response_match(
    warehouse: Warehouse,
    log: DataFrame,
    responses: DataFrame,
    every: str | None = None,
    buffer_seconds: int = FETCH_BUFFER_SECONDS,
) -> StreamingQuery:
    """Match request and response streams to find responses that did not arrive within ``buffer_seconds``.

    A stream-stream outer join would need a watermark and could not retract a ``missing`` result. Instead, rows from
    either side are buffered in a table with no timeout and removed once matched. Duplicates are ignored.
    """
    requests_df = log.where(col("requested_at").isNotNull()).select(
        "request_id", "endpoint_id", "requested_at"
    )
    arrivals_df = responses.select(
        col("id").alias("request_id"),
        "status_code",
        "created",
        lit(True).alias("answered"),
    )
    arrival_status = (
        when(col("answered").isNull(), "missing")
        .when(col("created").isNull(), "undated")
        .when(col("wait_micros") > buffer_seconds * MICROS_PER_SECOND, "late")
        .otherwise("on_time")
    )
    has_request = col("requested_at").isNotNull()
    is_matched = has_request & col("answered").isNotNull()

    def upsert_matches(batch_df: DataFrame, _: int) -> None:
        id_filter, _ = build_id_range_filter(batch_df, "request_id")
        already_matched_df = warehouse.read(RESPONSE_MATCHES).where(
            id_filter & (col("arrival") != "missing")
        )
        merged_df = (
            union_all(
                [
                    batch_df.withColumn("is_new", lit(True)),
                    warehouse.read(UNMATCHED).where(id_filter),
                ]
            )
            .groupBy("request_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in (*UNMATCHED.columns, "is_new")
                    if name != "request_id"
                )
            )
            .where("is_new")
            .join(
                already_matched_df.select("request_id", lit(True).alias("was_matched")),
                "request_id",
                "left",
            )
        )
        is_pending = col("was_matched").isNull()
        with cached(merged_df):
            latency_df = merged_df.where(is_pending & has_request).withColumn(
                "wait_micros", micros_between("requested_at", "created")
            )
            warehouse.replace(
                RESPONSE_MATCHES, latency_df.withColumn("arrival", arrival_status)
            )
            warehouse.replace(
                UNMATCHED,
                merged_df.where(is_pending & ~is_matched),
                vacate=merged_df.where(is_matched),
            )

    return start_stream(
        union_all([requests_df, arrivals_df]),
        warehouse,
        RESPONSE_MATCHES.name,
        upsert_matches,
        every,
    )


def start_response_rates(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of responses into counts and bytes per UTC hour and status, deduplicated by id.

    Bodies are reduced to their length before any shuffle. Duplicates share the same hour, so they can be detected
    from the stored sizes of the affected days. Spark's streaming deduplication would keep every id in state
    indefinitely, and would send all duplicates of an id to one task.
    """
    sizes_df = responses.where(col("created").isNotNull()).select(
        hour_start(epoch_hour("created")).alias("hour_start"),
        "id",
        "status_code",
        coalesce(octet_length("content"), lit(0)).alias("size"),
    )

    def upsert_response_rates(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            day_filter = build_date_filter(
                RESPONSE_SIZES.with_day(batch_df), RESPONSE_SIZES.day
            )
            existing_df = (
                warehouse.read_stored(RESPONSE_SIZES)
                .where(day_filter)
                .select(*batch_df.columns)
            )
            new_df = batch_df.distinct().join(existing_df, "id", "left_anti")
            warehouse.append(RESPONSE_SIZES, new_df)
            warehouse.replace(
                RESPONSE_RATES, _aggregate_hourly_rates(existing_df.unionByName(new_df))
            )

    return start_stream(
        sizes_df, warehouse, RESPONSE_RATES.name, upsert_response_rates, every
    )


def _aggregate_hourly_rates(sizes_df: DataFrame) -> DataFrame:
    return sizes_df.groupBy(*RESPONSE_RATES.key).agg(
        count("*").alias("responses"),
        F.sum("size").alias("content_bytes"),
        count_if(col("size") == 0).alias("empty_bodies"),
    )
