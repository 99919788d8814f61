"""Reports on the request log and responses: unresolved requests, latency and recurring failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    trunc,
    when,
    xxhash64,
)

from wattledger.functions.aggregates import quantile_columns
from wattledger.functions.clock import MICROS_PER_SECOND, local_date, micros_between
from wattledger.functions.logic import all_not_null
from wattledger.functions.urls import requested_area, requested_day
from wattledger.operators.ordered import exact_medians, with_exclusive_prefix_sum

# Processing starts this long after fetching, so slower responses are deferred to the next run.
FETCH_BUFFER_SECONDS = 300
# A request that takes longer than this to be processed is late.
LATE_AFTER_SECONDS = 600

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _request_month() -> Column:
    return trunc(local_date("requested_at"), "month").alias("month_start")


def unresolved_requests(log: DataFrame) -> DataFrame:
    """Return requests that have neither succeeded nor failed."""
    return log.where(col("success").isNull())


def response_audit(
    responses: DataFrame, log: DataFrame, unresolved_only: bool = False
) -> DataFrame:
    """Return deduplicated responses to logged requests, with the endpoint id and an ``unresolved`` flag."""
    requests = (unresolved_requests(log) if unresolved_only else log).select(
        col("request_id").alias("id"),
        "endpoint_id",
        col("success").isNull().alias("unresolved"),
    )
    return requests.join(responses.dropDuplicates(["id"]).hint("merge"), "id")


def url_parameters(log: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the delivery date and area from each request URL as strings."""
    return log.select(
        *passthrough_columns,
        requested_day("url").alias("delivery_date"),
        requested_area("url").alias("delivery_area"),
    )


def request_coverage(log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Report backfill progress for the given endpoints: request count and delivery date range by outcome and area.

    Requests are pre-aggregated before the join, so a high-volume endpoint joins daily counts instead of raw rows.
    """
    return (
        url_parameters(log, "endpoint_id", "success")
        .groupBy("endpoint_id", "success", "delivery_area", "delivery_date")
        .count()
        .join(endpoints.select("endpoint_id"), "endpoint_id")
        .groupBy("success", "delivery_area")
        .agg(
            F.sum("count").alias("request_count"),
            F.min("delivery_date").alias("min_date"),
            F.max("delivery_date").alias("max_date"),
        )
    )


def endpoint_reliability(log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Report outcomes, late loads, exact median delay and the most common failure note per endpoint and month."""
    group_keys = ["endpoint_id", "month_start"]
    delay = when(col("success"), micros_between("requested_at", "processed_at"))
    requests = log.where(all_not_null("endpoint_id", "requested_at")).select(
        "endpoint_id", _request_month(), "success", "note", delay.alias("delay")
    )
    outcomes = requests.groupBy(*group_keys).agg(
        count("*").alias("requests"),
        count_if("success").alias("succeeded"),
        count_if(~col("success")).alias("failed"),
        count_if(col("success").isNull()).alias("unresolved"),
        count_if(col("delay") > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("late"),
    )
    medians = exact_medians(requests, group_keys, "delay").select(
        *group_keys, (col("median") / MICROS_PER_SECOND).alias("median_delay")
    )
    top_notes = (
        requests.where(~col("success") & col("note").isNotNull())
        .groupBy(*group_keys, "note")
        .count()
        .groupBy(*group_keys)
        .agg(F.min(struct(-col("count"), "note"))["note"].alias("top_note"))
    )
    metrics = outcomes.join(medians, group_keys, "left").join(
        top_notes, group_keys, "left"
    )
    metrics_with_code = metrics.join(
        endpoints.select("endpoint_id", "code"), "endpoint_id"
    )
    return metrics_with_code.select(
        *group_keys, "code", *metrics.drop(*group_keys).columns
    )


def endpoint_outages(log: DataFrame, min_requests: int = 2) -> DataFrame:
    """Find runs of consecutive unsuccessful requests per endpoint, with the time of recovery.

    Uses gaps-and-islands grouping: a run and the success that ends it share the same count of preceding successes.
    """
    requests = log.where(all_not_null("endpoint_id", "requested_at")).select(
        "endpoint_id", "requested_at", "request_id", "success"
    )
    is_success = col("success").eqNullSafe(True)
    runs = with_exclusive_prefix_sum(
        requests,
        "run",
        is_success.cast("int"),
        keys=["endpoint_id"],
        order=["requested_at", "request_id"],
        block=local_date("requested_at"),
    )
    unsuccessful_at = when(~is_success, col("requested_at"))
    return (
        runs.groupBy("endpoint_id", "run")
        .agg(
            F.min(struct("requested_at", "request_id")).alias("first"),
            F.max(unsuccessful_at).alias("last_bad_at"),
            count(unsuccessful_at).alias("requests"),
            count_if(~col("success")).alias("failed"),
            F.max(when(is_success, col("requested_at"))).alias("recovered_at"),
        )
        .where(col("requests") >= min_requests)
        .select(
            col("first.request_id").alias("first_request_id"),
            "endpoint_id",
            col("first.requested_at").alias("started_at"),
            "last_bad_at",
            "requests",
            "failed",
            "recovered_at",
        )
    )


def latency_quantiles(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate latency quantiles in microseconds per ``parser_fn`` and status code, using mergeable sketches."""
    distinct_responses = responses.select(
        col("id").alias("request_id"), "status_code", "created"
    ).distinct()
    return (
        requests.join(distinct_responses, "request_id")
        .withColumn("latency", micros_between("requested_at", "created"))
        .where(col("latency") >= 0)
        .groupBy("parser_fn", "status_code")
        .agg(
            count("*").alias("responses"),
            count_if(col("latency") > FETCH_BUFFER_SECONDS * MICROS_PER_SECOND).alias(
                "over_buffer"
            ),
            *quantile_columns("latency", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        )
    )


def distinct_urls(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct URLs per ``parser_fn`` and month. A null month is the all-time total.

    URLs are scanned once into monthly HyperLogLog sketches, which are merged for the totals. They are hashed first
    because the sketch ignores empty strings.
    """
    monthly = (
        requests.where(all_not_null("url", "requested_at"))
        .groupBy("parser_fn", _request_month())
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg(xxhash64("url"), _SKETCH_BITS).alias("urls"),
        )
    )
    return monthly.groupingSets(
        [["parser_fn", "month_start"], ["parser_fn"]], "parser_fn", "month_start"
    ).agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("urls")).alias("distinct_urls"),
    )
