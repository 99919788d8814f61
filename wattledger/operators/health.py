"""Daily ingestion health checks for each market, based on the request log."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_from_unix_date,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from wattledger.functions.clock import local_date, day_minutes, local_time_to_utc
from wattledger.sources.tables import HEALTH_COUNTS

# Issue messages. The hyphen in PARSER_ERROR is U+2010.
NEVER_PROCESSED = "never processed"
PARSER_ERROR = "parser‐error"
INSERT_ERROR = "hourly-insert-error"
NO_NOTE = "no detail"

MARKET_DAY_KEYS = ["market", "request_date"]


@dataclass(frozen=True)
class Rules:
    """Criteria for a complete load and a healthy day.

    A market has six daily feeds: prices, indices, volumes, capacity and the flows of two areas. A load is considered
    complete if its row count is a multiple of 24. Valid 23- and 25-hour days fail that check unless
    ``real_day_length`` is set, which uses the actual number of hours in the delivery day. With ``watch_active``, a
    market with an active endpoint is also checked after its last request, to detect fetch runs that never started.
    """

    expected_loads: int = 6
    real_day_length: bool = False
    watch_active: bool = False

    def is_whole_load(self) -> Column:
        hours = (
            coalesce(day_minutes("delivery_date") / 60, lit(24))
            if self.real_day_length
            else 24
        )
        return col("record_count") % hours == 0

    def complaint(self) -> Column:
        """Return the issue message for a log row, or null if it has no issue."""

        def format_error(error_type: str) -> Column:
            return concat(
                lit(f"{error_type} ("), coalesce("note", lit(NO_NOTE)), lit(")")
            )

        return (
            when(col("processed_at").isNull(), NEVER_PROCESSED)
            .when(~col("success"), format_error(PARSER_ERROR))
            .when(~self.is_whole_load(), format_error(INSERT_ERROR))
        )

    def is_healthy(self) -> Column:
        """Check that all four counts reach ``expected_loads``. Once they do, any additional failures are ignored."""
        return least(*HEALTH_COUNTS) >= self.expected_loads


DEFAULT_RULES = Rules()


def _format_issue(message: Column) -> Column:
    return concat(col("endpoint_id").cast("string"), lit(": "), message)


def request_issues(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return an issue for each request that is unprocessed, failed or loaded an unexpected number of rows.

    The issue text is prefixed with the endpoint id, so it is null for a request without an endpoint.
    """
    message = rules.complaint()
    return log.where(message.isNotNull()).select(
        "request_id",
        "endpoint_id",
        local_date("requested_at").alias("request_date"),
        _format_issue(message).alias("issue"),
    )


def requests_between(
    log: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter the stored log to an inclusive range of UTC dates.

    The bounds apply to the partition column, and also to ``requested_at`` to handle legacy files.
    """
    request_date = col("request_date")
    requested_at = col("requested_at")
    if start_date:
        log = log.where(
            (request_date >= start_date)
            & (requested_at >= local_time_to_utc(lit(start_date)))
        )
    if end_date:
        log = log.where(
            (request_date <= end_date)
            & (requested_at < local_time_to_utc(lit(end_date + timedelta(days=1))))
        )
    return log


def first_and_last_requests(log: DataFrame) -> DataFrame:
    """Return each endpoint's earliest and latest request, the only log rows that :func:`days_to_check` needs."""
    columns = ["requested_at", "request_id", "request_date"]
    first_and_last = array_distinct(
        array(F.min(struct(*columns)), F.max(struct(*columns)))
    )
    bounds = (
        log.where(col("requested_at").isNotNull())
        .groupBy("endpoint_id")
        .agg(first_and_last.alias("ends"))
    )
    return bounds.select("endpoint_id", inline("ends"))


def daily_endpoint_counts(
    log: DataFrame, rules: Rules, *extra_aggs: Column
) -> DataFrame:
    """Count logged, processed, successful and completely loaded requests per endpoint and UTC day.

    ``log`` may be a streaming DataFrame. ``extra_aggs`` are computed alongside the counts.
    """
    counts = (
        F.count("*"),
        F.count("processed_at"),
        count_if("success"),
        count_if(rules.is_whole_load()),
    )
    return (
        log.where(col("requested_at").isNotNull())
        .groupBy("endpoint_id", local_date("requested_at").alias("request_date"))
        .agg(
            *(
                count.alias(name)
                for count, name in zip(counts, HEALTH_COUNTS, strict=True)
            ),
            *extra_aggs,
        )
    )


def daily_market_counts(
    endpoint_counts: DataFrame, endpoints: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`daily_endpoint_counts` by market and day. An unknown market is null.

    The registry is joined to the counts instead of the log, so even a high-volume endpoint joins one row per day.
    """
    return (
        endpoint_counts.join(
            endpoints.select("endpoint_id", "market"), "endpoint_id", "left"
        )
        .groupBy(*MARKET_DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in HEALTH_COUNTS), *extra_aggs)
    )


def daily_status(
    log: DataFrame, endpoints: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the four health counts and ``problems`` for each market and day with requests.

    ``problems`` lists issue messages in request order, or is null if there are none. Only requests with issues
    are collected; all other rows are just counted map-side.
    """
    message = rules.complaint()
    issue = when(
        message.isNotNull(), struct("request_id", _format_issue(message).alias("text"))
    )
    endpoint_counts = daily_endpoint_counts(
        log, rules, collect_list(issue).alias("problems")
    )
    status = daily_market_counts(
        endpoint_counts, endpoints, flatten(collect_list("problems")).alias("problems")
    )
    return status.withColumn(
        "problems", when(size("problems") > 0, sort_array("problems")["text"])
    )


def days_to_check(
    log: DataFrame,
    endpoints: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a date spine from each market's first request to its last, clipped to the given range.

    Days without requests are included.
    """
    date_ranges = (
        log.where(col("requested_at").isNotNull())
        .groupBy("endpoint_id")
        .agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"))
        .join(endpoints.where(col("market").isNotNull()), "endpoint_id", "right")
        .groupBy("market")
        .agg(
            local_date(F.min("first")).alias("first"),
            local_date(F.max("last")).alias("last"),
            bool_or("is_active").alias("is_active"),
        )
        .where(col("first").isNotNull())
    )
    if start_date:
        date_ranges = date_ranges.withColumn(
            "first", greatest("first", lit(start_date))
        )
    if end_date:
        is_watched = col("is_active") & lit(rules.watch_active)
        range_end = when(is_watched, lit(end_date)).otherwise(
            least("last", lit(end_date))
        )
        date_ranges = date_ranges.withColumn("last", range_end)
    epoch_days = explode(sequence(unix_date("first"), unix_date("last")))
    return (
        date_ranges.where(col("first") <= col("last"))
        .select("market", epoch_days.alias("day"))
        .select("market", date_from_unix_date("day").alias("request_date"))
    )


def unhealthy_days(
    market_days: DataFrame, status: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return an alert for each unhealthy market and day. ``issues`` is empty if requests are only missing."""
    return (
        market_days.join(status, MARKET_DAY_KEYS, "left")
        .fillna(0, list(HEALTH_COUNTS))
        .where(~rules.is_healthy())
        .select(
            "market",
            col("request_date").alias("alert_date"),
            *HEALTH_COUNTS,
            coalesce("problems", array().cast("array<string>")).alias("issues"),
        )
    )
