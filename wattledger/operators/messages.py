"""Outputs derived from stored alerts: each market's daily message and the report rows eligible for publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    format_string,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wattledger.functions.clock import format_utc
from wattledger.functions.logic import all_not_null
from wattledger.operators.ordered import id_block, with_exclusive_prefix_sum

SUCCESS = "success"
ALERT = "alert"
SILENT = "silent"

# Message templates; %s is the run date.
SUCCESS_SUBJECT = "[SUCCESS] API successfully run for %s"
SUCCESS_BODY = "No API call issues detected."
ALERT_SUBJECT = "[ALERT] API Daily Issues for %s"
ALERT_OPENING = "The following issues were logged on %s:"
NULL_ISSUE = "None"

RUN_DAY = ["market", "run_date"]


def alert_issues(alerts: DataFrame) -> DataFrame:
    """Explode alerts into one row per issue, numbered both within the alert and within the market and day."""
    alerts_with_offsets = with_exclusive_prefix_sum(
        alerts,
        "issues_before",
        size("issues"),
        keys=["market", "alert_date"],
        order=["alert_id"],
        block=id_block("alert_id"),
    )
    position = col("place") + 1
    return alerts_with_offsets.select(
        "*", posexplode("issues").alias("place", "issue")
    ).select(
        "alert_id",
        position.alias("issue_pos"),
        "market",
        "alert_date",
        (col("issues_before") + position).cast("int").alias("issue_no"),
        "issue",
    )


def _format_with_run_date(template: str) -> Column:
    return format_string(template, col("run_date").cast("string"))


def _market_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(col("market").isNotNull()).withColumnRenamed(
        "alert_date", "run_date"
    )


def alert_digests(alerts: DataFrame) -> DataFrame:
    """Build a digest for each market and day with alerts, listing issues in alert order and numbered from 1.

    If the alerts contain no issues, the outcome is ``silent`` and the subject and body are null.
    """

    def format_line(issue: Column, index: Column) -> Column:
        return concat(
            (index + 1).cast("string"), lit(". "), coalesce(issue, lit(NULL_ISSUE))
        )

    issue_lists = collect_list(when(size("issues") > 0, struct("alert_id", "issues")))
    daily = (
        _market_alerts(alerts)
        .groupBy(*RUN_DAY)
        .agg(flatten(sort_array(issue_lists)["issues"]).alias("issues"))
    )
    has_issues = size("issues") > 0
    body = concat_ws(
        "\n",
        _format_with_run_date(ALERT_OPENING),
        lit(""),
        transform("issues", format_line),
    )
    return daily.select(
        *RUN_DAY,
        when(has_issues, ALERT).otherwise(SILENT).alias("outcome"),
        size("issues").cast("bigint").alias("issue_count"),
        when(has_issues, _format_with_run_date(ALERT_SUBJECT)).alias("subject"),
        when(has_issues, body).alias("body"),
    )


def days_without_alerts(request_days: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return market days that have requests but no alerts. An alert without issues still counts as an alert."""
    run_days = request_days.select(
        "market", col("request_date").alias("run_date")
    ).where(all_not_null("market"))
    return run_days.join(
        _market_alerts(alerts).select(*RUN_DAY).distinct(), RUN_DAY, "left_anti"
    )


def daily_messages(request_days: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build one message per market and day with a request or an alert: an alert digest or a success message."""
    success_messages = days_without_alerts(request_days, alerts).withColumns(
        {
            "outcome": lit(SUCCESS),
            "issue_count": lit(0).cast("bigint"),
            "subject": _format_with_run_date(SUCCESS_SUBJECT),
            "body": lit(SUCCESS_BODY),
        }
    )
    return alert_digests(alerts).unionByName(success_messages)


def report_rows(combined: DataFrame) -> DataFrame:
    """Format the combined view's date and timestamps as strings so spreadsheets do not misinterpret them."""
    return combined.withColumns(
        {
            "delivery_date": col("delivery_date").cast("string"),
            "delivery_start": format_utc("delivery_start"),
            "delivery_end": format_utc("delivery_end"),
        }
    )
