"""Ingestion health, alerts and messages, and reports on the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.feeds import CORE_TABLES, FLOW
from wattledger.functions.clock import Day, date_range
from wattledger.operators import health, log_audits, messages, work_queue
from wattledger.plans import monitoring
from wattledger.plans.processing import process_responses
from wattledger.plans.schedule import run_schedule
from wattledger.queries.workspace import QUEUE_TABLES, create_workspace
from wattledger.sources.tables import (
    ALERTS,
    ENDPOINTS,
    OUTBOX,
    REQUEST_LOG,
    RESPONSES,
    URL_BUILDERS,
)
from wattledger.sources.transport import UrlReplayTransport
from wattledger.sources.warehouse import open_tables


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(REQUEST_LOG)


def _read_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read(ENDPOINTS)


def _read_requests_with_parser(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_queue.with_parser(
        _read_request_log(spark, data_dir), _read_endpoints(spark, data_dir)
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, run_day: Day | None = "2025-11-02"
) -> DataFrame:
    """Process fetched responses, check health, then publish or alert. Return one row per market."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, *CORE_TABLES)
    return monitoring.run_daily_cycle(warehouse, run_day).drop("published_sum")


def fetch_to_report(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = "2025-11-01",
    last_day: Day = "2025-11-02",
) -> DataFrame:
    """Run the full schedule for a date range from an empty request log, replaying the responses in ``data_dir``."""
    tables = open_tables(spark, data_dir)
    transport = UrlReplayTransport(tables.read(RESPONSES), tables.read(REQUEST_LOG))
    warehouse = create_workspace(spark, data_dir, ENDPOINTS, URL_BUILDERS, *CORE_TABLES)
    return run_schedule(warehouse, date_range(first_day, last_day), transport)


def daily_alerts(
    spark: SparkSession, data_dir: str, rules: health.Rules = health.DEFAULT_RULES
) -> DataFrame:
    """Check the full request log and return the alerts for markets and days with too few successful loads."""
    warehouse = create_workspace(spark, data_dir, REQUEST_LOG, ENDPOINTS)
    monitoring.check_health(warehouse, rules=rules)
    return warehouse.read(ALERTS).drop("created_at")


def daily_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's daily message from the stored alerts and return the outbox."""
    warehouse = create_workspace(spark, data_dir, REQUEST_LOG, ENDPOINTS, ALERTS)
    monitoring.write_outbox(warehouse)
    return warehouse.read(OUTBOX)


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the next day's combined rows for every run day without an alert, and return the report."""
    warehouse = create_workspace(
        spark, data_dir, REQUEST_LOG, ENDPOINTS, ALERTS, *CORE_TABLES
    )
    monitoring.publish_report(warehouse)
    return warehouse.read(monitoring.report_table())


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, load pending responses, restate the report, and return every corrected value."""
    warehouse = create_workspace(spark, data_dir, *QUEUE_TABLES, ALERTS, *CORE_TABLES)
    monitoring.publish_report(warehouse)
    process_responses(warehouse)
    monitoring.restate_report(warehouse)
    return warehouse.read(monitoring.CORRECTIONS).drop("restated_at")


def request_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each request that is unprocessed, failed or has an unexpected row count."""
    return health.request_issues(_read_request_log(spark, data_dir))


def daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion health per market and day as four counts and a list of issues."""
    return health.daily_status(
        _read_request_log(spark, data_dir), _read_endpoints(spark, data_dir)
    )


def alert_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored alerts into one numbered row per issue."""
    return messages.alert_issues(open_tables(spark, data_dir).read(ALERTS))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a digest of the stored alerts per market and day, without writing to the outbox."""
    return messages.alert_digests(open_tables(spark, data_dir).read(ALERTS))


def unresolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that have neither succeeded nor failed."""
    return log_audits.unresolved_requests(_read_request_log(spark, data_dir))


def response_audit(
    spark: SparkSession, data_dir: str, unresolved_only: bool = False
) -> DataFrame:
    """Return each stored response with its endpoint, flagging those whose request is unresolved."""
    responses_df = open_tables(spark, data_dir).read(RESPONSES)
    return log_audits.response_audit(
        responses_df, _read_request_log(spark, data_dir), unresolved_only
    )


def request_url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and area parameters from each logged URL."""
    return log_audits.url_parameters(_read_request_log(spark, data_dir), "request_id")


def request_coverage(
    spark: SparkSession, data_dir: str, parser: str = FLOW.parser
) -> DataFrame:
    """Summarise backfill progress for one parser's endpoints by outcome and area."""
    endpoints_df = _read_endpoints(spark, data_dir).where(col("parser_fn") == parser)
    return log_audits.request_coverage(_read_request_log(spark, data_dir), endpoints_df)


def endpoint_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly success and processing delay metrics per endpoint."""
    return log_audits.endpoint_reliability(
        _read_request_log(spark, data_dir), _read_endpoints(spark, data_dir)
    )


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive unsuccessful requests per endpoint, and when each ended."""
    return log_audits.endpoint_outages(_read_request_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response latency quantiles per parser and status, to size the delay between fetching and processing."""
    responses_df = open_tables(spark, data_dir).read(RESPONSES)
    return log_audits.latency_quantiles(
        _read_requests_with_parser(spark, data_dir), responses_df
    )


def distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URL count per feed, to measure how much traffic comes from re-fetches."""
    return log_audits.distinct_urls(_read_requests_with_parser(spark, data_dir))
