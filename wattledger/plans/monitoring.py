"""Health check, daily message and report publishing jobs, and the daily cycle that orchestrates them.

Each job covers one run date, a date range, or by default the whole log. It overwrites its previous output for
those markets and dates, so reruns are idempotent. Messages are written to the outbox, never sent.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    current_timestamp,
    date_add,
    date_sub,
    struct,
    when,
)

from wattledger.feeds import STANDARD_FEEDS, Feed
from wattledger.functions.aggregates import wide_sum
from wattledger.functions.clock import Day, day_or_today, parse_day
from wattledger.operators import health, messages, restatement
from wattledger.operators.frames import get_max_id, join_null_safe
from wattledger.operators.health import DEFAULT_RULES, Rules
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS
from wattledger.operators.ordered import with_sequential_id
from wattledger.operators.pruning import broadcast_if_small, build_date_filter
from wattledger.operators.views import (
    COMBINED_VIEW,
    DEFAULT_LAYOUT,
    KEY_COLUMNS,
    LatestViews,
    Layout,
    measure_total,
)
from wattledger.plans.processing import process_responses
from wattledger.sources.scratch import materialize
from wattledger.sources.tables import (
    ALERTS,
    BATCHES,
    ENDPOINTS,
    HEALTH_COUNTS,
    OUTBOX,
    REQUEST_LOG,
    Table,
)
from wattledger.sources.warehouse import WorkingSet, Warehouse

# Lets a single-day health check read only that day of the request log.
REQUEST_SPANS = WorkingSet("request_span", REQUEST_LOG, health.first_and_last_requests)

CORRECTIONS = Table(
    "report_correction", {**restatement.CORRECTION_COLUMNS, "restated_at": "timestamp"}
)


def report_table(layout: Layout = DEFAULT_LAYOUT) -> Table:
    """Define the cumulative report: the combined view with string keys, sorted by delivery time per market and day."""
    combined = layout.table(COMBINED_VIEW)
    columns = {**combined.columns, **dict.fromkeys(KEY_COLUMNS, "string")}
    sort_columns = "delivery_start", "delivery_end"
    return replace(
        combined,
        name="daily_report",
        columns=columns,
        order=sort_columns,
        annotations={"loads": "string"},
    )


def check_health(
    warehouse: Warehouse,
    first_day: Day | None = None,
    last_day: Day | None = None,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Write an alert for each market and day with fewer successful loads than expected.

    Alerts are deleted for checked days that are now healthy. Unresolved alerts keep their id and creation time.
    """
    _RunDays.of(warehouse, first_day, last_day, rules).store_alerts()


def write_outbox(
    warehouse: Warehouse, first_day: Day | None = None, last_day: Day | None = None
) -> None:
    """Write each market's daily outbox entry: a success notification, an alert digest, or no message."""
    _RunDays.of(warehouse, first_day, last_day).store_messages()


def publish_report(
    warehouse: Warehouse,
    first_day: Day | None = None,
    last_day: Day | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Publish the next day's combined rows to the report for each market and run date without an alert."""
    _RunDays.of(warehouse, first_day, last_day).store_report(layout)


def restate_report(
    warehouse: Warehouse,
    first_day: Day | None = None,
    last_day: Day | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Update the report to match what :func:`publish_report` would publish now; record and return the corrections.

    Days whose source batches are unchanged since publication cannot differ, so they are not compared. Only days
    that differ are rewritten. Corrections are written first, so no change is applied without an audit record.
    """
    run = _RunDays.of(warehouse, first_day, last_day)
    table = report_table(layout)
    delivery_date = col("delivery_date").cast("date")
    published_keys, old_report = (
        run.within(read(table), date_sub(delivery_date, 1))
        for read in (warehouse.read_keys, warehouse.read)
    )
    candidate_days = materialize(
        restatement.days_to_restate(
            published_keys, run.with_loads(run.due_days(), layout)
        )
    )
    candidate_days = broadcast_if_small(candidate_days, candidate_days.count())
    old_report = join_null_safe(
        old_report, candidate_days, DELIVERY_DAY_COLUMNS, "left_semi"
    )
    new_report = run.report(
        candidate_days.where(col("loads").isNotNull()).withColumn(
            "delivery_date", delivery_date
        ),
        layout,
    )
    diff = materialize(restatement.differing_days(old_report, new_report))
    corrections = restatement.build_corrections(diff)
    if not diff.isEmpty():
        audit_records = corrections.withColumn("restated_at", current_timestamp())
        warehouse.append(
            CORRECTIONS,
            audit_records,
            label=f"{warehouse.version(table)}.{warehouse.version(BATCHES)}",
        )
        restated = diff.where(col("new").isNotNull()).select("new.*")
        warehouse.replace(
            table,
            restated,
            vacate=diff.select(*DELIVERY_DAY_COLUMNS)
            .distinct()
            .join(candidate_days, DELIVERY_DAY_COLUMNS, "left"),
        )
    return corrections


def run_daily_cycle(
    warehouse: Warehouse,
    run_date: Day | None = None,
    rules: Rules = DEFAULT_RULES,
    layout: Layout = DEFAULT_LAYOUT,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
) -> DataFrame:
    """Process pending responses, check the run date's health, then publish or raise an alert per market.

    The report is written before the outbox, so a success notification never precedes its data. Returns the counts,
    outcome, and published row count and sum for each market with requests on that date.
    """
    day = day_or_today(run_date)
    process_responses(warehouse, feeds)
    run = _RunDays.of(warehouse, day, day, rules)
    run = replace(run, status=materialize(run.status))
    run.store_alerts()
    run.store_report(layout)
    run.store_messages()

    outcomes = (
        warehouse.read(OUTBOX).where(col("run_date") == day).select("market", "outcome")
    )
    is_next_day = col("delivery_date") == (day + timedelta(days=1)).isoformat()
    report = warehouse.read(report_table(layout)).where(is_next_day)
    metrics = {
        "published_rows": count("*"),
        "published_sum": wide_sum(measure_total(report)),
    }
    published_metrics = report.groupBy("market").agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    return (
        run.status.join(outcomes, "market")
        .join(published_metrics, "market", "left")
        .select(
            "market",
            *HEALTH_COUNTS,
            array_size("problems").cast("bigint").alias("issue_count"),
            "outcome",
            *(
                when(col("outcome") == messages.SUCCESS, col(name)).alias(name)
                for name in metrics
            ),
        )
        .fillna(0, ["issue_count", "published_rows"])
    )


@dataclass(frozen=True)
class _RunDays:
    """A range of run dates with each market's daily status. A ``None`` bound leaves that end unbounded."""

    warehouse: Warehouse
    first: date | None
    last: date | None
    rules: Rules
    status: DataFrame

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        first_day: Day | None,
        last_day: Day | None,
        rules: Rules = DEFAULT_RULES,
    ) -> "_RunDays":
        first, last = (
            None if day is None else parse_day(day) for day in (first_day, last_day)
        )
        request_log = health.requests_between(
            warehouse.read_stored(REQUEST_LOG), first, last
        )
        return cls(
            warehouse,
            first,
            last,
            rules,
            health.daily_status(request_log, warehouse.read(ENDPOINTS), rules),
        )

    def store_alerts(self) -> None:
        read = self.warehouse.read
        spans = self.warehouse.read_extract(REQUEST_SPANS)
        days = materialize(
            health.days_to_check(
                spans, read(ENDPOINTS), self.first, self.last, self.rules
            )
        )
        first_id = get_max_id(read(ALERTS).select("alert_id")) + 1
        unhealthy = health.unhealthy_days(days, self.status, self.rules)
        detected_alerts = with_sequential_id(
            unhealthy, "new_id", order=ALERTS.key, first=first_id
        )
        existing_alerts = (
            self._alerts()
            .groupBy(*ALERTS.key)
            .agg(F.min(struct("alert_id", "created_at")).alias("earlier"))
        )
        identity_columns = {
            "alert_id": coalesce("earlier.alert_id", "new_id"),
            "created_at": coalesce("earlier.created_at", current_timestamp()),
        }
        alerts = detected_alerts.join(
            existing_alerts, list(ALERTS.key), "left"
        ).withColumns(identity_columns)
        self.warehouse.replace(
            ALERTS, alerts, vacate=days.withColumnRenamed("request_date", "alert_date")
        )

    def due_days(self) -> DataFrame:
        """Return the market and delivery date pairs eligible for publishing."""
        alert_free_days = messages.days_without_alerts(self.status, self._alerts())
        return materialize(
            alert_free_days.select(
                "market", date_add("run_date", 1).alias("delivery_date")
            )
        )

    def with_loads(self, days: DataFrame, layout: Layout) -> DataFrame:
        """Add batch lineage. Call before :meth:`report`, so that an intervening load is never marked as published."""
        return restatement.with_loads(
            days,
            self.warehouse.read_stored(BATCHES, build_date_filter(days, BATCHES.day)),
            layout,
        )

    def report(self, days: DataFrame, layout: Layout) -> DataFrame:
        return messages.report_rows(
            LatestViews(self.warehouse, layout).on_days(days).combined()
        )

    def store_report(self, layout: Layout) -> None:
        days = self.due_days()
        loads = self.with_loads(days, layout)
        self.warehouse.replace(
            report_table(layout), self.report(days, layout), vacate=loads
        )

    def store_messages(self) -> None:
        self.warehouse.replace(
            OUTBOX, messages.daily_messages(self.status, self._alerts())
        )

    def within(self, df: DataFrame, run_date: Column) -> DataFrame:
        if self.first:
            df = df.where(run_date >= self.first)
        return df.where(run_date <= self.last) if self.last else df

    def _alerts(self) -> DataFrame:
        return self.within(self.warehouse.read(ALERTS), col("alert_date"))
