"""Run the daily pipeline end to end, from request planning to report publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from wattledger.feeds import STANDARD_FEEDS, Feed
from wattledger.functions.clock import Day, parse_day
from wattledger.operators.frames import union_all
from wattledger.operators.health import DEFAULT_RULES, Rules
from wattledger.operators.views import DEFAULT_LAYOUT, Layout
from wattledger.plans.fetching import (
    MAX_IN_FLIGHT,
    fetch_responses,
    queue_daily_requests,
)
from wattledger.plans.monitoring import run_daily_cycle
from wattledger.sources.tables import ENDPOINTS, RESPONSES
from wattledger.sources.transport import Transport
from wattledger.sources.warehouse import Warehouse


def run_schedule(
    warehouse: Warehouse,
    run_days: Sequence[Day],
    transport: Transport,
    *,
    rules: Rules = DEFAULT_RULES,
    layout: Layout = DEFAULT_LAYOUT,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    max_in_flight: int = MAX_IN_FLIGHT,
) -> DataFrame:
    """Queue requests, fetch responses and run the daily cycle for each run day in order.

    Returns each cycle's summary as of that run, with its ``run_date`` and the number of requests ``answered``.
    """
    if not run_days:
        raise ValueError("the schedule needs at least one run day")

    def run_for_day(day: Day) -> DataFrame:
        queued_df = queue_daily_requests(warehouse, day)
        fetch_responses(warehouse, transport, max_in_flight)
        answered_counts_df = (
            queued_df.join(
                warehouse.read(RESPONSES), col("request_id") == col("id"), "left_semi"
            )
            .join(
                warehouse.read(ENDPOINTS).select("endpoint_id", "market"), "endpoint_id"
            )
            .groupBy("market")
            .agg(count("*").alias("answered"))
        )
        summary_df = run_daily_cycle(warehouse, day, rules, layout, feeds)
        return answered_counts_df.join(summary_df, "market", "right").select(
            lit(day).alias("run_date"), "*"
        )

    return union_all([run_for_day(day) for day in map(parse_day, run_days)]).fillna(
        {"answered": 0}
    )
