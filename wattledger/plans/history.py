"""Historical data jobs: import history into a date-partitioned warehouse and backfill fields skipped at load time."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from wattledger.feeds import CORE_TABLES, INDEX, PRICE, STANDARD_FEEDS, VOLUME, Feed
from wattledger.operators.frames import union_all
from wattledger.operators.inspection import area_states
from wattledger.operators.latest import (
    DELIVERY_DAY_COLUMNS,
    dated_periods,
    feed_batches,
)
from wattledger.operators.pruning import build_id_range_filter
from wattledger.plans.parallel import run_concurrently
from wattledger.plans.processing import finish_interrupted_runs, reserve_batch_ids
from wattledger.sources.scratch import staging
from wattledger.sources.tables import BATCHES, Table, TableReader
from wattledger.sources.warehouse import ManagedTableView, Warehouse

# Reasons for quarantining a header or period row.
UNDATED, ORPHAN = "undated", "orphan"

FEEDS_WITH_STATES = (PRICE, INDEX, VOLUME)


def quarantine_of(table: Table) -> Table:
    """Return the quarantine table for rows with no delivery date. It has all original columns plus ``status``."""
    return replace(
        table,
        name=f"{table.name}_quarantine",
        columns={**table.columns, "status": "string"},
        day=None,
    )


def import_history(source: TableReader, target: Warehouse) -> None:
    """Copy all loads into the target's tables, partitioning period rows by their header's delivery date.

    Ids and values are preserved. Batches already in the target are skipped, so rerunning resumes an interrupted
    import or picks up new source data.
    """
    if any(map(target.inherits, CORE_TABLES)):
        raise ValueError("the warehouse already reads a history's loads in place")
    headers = source.read(BATCHES)
    natural_key = struct("feed", *DELIVERY_DAY_COLUMNS, "request_id")
    batch_keys = union_all(
        df.select("batch_id", natural_key.alias("subject"))
        for df in (headers, _read_with_quarantine(target, BATCHES))
    )
    if (
        conflict := batch_keys.groupBy("batch_id")
        .agg(count_distinct("subject").alias("n"))
        .where("n > 1")
        .first()
    ):
        raise ValueError(
            f"the warehouse has another batch with the id {conflict.batch_id}"
        )

    def copy_missing_batches(table: Table, df: DataFrame) -> None:
        missing = df.join(
            _read_with_quarantine(target, table).select("batch_id").distinct(),
            "batch_id",
            "left_anti",
        )
        is_valid = col("status").isNull()
        counts = missing.agg(count_if(is_valid), count_if(~is_valid)).first()
        for destination, condition, count in zip(
            (table, quarantine_of(table)), (is_valid, ~is_valid), counts, strict=True
        ):
            if count:
                target.append(destination, missing.where(condition))

    def copy_periods(feed: Feed) -> None:
        batch_dates = feed_batches(source, feed).select(
            "batch_id", "feed", "delivery_date"
        )
        periods = (
            source.read_stored(feed.period_table)
            .drop("delivery_date")
            .join(batch_dates, "batch_id", "left")
        )
        status = when(col("feed").isNull(), ORPHAN).when(
            col("delivery_date").isNull(), UNDATED
        )
        copy_missing_batches(feed.period_table, periods.withColumn("status", status))

    reserve_batch_ids(
        target,
        "import",
        union_all(source.read(table).select("batch_id") for table in CORE_TABLES),
    )
    run_concurrently(target.spark, copy_periods, STANDARD_FEEDS)
    copy_missing_batches(
        BATCHES,
        headers.withColumn("status", when(col("delivery_date").isNull(), UNDATED)),
    )


def _read_with_quarantine(warehouse: Warehouse, table: Table) -> DataFrame:
    return union_all(map(warehouse.read, (table, quarantine_of(table))))


def backfill_area_states(
    warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS_WITH_STATES
) -> None:
    """Backfill each period row's ``area_state`` (preliminary or final) from the raw payload in its header.

    Other columns are unchanged. A table is rewritten only if a row's state changes, and inherited rows are left in
    place unless one of them changes. The column is available through ``read_stored``.
    """
    finish_interrupted_runs(warehouse)
    if not feeds:
        return
    headers = union_all(
        warehouse.read(table).where(
            col("feed").isin(
                [feed.name for feed in feeds if feed.header_table is table]
            )
        )
        for table in dict.fromkeys(feed.header_table for feed in feeds)
    )
    with staging(warehouse.spark, "area_states") as stage:
        states = stage(area_states(headers)).where(col("area_code").isNotNull())
        changes = _find_state_changes(warehouse, feeds, states)

        def backfill_feed(feed: Feed) -> None:
            tables = (
                warehouse
                if changes[feed.name].inherited
                else ManagedTableView(warehouse)
            )
            periods = _with_states(
                dated_periods(tables, feed), states.where(col("feed") == feed.name)
            )
            tables.rewrite(feed.period_table, periods)

        run_concurrently(
            warehouse.spark,
            backfill_feed,
            [feed for feed in feeds if feed.name in changes],
        )


def _find_state_changes(
    warehouse: Warehouse, feeds: Sequence[Feed], states: DataFrame
) -> dict[str, Row]:
    """Return the feeds with state changes, keyed by name, flagging whether any ``inherited`` row is affected."""
    join_keys = ["feed", "batch_id", "area_code"]
    stored = union_all(
        read(feed.period_table).withColumns(
            {"feed": lit(feed.name), "inherited": lit(is_inherited)}
        )
        for read, is_inherited in [
            (warehouse.read_inherited, True),
            (ManagedTableView(warehouse).read_stored, False),
        ]
        for feed in feeds
    )
    pruned = stored.where(build_id_range_filter(states, "batch_id")[0])
    current_states = pruned.select(
        *join_keys, "inherited", col("area_state").alias("held")
    ).distinct()
    changed = current_states.join(states, join_keys).where(
        ~col("held").eqNullSafe(col("area_state"))
    )
    return {
        row.feed: row
        for row in changed.groupBy("feed")
        .agg(bool_or("inherited").alias("inherited"))
        .collect()
    }


def _with_states(periods: DataFrame, states: DataFrame) -> DataFrame:
    """Set ``area_state``. Joining on ``batch_id`` alone reuses the shuffle from the delivery date join."""
    state_by_area = map_from_entries(collect_list(struct("area_code", "area_state")))
    joined = periods.join(
        states.groupBy("batch_id").agg(state_by_area.alias("states")),
        "batch_id",
        "left",
    )
    return joined.withColumn(
        "area_state", try_element_at("states", col("area_code"))
    ).drop("states")
