"""Response processing: parse pending responses, write the accepted loads and log every outcome.

A run first writes all of its output to a single staging folder. It then publishes to the period tables, the
header tables and the log, in that order. Readers start from headers, so they never see a partial load,
and the next run resumes an interrupted run from its staging folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wattledger.feeds import CORE_TABLES, STANDARD_FEEDS, Feed
from wattledger.operators import work_queue
from wattledger.operators.frames import get_max_id, union_all
from wattledger.operators.ordered import with_sequential_id
from wattledger.operators.payloads import parse_bodies, explode_periods
from wattledger.operators.work_queue import ONLY_OK, StatusRange
from wattledger.plans.parallel import run_concurrently
from wattledger.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_FILE,
    Folder,
    ManagedFolder,
)
from wattledger.sources.tables import (
    BATCHES,
    ENDPOINTS,
    LINEAGE_COLUMNS,
    LOAD_RUNS,
    REQUEST_LOG,
    RESPONSES,
    Table,
)
from wattledger.sources.warehouse import WorkingSet, Warehouse

_STAGING_DIR = "_loads"
_FINISHED_FILE = "_FINISHED"
_BATCH_KEYS = ["batch_id", "delivery_date"]

# Runs read pending requests from here to avoid scanning those already processed.
OPEN_REQUESTS = WorkingSet(
    "open_request", REQUEST_LOG, lambda log: log.where(col("processed_at").isNull())
)


@dataclass(frozen=True)
class LoadSummary:
    """Summary of a processing run. Its batches have ids above ``batch_floor``; earlier batches do not."""

    accepted: int
    rejected: int
    batch_floor: int


def process_responses(
    warehouse: Warehouse,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    *,
    skip_other_parsers: bool = False,
    statuses: StatusRange = ONLY_OK,
    lineage: bool = True,
    responses: DataFrame | None = None,
) -> LoadSummary:
    """Process every unprocessed request that has a response with a status code in the ``statuses`` range.

    A request whose parser matches none of the ``feeds`` is rejected, or left pending if ``skip_other_parsers``
    is set. With ``lineage=False``, the log records only the outcome. Pass ``responses`` to use them instead of
    the stored responses, for example to process a streaming micro-batch.
    """
    finish_interrupted_runs(warehouse)
    endpoints = _read_endpoints(warehouse, feeds, skip_other_parsers)
    requests = work_queue.with_parser(warehouse.read_extract(OPEN_REQUESTS), endpoints)
    return _run_load(warehouse, requests, responses, feeds, statuses, lineage)


def replay_failures(
    warehouse: Warehouse,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    *,
    skip_other_parsers: bool = False,
    statuses: StatusRange = ONLY_OK,
    responses: DataFrame | None = None,
) -> LoadSummary:
    """Reprocess failed requests from their retained responses, for example after fixing a feed definition.

    See :func:`process_responses` for the options. A replayed request's previous note and lineage are cleared.
    """
    finish_interrupted_runs(warehouse)
    reset_log = REQUEST_LOG.conform(
        warehouse.read(REQUEST_LOG).drop("note", *LINEAGE_COLUMNS)
    )
    requests = work_queue.filter_failed(
        reset_log, _read_endpoints(warehouse, feeds, skip_other_parsers)
    )
    return _run_load(warehouse, requests, responses, feeds, statuses, lineage=True)


def finish_interrupted_runs(warehouse: Warehouse) -> None:
    """Complete the remaining writes of any run interrupted after staging, without reparsing responses."""
    staging_root = warehouse.root / _STAGING_DIR
    for name in _list_unfinished_stages(staging_root):
        _publish_stage(warehouse, staging_root / name)


def list_stale_staging_folders(warehouse: Warehouse) -> list[str]:
    """List staging folders left by interrupted runs that are not needed for recovery."""
    staging_root = warehouse.root / _STAGING_DIR
    unfinished = _list_unfinished_stages(staging_root)
    return [
        (staging_root / name).path
        for name in staging_root.subfolders()
        if name not in unfinished
    ]


def reserve_batch_ids(warehouse: Warehouse, name: str, batches: DataFrame) -> None:
    """Reserve the ids of batches written outside a processing run, so that later runs do not reuse them."""
    max_batch_id = get_max_id(
        _used_batch_ids(warehouse, STANDARD_FEEDS), batches.select("batch_id")
    )
    warehouse.append(
        LOAD_RUNS, _build_run_record(warehouse, name, highest_batch_id=max_batch_id)
    )


def _build_run_record(warehouse: Warehouse, name: str, **metrics: int) -> DataFrame:
    values = {
        column: lit(value) for column, value in {"run_name": name, **metrics}.items()
    }
    return warehouse.spark.range(1, numPartitions=1).withColumns(
        values | {"processed_at": current_timestamp()}
    )


def _read_endpoints(
    warehouse: Warehouse, feeds: Sequence[Feed], skip_other_parsers: bool
) -> DataFrame:
    endpoints = warehouse.read(ENDPOINTS)
    parsers = [feed.parser for feed in feeds]
    return (
        endpoints.where(col("parser_fn").isin(parsers))
        if skip_other_parsers
        else endpoints
    )


def _list_unfinished_stages(staging_root: Folder) -> list[str]:
    finished = staging_root.subfolders(holding=_FINISHED_FILE)
    return [
        name
        for name in staging_root.subfolders(holding=SUCCESS_FILE)
        if name not in finished
    ]


def _run_load(
    warehouse: Warehouse,
    requests: DataFrame,
    responses: DataFrame | None,
    feeds: Sequence[Feed],
    statuses: StatusRange,
    lineage: bool,
) -> LoadSummary:
    if responses is None:
        responses = warehouse.read(RESPONSES)
    requests = requests.select(
        "request_id", "parser_fn", struct(*REQUEST_LOG.columns).alias("logged")
    )
    batch_floor = get_max_id(_used_batch_ids(warehouse, feeds))
    pending = work_queue.filter_answered(requests, responses, statuses)
    pending = with_sequential_id(
        pending, "batch_id", order=["request_id"], first=batch_floor + 1
    )
    min_id, max_id = pending.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is None:
        return LoadSummary(0, 0, batch_floor)

    # The id range filter lets the scan skip response bodies from earlier runs.
    bodies = work_queue.with_response(
        pending, responses.where(col("id").between(min_id, max_id)), statuses
    )
    staged = _build_staging_rows(parse_bodies(bodies, feeds), feeds, lineage)
    staging_folder = ManagedFolder(warehouse.root / _STAGING_DIR, "load")
    staged.write.options(**SUCCESS_MARKER_OPTIONS).mode("append").parquet(
        staging_folder.path
    )
    accepted, rejected = _publish_stage(warehouse, staging_folder)
    staging_folder.remove()
    return LoadSummary(accepted, rejected, batch_floor)


def _used_batch_ids(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return enough ``batch_id`` values to compute the high-water mark.

    Later runs use the ids recorded by earlier ones. The first run scans the tables, including the period tables, since
    inherited rows may be orphaned. It filters for ids above the maximum header id, so the scans skip all row groups
    with no matches.
    """
    recorded_ids = warehouse.read(LOAD_RUNS).select(
        col("highest_batch_id").alias("batch_id")
    )
    if warehouse.write_count(LOAD_RUNS):
        return recorded_ids
    feed_tables = [
        table for feed in feeds for table in (feed.header_table, feed.period_table)
    ]
    tables = dict.fromkeys([REQUEST_LOG, *CORE_TABLES, *feed_tables])
    max_header_id = get_max_id(warehouse.read(BATCHES).select("batch_id"))
    other_ids = union_all(
        warehouse.read(table).select("batch_id")
        for table in tables
        if table is not BATCHES
    )
    max_header_id_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(max_header_id).alias("batch_id")
    )
    return union_all(
        [
            recorded_ids,
            max_header_id_df,
            other_ids.where(col("batch_id") > max_header_id),
        ]
    )


def _build_staging_rows(
    parsed: DataFrame, feeds: Sequence[Feed], lineage: bool
) -> DataFrame:
    """Build one row per request, with each target table's data in a column named after that table.

    The staged data is self-describing, so it can be published without the options of the run that wrote it.
    """
    is_accepted = col("error").isNull()
    parsed = parsed.withColumnRenamed("content", "raw")
    table_columns = {
        feed.period_table_name: when(is_accepted, col(feed.period_table_name))
        for feed in feeds
    }
    for table in {feed.header_table.name: feed.header_table for feed in feeds}.values():
        belongs_to_table = col("feed").isin(
            [feed.name for feed in feeds if feed.header_table.name == table.name]
        )
        header = struct(*(name for name in table.columns if name in parsed.columns))
        table_columns[table.name] = when(is_accepted & belongs_to_table, header)
    table_columns[REQUEST_LOG.name] = work_queue.with_outcome(col("logged"), lineage)
    return parsed.select(
        *_BATCH_KEYS, *(value.alias(name) for name, value in table_columns.items())
    )


def _publish_stage(warehouse: Warehouse, staging_folder: Folder) -> tuple[int, int]:
    """Write staged data to its target tables and return the accepted and rejected request counts.

    Each append is labelled with the staging folder's name, which makes it idempotent.
    """
    staged = warehouse.spark.read.parquet(staging_folder.path)
    fields = [field for field in staged.schema if field.name != REQUEST_LOG.name]
    period_tables, header_tables = (
        [field.name for field in fields if isinstance(field.dataType, dtype)]
        for dtype in (ArrayType, StructType)
    )
    success = col(REQUEST_LOG.name)["success"]
    metrics = {
        "accepted": count_if(success),
        "rejected": count_if(~success),
        "highest_batch_id": F.max("batch_id"),
    }
    load_counts = {name: count(f"{name}.delivery_start") for name in period_tables}
    load_counts |= {name: count(f"{name}.batch_id") for name in header_tables}
    stats = staged.agg(
        *(value.alias(name) for name, value in (metrics | load_counts).items())
    ).first()

    def append_to_table(name: str) -> None:
        if name == LOAD_RUNS.name:
            table = LOAD_RUNS
            df = _build_run_record(
                warehouse,
                staging_folder.name,
                **{metric: stats[metric] for metric in metrics},
            )
        else:
            table_rows = staged.where(col(name).isNotNull())
            df = (
                explode_periods(table_rows, name, _BATCH_KEYS).drop("period_no")
                if name in period_tables
                else table_rows.select(f"{name}.*")
            )
            table = Table(name, dict(df.dtypes), day=BATCHES.day)
        warehouse.append(table, df, label=staging_folder.name)

    run_concurrently(
        warehouse.spark,
        append_to_table,
        [LOAD_RUNS.name, *(name for name in period_tables if stats[name])],
    )
    run_concurrently(
        warehouse.spark,
        append_to_table,
        [name for name in header_tables if stats[name]],
    )
    warehouse.replace(REQUEST_LOG, staged.select(f"{REQUEST_LOG.name}.*"))
    staging_folder.write_text(_FINISHED_FILE)
    return stats.accepted, stats.rejected
