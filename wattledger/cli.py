"""Command-line interface: ``wattledger <command> <warehouse> ...``, one command per job, for a scheduler to call."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.feeds import CORE_TABLES, FEEDS_BY_NAME, STANDARD_FEEDS, Feed
from wattledger.functions.clock import day_or_today, date_range, parse_day
from wattledger.operators.health import DEFAULT_RULES, Rules
from wattledger.operators.views import DEFAULT_LAYOUT, FEED_VIEWS, LatestViews, Layout
from wattledger.operators.work_queue import ONLY_OK
from wattledger.plans import (
    exporting,
    fetching,
    history,
    maintenance,
    monitoring,
    processing,
    registering,
)
from wattledger.plans.schedule import run_schedule
from wattledger.queries.catalog import all_queries, parse_query_arguments
from wattledger.session import build_session
from wattledger.sources import tables
from wattledger.sources.files import Folder
from wattledger.sources.landing import (
    LANDING_FORMATS,
    read_corrupt_records,
    read_landing,
    read_landing_stream,
)
from wattledger.sources.transport import HttpTransport, ReplayTransport, Transport
from wattledger.sources.warehouse import Warehouse, open_tables
from wattledger.streaming import loading, watching

# Maps each streaming job to its start function and the tables that describe its landing folders.
STREAMS = {
    "ingest": (loading.start_ingest, [tables.RESPONSES]),
    "ingest-to-served": (loading.start_ingest_to_served, [tables.RESPONSES]),
    "latest-refresh": (loading.start_latest_refresh, [tables.BATCHES]),
    "daily-prices": (loading.start_daily_prices, [tables.RESPONSES]),
    "daily-status": (watching.start_daily_status, [tables.REQUEST_LOG]),
    "response-match": (
        watching.start_response_match,
        [tables.REQUEST_LOG, tables.RESPONSES],
    ),
    "response-rates": (watching.start_response_rates, [tables.RESPONSES]),
}


def list_stored_tables(layout: Layout = DEFAULT_LAYOUT) -> list[tables.Table]:
    """Return all tables that the commands write to."""
    return [
        tables.URL_BUILDERS,
        tables.ENDPOINTS,
        tables.ENDPOINT_CHANGES,
        tables.REQUEST_LOG,
        tables.FETCH_QUEUE,
        tables.FETCH_FAILURES,
        tables.RESPONSES,
        tables.LOAD_RUNS,
        *dict.fromkeys(feed.header_table for feed in FEEDS_BY_NAME.values()),
        *(feed.period_table for feed in FEEDS_BY_NAME.values()),
        *map(history.quarantine_of, CORE_TABLES),
        tables.ALERTS,
        tables.OUTBOX,
        monitoring.report_table(layout),
        monitoring.CORRECTIONS,
        loading.build_serving_table(layout),
        loading.DAILY_PRICES,
        watching.ENDPOINT_STATUS,
        watching.LIVE_STATUS,
        watching.RESPONSE_MATCHES,
        watching.UNMATCHED,
        watching.RESPONSE_SIZES,
        watching.RESPONSE_RATES,
    ]


class Call(argparse.Namespace):
    """A command's parsed options and its Spark session."""

    spark: SparkSession

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.root)

    @property
    def views(self) -> LatestViews:
        return LatestViews(open_tables(self.spark, self.root), self.layout)

    @property
    def layout(self) -> Layout:
        return Layout(tuple(self.areas), self.zone)

    @property
    def chosen_endpoints(self) -> Column:
        if not self.code and not self.parser:
            raise ValueError("choose the endpoints with --code or --parser")
        return col("code").isin(self.code) | col("parser_fn").isin(self.parser)

    @property
    def transport(self) -> Transport:
        return (
            ReplayTransport(self.landed(self.replay, tables.RESPONSES))
            if self.replay
            else HttpTransport()
        )

    @property
    def load_options(self) -> dict:
        """Keyword arguments shared by the ``process`` and ``replay-failures`` commands."""
        return {
            "feeds": self.feeds(self.only),
            "skip_other_parsers": bool(self.only),
            "statuses": tuple(self.statuses),
            "responses": (
                self.landed(self.landing, tables.RESPONSES) if self.landing else None
            ),
        }

    @property
    def rules(self) -> Rules:
        return Rules(self.expected, self.real_day_length, self.watch_active)

    @property
    def span(self) -> tuple:
        """The range of run dates selected by the options; defaults to today."""
        if self.all_days:
            return None, None
        last_day = day_or_today(self.last_day)
        return self.first_day or last_day, last_day

    def feeds(self, only: Sequence[str] = ()) -> list[Feed]:
        names = [*(only or (feed.name for feed in STANDARD_FEEDS)), *self.also]
        return [FEEDS_BY_NAME[name] for name in dict.fromkeys(names)]

    def landed(self, path: str, table: tables.Table) -> DataFrame:
        return read_landing(self.spark, path, table, self.format)

    def emit(self, df: DataFrame) -> None:
        """Write the result to the ``--output`` folder, which must not exist yet, or print its first rows if unset."""
        if self.output:
            df.write.parquet(self.output)
        else:
            df.show(self.show, truncate=False)


Option = Callable[[argparse.ArgumentParser], object]
_COMMANDS: dict[Callable[[Call], int | None], Sequence[Option]] = {}


def option(*flags: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def day_option(flag: str, help_text: str, **kwargs) -> Option:
    return option(flag, type=parse_day, metavar="YYYY-MM-DD", help=help_text, **kwargs)


def command(*options: Option):
    """Register a function as a subcommand of the same name. Its docstring is the help text; it returns the exit code."""

    def register(handler: Callable[[Call], int | None]):
        _COMMANDS[handler] = options
        return handler

    return register


FORMAT_OPTION = option(
    "--format",
    choices=LANDING_FORMATS,
    default="json",
    help="json means one record per line",
)
RULE_OPTIONS = (
    option(
        "--expected",
        type=int,
        default=DEFAULT_RULES.expected_loads,
        help="good loads a market needs per day",
    ),
    option(
        "--real-day-length",
        action="store_true",
        help="accept 23 and 25 hours when the clocks change",
    ),
    option(
        "--watch-active",
        action="store_true",
        help="check active markets beyond their last request",
    ),
)
LAYOUT_OPTIONS = (
    option(
        "--areas",
        nargs="+",
        default=DEFAULT_LAYOUT.areas,
        help="areas with columns; home and neighbour first",
    ),
    option(
        "--zone", default=DEFAULT_LAYOUT.zone, help="the clock that labels the periods"
    ),
)
ENDPOINT_FILTER_OPTIONS = (
    option("--code", nargs="+", default=[], help="endpoints by code"),
    option("--parser", nargs="+", default=[], help="endpoints by parser"),
)
FETCH_OPTIONS = (
    option(
        "--max-in-flight",
        type=int,
        default=fetching.MAX_IN_FLIGHT,
        help="calls at a time, in all",
    ),
    option(
        "--replay", help="recorded responses to answer from, in place of the network"
    ),
    FORMAT_OPTION,
)
OUTPUT_OPTIONS = (
    option("--output", help="a new folder for the whole result, as Parquet"),
    option("--show", type=int, default=20, help="rows to print without --output"),
)
EXTRA_FEEDS_OPTION = option(
    "--also",
    nargs="+",
    choices=FEEDS_BY_NAME,
    default=[],
    help="feeds beyond the standard five",
)
LOAD_OPTIONS = (
    option(
        "--only",
        nargs="+",
        choices=FEEDS_BY_NAME,
        default=[],
        help="leave other feeds' requests alone",
    ),
    EXTRA_FEEDS_OPTION,
    option(
        "--statuses",
        nargs=2,
        type=int,
        default=ONLY_OK,
        metavar=("LOWEST", "HIGHEST"),
        help="default: 200 only",
    ),
    option(
        "--landing",
        help="take the responses from this folder and not from the warehouse",
    ),
    FORMAT_OPTION,
)
DATE_RANGE_OPTIONS = (
    day_option("--first-day", "default: the last day"),
    day_option("--last-day", "default: today in London"),
    option("--all-days", action="store_true", help="cover the whole log"),
)


@command(
    option(
        "--history",
        help="a folder of <table>.parquet to start from; it is read in place",
    ),
    option(
        "--without-loads",
        action="store_true",
        help="leave the history's batches to import-history",
    ),
)
def init(call: Call) -> None:
    """Set up a warehouse."""
    folder = Folder(call.spark, call.history) if call.history else None
    history_tables = [
        table
        for table in list_stored_tables()
        if folder and folder.has(f"{table.name}.parquet")
    ]
    if folder and not history_tables:
        raise FileNotFoundError(f"{call.history} holds no known table")
    inherited_tables = [
        table
        for table in history_tables
        if not (call.without_loads and table in CORE_TABLES)
    ]
    Warehouse.create(call.spark, call.root, call.history, inherited_tables)


@command(option("history", help="a folder of <table>.parquet, or another warehouse"))
def import_history(call: Call) -> None:
    """Import historical batches into tables partitioned by delivery day."""
    history.import_history(open_tables(call.spark, call.history), call.warehouse)


@command(
    option("market"),
    option(
        "--base-url",
        required=True,
        help="the source's address; it applies to all standard builders",
    ),
    option(
        "--areas", nargs=2, default=DEFAULT_LAYOUT.areas, metavar=("HOME", "NEIGHBOUR")
    ),
)
def add_market(call: Call) -> None:
    """Register the six standard endpoints of a market."""
    registering.register_market(call.warehouse, call.market, call.base_url, *call.areas)


@command(option("path", help="records with builder_fn and url_pattern"), FORMAT_OPTION)
def add_builders(call: Call) -> None:
    """Register URL patterns."""
    builders_df = call.landed(call.path, tables.URL_BUILDERS)
    registering.register_url_builders(call.warehouse, builders_df)


@command(
    option("path", help="endpoint definitions, each with a change_id"),
    option(
        "--only-missing", action="store_true", help="leave registered codes as they are"
    ),
    FORMAT_OPTION,
)
def add_endpoints(call: Call) -> None:
    """Merge endpoint definitions into the registry."""
    merge = (
        registering.insert_missing_endpoints
        if call.only_missing
        else registering.upsert_endpoints
    )
    rejected_df = merge(call.warehouse, call.landed(call.path, tables.ENDPOINT_CHANGES))
    print(f"refused {rejected_df.count()} changes")


@command(
    *ENDPOINT_FILTER_OPTIONS,
    option(
        "--active", action=argparse.BooleanOptionalAction, help="switch them on or off"
    ),
    option("--headers", help="a JSON object of HTTP headers, in place of their own"),
)
def configure_endpoints(call: Call) -> None:
    """Activate or deactivate endpoints, or set their HTTP headers."""
    changes = {"is_active": call.active, "http_headers": call.headers}
    print(
        f"changed {registering.reconfigure_endpoints(call.warehouse, call.chosen_endpoints, **changes)} endpoints"
    )


@command(day_option("--run-date", "default: today in London"))
def queue_daily(call: Call) -> None:
    """Queue the daily request for every active endpoint."""
    print(
        f"queued {fetching.queue_daily_requests(call.warehouse, call.run_date).count()} requests"
    )


@command(
    *ENDPOINT_FILTER_OPTIONS,
    day_option("--first-day", "first delivery day", required=True),
    day_option("--last-day", "last delivery day", required=True),
)
def queue_backfill(call: Call) -> None:
    """Queue a request for every selected endpoint and every day in a date range."""
    queued_df = fetching.queue_backfill(
        call.warehouse, call.chosen_endpoints, call.first_day, call.last_day
    )
    print(f"queued {queued_df.count()} requests")


@command(day_option("--through", "last delivery day; default: today in London"))
def queue_gaps(call: Call) -> None:
    """Queue a request for every day that an active endpoint has not loaded."""
    print(
        f"queued {fetching.queue_gap_requests(call.warehouse, day_or_today(call.through)).count()} requests"
    )


@command(*FETCH_OPTIONS)
def fetch(call: Call) -> None:
    """Call the source API for every queued request that has no response yet."""
    print(
        f"made {fetching.fetch_responses(call.warehouse, call.transport, call.max_in_flight)} calls"
    )


@command(option("landing", help="a folder of responses as JSON lines"), *OUTPUT_OPTIONS)
def damaged(call: Call) -> None:
    """Show the corrupt records in a landing folder, which all jobs skip."""
    call.emit(read_corrupt_records(call.spark, call.landing, tables.RESPONSES))


@command(
    *LOAD_OPTIONS,
    option("--no-lineage", action="store_true", help="log the outcome alone"),
)
def process(call: Call) -> None:
    """Validate and load pending responses."""
    summary = processing.process_responses(
        call.warehouse, lineage=not call.no_lineage, **call.load_options
    )
    print(f"accepted {summary.accepted}, rejected {summary.rejected}")


@command(*LOAD_OPTIONS)
def replay_failures(call: Call) -> None:
    """Reprocess failed requests from their retained responses."""
    summary = processing.replay_failures(call.warehouse, **call.load_options)
    print(f"accepted {summary.accepted}, rejected {summary.rejected}")


@command(*DATE_RANGE_OPTIONS, *RULE_OPTIONS)
def check(call: Call) -> None:
    """Store an alert for every market and day with too few successful loads."""
    monitoring.check_health(call.warehouse, *call.span, call.rules)


@command(*DATE_RANGE_OPTIONS, *LAYOUT_OPTIONS)
def publish(call: Call) -> None:
    """Add the next day's rows to the report for every market and day without an alert."""
    monitoring.publish_report(call.warehouse, *call.span, call.layout)


@command(*DATE_RANGE_OPTIONS, *LAYOUT_OPTIONS, *OUTPUT_OPTIONS)
def restate(call: Call) -> None:
    """Update the report with late-arriving data and list the corrected values."""
    call.emit(monitoring.restate_report(call.warehouse, *call.span, call.layout))


@command(*DATE_RANGE_OPTIONS)
def write_outbox(call: Call) -> None:
    """Write each market's daily message to the outbox."""
    monitoring.write_outbox(call.warehouse, *call.span)


@command(
    day_option("--run-day", "default: today in London"),
    EXTRA_FEEDS_OPTION,
    *RULE_OPTIONS,
    *LAYOUT_OPTIONS,
    *OUTPUT_OPTIONS,
)
def cycle(call: Call) -> None:
    """Run process, check, publish and write-outbox for one day."""
    summary_df = monitoring.run_daily_cycle(
        call.warehouse, call.run_day, call.rules, call.layout, call.feeds()
    )
    call.emit(summary_df.orderBy("market"))


@command(
    *DATE_RANGE_OPTIONS[:2],
    *FETCH_OPTIONS,
    EXTRA_FEEDS_OPTION,
    *RULE_OPTIONS,
    *LAYOUT_OPTIONS,
    *OUTPUT_OPTIONS,
)
def schedule(call: Call) -> None:
    """Run queue-daily, fetch and cycle for one or more days in sequence."""
    last_day = day_or_today(call.last_day)
    options = {
        "rules": call.rules,
        "layout": call.layout,
        "feeds": call.feeds(),
        "max_in_flight": call.max_in_flight,
    }
    days = date_range(call.first_day or last_day, last_day)
    call.emit(
        run_schedule(call.warehouse, days, call.transport, **options).orderBy(
            "run_date", "market"
        )
    )


@command(
    day_option("--date", "default: tomorrow in London"),
    *LAYOUT_OPTIONS,
    *OUTPUT_OPTIONS,
)
def day(call: Call) -> None:
    """Show one delivery day of the combined view."""
    call.emit(
        call.views.on_date(call.date).combined().orderBy("market", "delivery_start")
    )


@command(
    option("text"),
    day_option("--date", "narrow the views to one day, inherited rows too"),
    *LAYOUT_OPTIONS,
    *OUTPUT_OPTIONS,
)
def sql(call: Call) -> None:
    """Run a SQL query against the six latest views and the stored tables, such as outbox or api_request_log."""
    source = open_tables(call.spark, call.root)
    for table in list_stored_tables(call.layout):
        if table.name in call.text.lower():
            source.read(table).createOrReplaceTempView(table.name)
    views = call.views.on_date(call.date) if call.date else call.views
    call.emit(views.sql(call.text))


@command(
    option("name", choices=all_queries(), metavar="name", help="%(choices)s"),
    option(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="override one of its defaults",
    ),
    *OUTPUT_OPTIONS,
)
def query(call: Call) -> None:
    """Run a predefined, read-only query."""
    query_fn = all_queries()[call.name]
    call.emit(
        query_fn(call.spark, call.root, **parse_query_arguments(query_fn, call.set))
    )


@command(
    option("folder"),
    option(
        "--view",
        nargs="+",
        default=list(FEED_VIEWS),
        help="default: the five feed views",
    ),
    option("--sort", action="store_true", help="write rows in order of delivery"),
    *LAYOUT_OPTIONS,
)
def export(call: Call) -> int:
    """Export views as CSV. The exit code is 1 if any of them failed."""
    report = exporting.export_views(
        open_tables(call.spark, call.root),
        call.view,
        call.folder,
        call.layout,
        call.sort,
    )
    for view, folder in sorted(report.folders.items()):
        print(f"{view}: {folder}")
    for view, error in sorted(report.failures.items()):
        print(f"{view} failed: {error}", file=sys.stderr)
    return int(bool(report.failures))


@command(
    option("job", choices=STREAMS),
    option(
        "landing",
        nargs="+",
        help="the landing folder; for response-match, the log's and the responses'",
    ),
    option(
        "--every",
        help="keep running at an interval such as '1 minute'; default: stop once caught up",
    ),
    FORMAT_OPTION,
    EXTRA_FEEDS_OPTION,
    *RULE_OPTIONS,
    *LAYOUT_OPTIONS,
)
def stream(call: Call) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    start_fn, source_tables = STREAMS[call.job]
    if len(call.landing) != len(source_tables):
        raise ValueError(
            f"{call.job} needs a folder for each of {[table.name for table in source_tables]}"
        )
    sources = zip(call.landing, source_tables, strict=True)
    streams = [
        read_landing_stream(call.spark, folder, table, call.format)
        for folder, table in sources
    ]
    options = {
        "every": call.every,
        "feeds": call.feeds(),
        "rules": call.rules,
        "layout": call.layout,
    }
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(start_fn).parameters
    }
    start_fn(call.warehouse, *streams, **job_kwargs).awaitTermination()


@command(
    day_option(
        "--before", "the first delivery day that keeps all its batches", required=True
    ),
    EXTRA_FEEDS_OPTION,
)
def purge(call: Call) -> None:
    """Delete old superseded batches with their period rows."""
    maintenance.purge_superseded(call.warehouse, call.before, call.feeds())


@command(option("feed", choices=FEEDS_BY_NAME))
def reset(call: Call) -> None:
    """Delete every batch of one feed."""
    maintenance.reset_feed(call.warehouse, FEEDS_BY_NAME[call.feed])


@command()
def backfill_states(call: Call) -> None:
    """Backfill each area's preliminary or final state from the stored raw response bodies."""
    history.backfill_area_states(call.warehouse)


@command(
    option(
        "--min-writes",
        type=int,
        default=50,
        help="skip tables spread over fewer writes",
    ),
    *LAYOUT_OPTIONS,
)
def compact(call: Call) -> None:
    """Compact each table's accumulated writes into one."""
    print(
        *maintenance.compact(
            call.warehouse, list_stored_tables(call.layout), call.min_writes
        ),
        sep="\n",
    )


@command()
def reclaimable(call: Call) -> None:
    """List the folders that the warehouse no longer references."""
    print(*maintenance.reclaimable_folders(call.warehouse), sep="\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Day-ahead electricity data on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.add_argument(
            "root", metavar="warehouse", help="the warehouse's root folder"
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Arguments are parsed before a Spark session is started."""
    call = build_parser().parse_args(argv, Call())
    call.spark = spark or build_session(call.master)
    try:
        return call.run(call) or 0
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        # Strip the query plan that Spark appends to its error message after a semicolon.
        print(f"wattledger: {error}".partition(";\n")[0], file=sys.stderr)
        return 2
