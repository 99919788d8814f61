"""Explicit schemas for the stored tables. Schemas are never inferred from files.

A declared column that is missing from a file is read as null, so columns can be added without rewriting old files.
The feeds' period tables are defined alongside the feeds, in :mod:`wattledger.feeds`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_seconds

from wattledger.functions.clock import local_date
from wattledger.functions.measures import DECIMAL

# Optional boolean column on written rows; must not be null. Rows where it is true are excluded from the table, but are
# stored with it as internal state for the job that maintains it.
HIDDEN_COLUMN = "_hidden"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their Spark types, and upsert key.

    Compaction sorts by the key, so the column that readers filter on should come first. Key matching is
    null-safe. Listing non-nullable key columns in ``never_null`` makes reads that filter on them cheaper.

    ``day`` is the date partition column in a warehouse. If it is not in ``columns``, it is derived as the UTC date of
    the timestamp column ``day_from``, or else supplied with the rows being written. ``annotations`` are columns
    populated by a downstream job. Both appear only in :attr:`stored`. If ``order`` is set, rows are clustered by key
    and sorted in that order. Set ``few_keys`` for low-cardinality keys with many rows each, where counting keys is
    much cheaper than shuffling rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    never_null: tuple[str, ...] = ()
    day: str | None = None
    day_from: str | None = None
    annotations: Mapping[str, str] = field(default_factory=dict)
    order: tuple[str, ...] = ()
    few_keys: bool = False

    @property
    def stored(self) -> "Table":
        """The storage schema, including annotation and partition columns."""
        return replace(
            self,
            columns={
                **self.columns,
                **self.annotations,
                **({self.day: "date"} if self.day else {}),
            },
        )

    def with_day(self, df: DataFrame) -> DataFrame:
        """Derive the date partition column from ``day_from``, if set. Null timestamps map to 1970-01-01."""
        if not self.day_from:
            return df
        return df.withColumn(
            self.day, local_date(coalesce(self.day_from, timestamp_seconds(lit(0))))
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this schema, dropping extra columns and filling missing ones with null."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(name, 'NULL')} AS {data_type}) AS `{name}`"
                for name, data_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema."""
        return self.conform(spark.range(0)).limit(0)


class TableReader(Protocol):
    """Interface for reading tables, implemented by :class:`TableFolder` and the warehouse."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns."""

    def read_stored(self, table: Table, days: Column | None = None) -> DataFrame:
        """Read the table with its annotation columns, plus the partition date if it is known for all rows.

        ``days`` is a predicate on the partition date. Only rows known not to satisfy it are filtered out.
        """


@dataclass(frozen=True)
class TableFolder:
    """A read-only directory that stores each table as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )

    def read_stored(self, table: Table, days: Column | None = None) -> DataFrame:
        df = table.with_day(
            self.read(replace(table, columns={**table.columns, **table.annotations}))
        )
        return df.where(days) if days is not None and table.day in df.columns else df


URL_BUILDERS = Table(
    "url_builder",
    {"builder_fn": "string", "url_pattern": "string"},
    key=("builder_fn",),
)

ENDPOINTS = Table(
    "api_endpoint",
    {
        "endpoint_id": "bigint",
        "code": "string",
        "market": "string",
        "areas": "string",
        "url_template": "string",
        "url_builder_fn": "string",
        "http_headers": "string",
        "date_offset": "int",
        "parser_fn": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
    },
    key=("code",),
)

ENDPOINT_CHANGES = Table(
    "endpoint_change",
    {
        "change_id": "bigint",
        "code": "string",
        "market": "string",
        "areas": "string",
        "url_template": "string",
        "url_builder_fn": "string",
        "date_offset": "int",
        "parser_fn": "string",
    },
)

# Lineage recorded in the request log for a successful load.
LINEAGE_COLUMNS = {"batch_id": "bigint", "delivery_date": "date", "record_count": "int"}

REQUEST_LOG = Table(
    "api_request_log",
    {
        "request_id": "bigint",
        "endpoint_id": "bigint",
        "requested_at": "timestamp",
        "processed_at": "timestamp",
        "success": "boolean",
        "url": "string",
        "note": "string",
        **LINEAGE_COLUMNS,
    },
    key=("request_id", "request_date"),
    never_null=("request_id", "request_date"),
    day="request_date",
    day_from="requested_at",
)

FETCH_QUEUE = Table(
    "fetch_queue",
    {
        "request_id": "bigint",
        "endpoint_id": "bigint",
        "target_date": "date",
        "url": "string",
        "http_headers": "string",
    },
)

FETCH_FAILURES = Table(
    "fetch_failure",
    {"id": "bigint", "error_msg": "string", "created": "timestamp"},
    key=("id",),
)

RESPONSES = Table(
    "http_response",
    {
        "id": "bigint",
        "status_code": "int",
        "content": "string",
        "error_msg": "string",
        "created": "timestamp",
    },
)

BATCHES = Table(
    "da_batch",
    {
        "batch_id": "bigint",
        "feed": "string",
        "market": "string",
        "delivery_date": "date",
        "delivery_area": "string",
        "version": "int",
        "updated_at": "timestamp",
        "currency": "string",
        "unit": "string",
        "data_source": "string",
        "status": "string",
        "exchange_rate": DECIMAL,
        "total_import": DECIMAL,
        "total_export": DECIMAL,
        "total_net_pos": DECIMAL,
        "request_id": "bigint",
        "raw": "string",
    },
    key=("batch_id",),
    never_null=("batch_id",),
    day="delivery_date",
)

LOAD_RUNS = Table(
    "load_run",
    {
        "run_name": "string",
        "processed_at": "timestamp",
        "accepted": "bigint",
        "rejected": "bigint",
        "highest_batch_id": "bigint",
    },
)

# The four daily metrics used to assess a market's ingestion health.
HEALTH_COUNTS = {
    "total_logged": "bigint",
    "total_processed": "bigint",
    "total_success": "bigint",
    "total_successful_inserts": "bigint",
}

ALERTS = Table(
    "api_daily_alerts",
    {
        "market": "string",
        "alert_date": "date",
        "alert_id": "bigint",
        **HEALTH_COUNTS,
        "issues": "array<string>",
        "created_at": "timestamp",
    },
    key=("alert_date", "market"),
    never_null=("alert_date",),
)

OUTBOX = Table(
    "outbox",
    {
        "market": "string",
        "run_date": "date",
        "outcome": "string",
        "issue_count": "bigint",
        "subject": "string",
        "body": "string",
    },
    key=("run_date", "market"),
    never_null=("run_date", "market"),
)
