"""Writable Parquet tables under one root folder.

Each write is a standard Spark write to a new numbered folder, ``<root>/<table>/<number>-<mode>``, and is
committed once Spark adds the success marker. Files are immutable, so a job may read the table it writes,
a failed write leaves the table unchanged, and a DataFrame is a snapshot of the table at read time. The cost
of upserting a few days or log rows scales with those rows, not with the size of the table.

Within a write, tables with a day column are stored as partitioned Parquet, so day filters get partition pruning.

There is no locking. An append may run concurrently with a replace, but a table does not support concurrent writes
in the same mode, or any other write during a rewrite.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct, when

from wattledger.sources.files import SUCCESS_MARKER_OPTIONS, SUCCESS_FILE, Folder
from wattledger.sources.tables import HIDDEN_COLUMN, Table, TableFolder, TableReader

_HISTORY_FILE = "_history.json"
_LAYOUT = "partitioned by day"
_APPEND = "append"
_REPLACE = "replace"
_REWRITE = "rewrite"
_REWRITE_OWN = "rewrite_own"
# Both modes supersede all earlier writes, but only _REWRITE also supersedes inherited rows.
_REWRITE_MODES = (_REWRITE, _REWRITE_OWN)

# Internal metadata columns: the write number, and a flag set on hidden rows and on tombstones for keys
# that the write deleted.
_NUMBER, _VACATED = "_write", "_vacated"
# Marks a write whose input included hidden rows, even if that set was empty.
_HIDDEN_MARKER_FILE = "_WITH_HIDDEN"

# A working set's snapshot is refreshed once it lags its source by this many writes.
EXTRACT_LAG = 4

# A replaced key takes about 100 bytes, so this caps a broadcast at roughly 20 MB.
_MAX_BROADCAST_KEYS = 200_000


class _Write(NamedTuple):
    number: int
    mode: str
    label: str = ""

    @classmethod
    def parse(cls, folder_name: str) -> "_Write":
        number, *rest = folder_name.split("-", 2)
        return cls(int(number), *rest)

    @property
    def folder_name(self) -> str:
        return f"{self.number:06d}-{self.mode}" + (
            f"-{self.label}" if self.label else ""
        )


def _list_writes(folder: Folder, finished: bool = True) -> list[_Write]:
    names = folder.subfolders(holding=SUCCESS_FILE if finished else None)
    return sorted(_Write.parse(name) for name in names if name[0].isdecimal())


def _list_active_writes(folder: Folder) -> list[_Write]:
    writes = _list_writes(folder)
    last_rewrite = max(
        (write.number for write in writes if write.mode in _REWRITE_MODES), default=0
    )
    return [write for write in writes if write.number >= last_rewrite]


@dataclass(frozen=True)
class WorkingSet:
    """A small subset of a large table that a job needs on every run, such as the log's open requests.

    ``select`` filters the subset. It is applied incrementally, so it must never need a row it previously excluded.
    """

    name: str
    source: Table
    select: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> Table:
        return replace(self.source.stored, name=self.name, day=None, day_from=None)


class Warehouse:
    """Reads and writes the tables under ``root``, which must be initialized with :meth:`create`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        if not self.root.has(_HISTORY_FILE):
            raise FileNotFoundError(
                f"{root} is not a warehouse; create one there first"
            )
        metadata = json.loads(self.root.read_text(_HISTORY_FILE))
        if metadata.get("layout") != _LAYOUT:
            raise ValueError(
                f"{root} is not {_LAYOUT}; export its tables with the release that wrote it"
            )
        self._inherited: list[str] = metadata["tables"]
        self._history = (
            open_tables(spark, metadata["folder"]) if self._inherited else None
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        tables: Iterable[Table] = (),
    ) -> "Warehouse":
        """Create a warehouse in which ``tables`` inherit their rows from ``history``. Other tables start empty.

        The history, a table folder or another warehouse, is read in place and is never copied or modified.
        """
        folder = Folder(spark, root)
        if not folder.is_empty():
            raise FileExistsError(f"{root} is already in use")
        names = [table.name for table in tables]
        if names and not history:
            raise ValueError("tables can only be inherited from a history")
        source = Folder(spark, history).uri if history else None
        folder.write_text(
            _HISTORY_FILE,
            json.dumps(
                {"layout": _LAYOUT, "folder": source, "tables": names}, indent=2
            ),
        )
        return cls(spark, root)

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of the table."""
        return self.read_stored(table).select(*table.columns)

    def read_stored(self, table: Table, day_filter: Column | None = None) -> DataFrame:
        """Read the table with its annotation columns and, unless inherited rows lack it, its day column.

        ``day_filter`` is a best-effort partition filter: it only drops rows that are known not to match.
        """
        writes = _list_active_writes(self.root / table.name)
        inherits = self.inherits(table) and all(
            write.mode != _REWRITE for write in writes
        )
        return self._apply(
            table,
            self._history.read_stored(table, day_filter) if inherits else None,
            writes,
            day_filter,
        )

    def inherits(self, table: Table) -> bool:
        """Return whether the table was configured to inherit rows from a history."""
        return table.name in self._inherited

    def reads_in_place(self, table: Table) -> bool:
        """Return whether the table still reads from its history, which it does until it is fully rewritten."""
        return self.inherits(table) and all(
            write.mode != _REWRITE
            for write in _list_active_writes(self.root / table.name)
        )

    def read_inherited(self, table: Table) -> DataFrame:
        """Read the inherited rows that :meth:`read_stored` uses as its base."""
        return (
            self._history.read_stored(table)
            if self.reads_in_place(table)
            else table.stored.empty(self.spark)
        )

    def holds_hidden(self, table: Table) -> bool:
        """Return whether the whole table was written with its hidden rows. Compaction, for example, drops them."""
        folder = self.root / table.name
        active = {write.folder_name for write in _list_active_writes(folder)}
        return (
            bool(active)
            and active <= set(folder.subfolders(holding=_HIDDEN_MARKER_FILE))
            and not self.reads_in_place(table)
        )

    def read_with_hidden(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for ``keys_df``, including hidden rows. Requires :meth:`holds_hidden`."""
        df = self._scan(
            _with_hidden_column(table), _list_active_writes(self.root / table.name)
        )
        df = df.join(keys_df, list(table.key), "left_semi")
        is_latest = col(_NUMBER) == F.max(_NUMBER).over(Window.partitionBy(*table.key))
        latest_df = df.withColumn("is_newest", is_latest).where(
            col("is_newest") & col(HIDDEN_COLUMN).isNotNull()
        )
        return latest_df.select(*table.columns, HIDDEN_COLUMN)

    def read_keys(self, table: Table) -> DataFrame:
        """Read all keys, including deleted ones, with the annotations from each key's latest write."""
        df = self.read_inherited(table).withColumn(_NUMBER, lit(0))
        if writes := _list_active_writes(self.root / table.name):
            df = df.unionByName(self._scan(table, writes).select(*df.columns))
        key_versions_df = df.select(*table.key, _NUMBER, *table.annotations).distinct()
        latest_df = key_versions_df.groupBy(*table.key).agg(
            F.max(struct(_NUMBER, *table.annotations)).alias("last")
        )
        return latest_df.select(*table.key, "last.*").drop(_NUMBER)

    def version(self, table: Table) -> str:
        """Return the table's current version, which is used to label writes to derived tables."""
        return str(
            max(
                (write.number for write in _list_writes(self.root / table.name)),
                default=0,
            )
        )

    def news_for(self, derived: Table, source: Table) -> DataFrame | None:
        """Read rows written to ``source`` since ``derived`` was refreshed, or ``None`` if it needs a full refresh."""
        writes = self._writes_since(derived, source)
        return None if writes is None else self._apply(source, None, writes)

    def labels(self, table: Table, since: Table | None = None) -> set[str]:
        """Return the labels of writes after the table's last rewrite, or after ``since`` was derived from it."""
        writes = (
            _list_active_writes(self.root / table.name)
            if since is None
            else self._writes_since(since, table) or []
        )
        return {write.label for write in writes if write.mode not in _REWRITE_MODES}

    def read_labelled(self, table: Table, labels: set[str]) -> DataFrame:
        """Read appends with the given labels and all non-append writes, skipping the history and other appends."""
        writes = _list_active_writes(self.root / table.name)
        return self._apply(
            table,
            None,
            [
                write
                for write in writes
                if write.mode != _APPEND or write.label in labels
            ],
        )

    def read_extract(self, working_set: WorkingSet, renew: bool = True) -> DataFrame:
        """Read a working set by applying newer source writes to its stored snapshot.

        With ``renew``, refresh the snapshot once it lags the source by ``EXTRACT_LAG`` writes.
        """
        writes = self._writes_since(working_set.table, working_set.source)
        if writes is None:
            lag = int(self.version(working_set.source))
            df = self.read_stored(working_set.source)
        else:
            lag = len(writes)
            df = self._apply(working_set.source, self.read(working_set.table), writes)
        if not renew or lag < EXTRACT_LAG:
            return working_set.select(df)
        self.rewrite(
            working_set.table,
            working_set.select(df),
            label=str(writes[-1].number if writes else lag),
        )
        return self.read(working_set.table)

    def append(
        self, table: Table, df: DataFrame, label: str = "", tasks: int = 1
    ) -> None:
        """Append rows, skipping the write if its ``label`` was already committed to the table.

        For day-partitioned tables, multiple ``tasks`` split the rows evenly, even if they are skewed toward one day.
        """
        if not label or all(
            write.label != label for write in _list_writes(self.root / table.name)
        ):
            self._write(
                table, _conform_to_storage_schema(table, df), _APPEND, label, tasks
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        vacate: DataFrame | None = None,
        label: str = "",
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same key.

        Stored rows for the keys in ``vacate`` are deleted even if ``df`` has no replacement. Annotations on those keys
        are preserved for :meth:`read_keys`.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to replace rows by")
        df = _conform_to_storage_schema(table, df)
        if vacate is not None:
            annotations = [name for name in table.annotations if name in vacate.columns]
            tombstones_df = table.stored.conform(
                vacate.select(*table.key, *annotations)
            ).withColumn(_VACATED, lit(True))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(table, df, _REPLACE, label)

    def rewrite(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``df``."""
        self._write(table, _conform_to_storage_schema(table, df), _REWRITE, label)

    def write_count(self, table: Table) -> int:
        """Return the number of active writes that must be merged on read."""
        return len(_list_active_writes(self.root / table.name))

    def retired_folders(self) -> list[str]:
        """List obsolete write folders: failed writes and writes superseded by a rewrite.

        They are retained on disk for in-flight readers, and can safely be deleted
        when no jobs are running.
        """
        table_folders = [
            self.root / name
            for name in self.root.subfolders()
            if not name.startswith("_")
        ]
        return [
            (folder / write.folder_name).path
            for folder in table_folders
            for write in sorted(
                set(_list_writes(folder, finished=False))
                - set(_list_active_writes(folder))
            )
        ]

    def _writes_since(self, derived: Table, source: Table) -> list[_Write] | None:
        labels = [
            write.label
            for write in _list_writes(self.root / derived.name)
            if write.label
        ]
        if not labels:
            return None
        writes = [
            write
            for write in _list_writes(self.root / source.name)
            if write.number > int(labels[-1])
        ]
        return None if any(write.mode in _REWRITE_MODES for write in writes) else writes

    def _apply(
        self,
        table: Table,
        base_df: DataFrame | None,
        writes: list[_Write],
        day_filter: Column | None = None,
    ) -> DataFrame:
        """Merge ``writes`` on top of ``base_df`` and return the resulting rows."""
        if not writes:
            return table.stored.empty(self.spark) if base_df is None else base_df
        df = self._scan(table, writes).where(col(_VACATED).isNull()).drop(_VACATED)
        if day_filter is not None:
            df = df.where(day_filter)
        if base_df is not None:
            df = base_df.withColumn(_NUMBER, lit(0)).unionByName(
                df.select(*base_df.columns, _NUMBER)
            )
        # Without base rows, the first write has nothing to replace.
        upserts = [
            write
            for write in (writes[1:] if base_df is None else writes)
            if write.mode == _REPLACE
        ]
        if upserts:
            latest_df = (
                self._scan(table, upserts)
                .groupBy(*table.key)
                .agg(F.max(_NUMBER).alias(_NUMBER))
            )
            if table.few_keys:
                # Without a hint, Spark shuffles all rows before discovering that it can broadcast the keys,
                # and a single task then reads back the entire shuffle output of each multi-file scan.
                latest_df = latest_df.hint(
                    "broadcast" if latest_df.count() <= _MAX_BROADCAST_KEYS else "merge"
                )
            # Catalyst only propagates a reader's filter to the replaced keys through plain (not null-safe) equality.
            key_conditions = [
                (
                    df[name] == latest_df[name]
                    if name in table.never_null
                    else df[name].eqNullSafe(latest_df[name])
                )
                for name in table.key
            ]
            df = df.join(
                latest_df,
                [*key_conditions, df[_NUMBER] < latest_df[_NUMBER]],
                "left_anti",
            )
        return df.drop(_NUMBER)

    def _scan(self, table: Table, writes: list[_Write]) -> DataFrame:
        paths = [(self.root / table.name / write.folder_name).path for write in writes]
        reader = self.spark.read.schema(
            f"{table.stored.ddl}, {_NUMBER} int, {_VACATED} boolean"
        )
        # Without this option, Spark requires all partitions to share one base path.
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)

    def _write(
        self, table: Table, df: DataFrame, mode: str, label: str = "", tasks: int = 1
    ) -> None:
        folder = self.root / table.name
        number = 1 + max(
            (write.number for write in _list_writes(folder, finished=False)), default=0
        )
        target = folder / _Write(number, mode, label).folder_name
        partition_cols = [table.day] if table.day else []
        if table.order:
            df = df.repartition(*table.key).sortWithinPartitions(
                *table.key, *map(asc_nulls_last, table.order)
            )
        elif partition_cols:
            # Avoid small files: write one file per day (several for large days) instead of one from every task.
            sort_cols = [*partition_cols, next(iter(table.columns))]
            df = (
                df.repartitionByRange(tasks, *sort_cols)
                if tasks > 1
                else df.hint("rebalance", *partition_cols)
            )
            df = df.sortWithinPartitions(*sort_cols)
        if HIDDEN_COLUMN in df.columns:
            df = df.withColumn(
                _VACATED, when(col(HIDDEN_COLUMN) | col(HIDDEN_COLUMN).isNull(), True)
            )
        df.withColumn(_NUMBER, lit(number)).write.options(
            **SUCCESS_MARKER_OPTIONS
        ).partitionBy(partition_cols).parquet(target.path)
        if HIDDEN_COLUMN in df.columns:
            target.write_text(_HIDDEN_MARKER_FILE)


class ManagedTableView:
    """A view of a warehouse's tables that excludes inherited rows. Rewrites leave those rows untouched."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse

    def read(self, table: Table) -> DataFrame:
        return self.read_stored(table).select(*table.columns)

    def read_stored(self, table: Table, day_filter: Column | None = None) -> DataFrame:
        return self._warehouse._apply(
            table,
            None,
            _list_active_writes(self._warehouse.root / table.name),
            day_filter,
        )

    def rewrite(self, table: Table, df: DataFrame) -> None:
        if table.key:
            raise ValueError(
                f"{table.name} must be rewritten whole, or inherited rows that were replaced come back"
            )
        mode = _REWRITE_OWN if self._warehouse.reads_in_place(table) else _REWRITE
        self._warehouse._write(table, _conform_to_storage_schema(table, df), mode)


def _with_hidden_column(table: Table) -> Table:
    return replace(table, annotations={**table.annotations, HIDDEN_COLUMN: "boolean"})


def _conform_to_storage_schema(table: Table, df: DataFrame) -> DataFrame:
    if HIDDEN_COLUMN in df.columns:
        table = _with_hidden_column(table)
    if table.day_from:
        return table.with_day(table.stored.conform(df))
    if table.day and table.day not in (*table.columns, *df.columns):
        raise ValueError(f"rows for {table.name} must come with their {table.day}")
    return table.stored.conform(df)


def open_tables(spark: SparkSession, path: str) -> TableReader:
    """Open ``path`` as a warehouse if it contains one, otherwise as a plain table folder."""
    return (
        Warehouse(spark, path)
        if Folder(spark, path).has(_HISTORY_FILE)
        else TableFolder(spark, str(path))
    )
