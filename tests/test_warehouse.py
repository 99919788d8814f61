"""Tests for append, replace and rewrite operations on warehouse tables."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support.builders import write_file
from tests.support.results import get_physical_plan, rows
from wattledger.sources.tables import Table, TableFolder
from wattledger.sources.warehouse import Warehouse, open_tables

NOTES = Table("notes", {"topic": "string", "number": "int"}, key=("topic",))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    write_file(
        tmp_path / "history" / "notes.parquet",
        NOTES,
        [("a", 1), ("a", 2), ("b", 3), (None, 4)],
    )
    return Warehouse.create(
        spark, str(tmp_path / "live"), str(tmp_path / "history"), [NOTES]
    )


@pytest.fixture
def notes(spark):
    return lambda *records: spark.createDataFrame(list(records), NOTES.ddl)


def test_replace_overwrites_all_rows_per_key_including_null_key(warehouse, notes):
    warehouse.replace(NOTES, notes(("a", 5), (None, 6), ("c", 7)))
    assert rows(warehouse.read(NOTES)) == [("a", 5), ("b", 3), ("c", 7), (None, 6)]


def test_writes_apply_in_order(warehouse, notes):
    warehouse.append(NOTES, notes(("b", 5)))
    warehouse.replace(NOTES, notes(("a", 6)), vacate=notes(("a", 0), ("b", 0)))
    assert rows(warehouse.read(NOTES)) == [("a", 6), (None, 4)]
    warehouse.append(NOTES, notes(("a", 7), ("b", 8)))
    assert rows(warehouse.read(NOTES)) == [("a", 6), ("a", 7), ("b", 8), (None, 4)]


def test_filter_on_non_nullable_key_is_pushed_down_to_every_scan(warehouse, notes):
    table = replace(NOTES, never_null=NOTES.key)
    warehouse.replace(table, notes(("a", 5), ("b", 6)))
    filtered_df = warehouse.read(table).where("topic = 'a'")
    pushed_filters = re.findall("PushedFilters: .*", get_physical_plan(filtered_df))
    assert len(pushed_filters) > 2 and all(
        "EqualTo(topic,a)" in filters for filters in pushed_filters
    )
    assert rows(filtered_df) == [("a", 5)]


def test_labelled_append_is_idempotent(warehouse, notes):
    for _ in range(2):
        warehouse.append(NOTES, notes(("c", 5)), label="run-1")
    assert warehouse.read(NOTES).count() == 5


def test_rewrite_supersedes_earlier_writes_and_preserves_reader_snapshots(
    warehouse, notes
):
    warehouse.append(NOTES, notes(("c", 5)))
    snapshot_df = warehouse.read(NOTES)
    warehouse.rewrite(NOTES, snapshot_df.where("number > 3"))
    assert rows(warehouse.read(NOTES)) == [("c", 5), (None, 4)]
    assert snapshot_df.count() == 5
    assert [Path(folder).name for folder in warehouse.retired_folders()] == [
        "000001-append"
    ]


def test_failed_write_raises_and_leaves_table_unchanged(warehouse, notes):
    original_rows = rows(warehouse.read(NOTES))
    failing_df = notes(("a", 1), ("b", 2)).withColumn(
        "number", when(col("number") == 2, raise_error("no"))
    )
    with pytest.raises(PySparkException):
        warehouse.rewrite(NOTES, failing_df)
    assert rows(warehouse.read(NOTES)) == original_rows
    warehouse.replace(NOTES, notes(("a", 9)))
    assert warehouse.read(NOTES).count() == 3


def test_read_ignores_uncommitted_files(warehouse):
    write_file(
        Path(warehouse.root.path) / "notes" / "000001-append" / "part-0.parquet",
        NOTES,
        [("half", 0)],
    )
    assert warehouse.read(NOTES).count() == 4


def test_schema_evolution_adds_column_without_rewriting_existing_files(
    spark, warehouse, notes
):
    warehouse.append(NOTES, notes(("c", 5)))
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root.path).rglob("*.parquet")
    }
    evolved_table = Table(NOTES.name, {**NOTES.columns, "author": "string"})
    assert warehouse.read(evolved_table).columns == ["topic", "number", "author"]
    warehouse.append(
        evolved_table, spark.createDataFrame([("d", 6, "x")], evolved_table.ddl)
    )
    assert rows(warehouse.read(evolved_table).where("number > 4")) == [
        ("c", 5, None),
        ("d", 6, "x"),
    ]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_child_warehouse_inherits_data_without_modifying_parent(
    spark, tmp_path, warehouse, notes
):
    warehouse.replace(NOTES, notes(("a", 5)))
    child_warehouse = Warehouse.create(
        spark, str(tmp_path / "trial"), warehouse.root.path, [NOTES]
    )
    child_warehouse.replace(NOTES, notes(("b", 6)))
    assert rows(child_warehouse.read(NOTES)) == [("a", 5), ("b", 6), (None, 4)]
    assert rows(warehouse.read(NOTES)) == [("a", 5), ("b", 3), (None, 4)]


def test_open_tables_detects_source_type_and_invalid_operations_raise(
    spark, tmp_path, warehouse
):
    assert open_tables(spark, warehouse.root.path).read(NOTES).count() == 4
    assert isinstance(open_tables(spark, str(tmp_path / "history")), TableFolder)
    for existing_path in (warehouse.root.path, str(tmp_path / "history")):
        with pytest.raises(FileExistsError):
            Warehouse.create(spark, existing_path)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError, match="no key"):
        warehouse.replace(Table("keyless", NOTES.columns), warehouse.read(NOTES))
