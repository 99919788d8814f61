"""Helpers for collecting and comparing Spark and DuckDB results."""

import math
from contextlib import redirect_stdout
from functools import cache
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.builders import INPUT_TABLES
from wattledger.queries.statements import load_partial_statement


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
            for f in table.schema
        )
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows, nulls last. Sort keys exclude floating-point columns so rounding errors cannot affect the order."""
    sort_keys = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    return (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples. Timestamps are in UTC, unlike those returned by ``collect``."""
    table = _sort_rows(_to_arrow(result.select(list(columns)) if columns else result))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in rows(result, column)]


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's partial SQL statements in DuckDB."""
    return run_sql(data_dir, load_partial_statement(name))


def _find_mismatched_rows(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> list[int]:
    if actual.equals(expected):
        return []
    is_float = pa.types.is_floating(actual.type)
    return [
        index
        for index, pair in enumerate(
            zip(actual.to_pylist(), expected.to_pylist(), strict=True)
        )
        if pair[0] != pair[1]
        and not (is_float and None not in pair and math.isclose(*pair, abs_tol=1e-9))
    ]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = _sort_rows(_to_arrow(actual)), _sort_rows(_to_arrow(expected))
    schemas = [[(f.name, f.type) for f in table.schema] for table in (actual, expected)]
    assert schemas[0] == schemas[1], f"got {schemas[0]}\nwanted {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, wanted {expected.num_rows}"
    for name in actual.column_names:
        mismatches = _find_mismatched_rows(actual[name], expected[name])[:3]
        assert (
            not mismatches
        ), f"{name}: got {collect_records(actual.take(mismatches))}\nwanted {collect_records(expected.take(mismatches))}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
