"""Check queries that have an equivalent SQL statement against DuckDB."""

import duckdb
import pytest

from tests.support.results import assert_results_equal
from wattledger.llm import queries


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.near_dedup, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact_dedup", "near_dedup"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert_results_equal(query(spark, sample_dir), connection.sql(sql).to_arrow_table())
