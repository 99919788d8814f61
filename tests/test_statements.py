"""Tests that each query matches its reference SQL, where available, and handles empty tables."""

import pytest

from tests.support.results import assert_results_equal, run_sql
from wattledger.queries.catalog import all_queries
from wattledger.queries.statements import load_all_statements

QUERIES = all_queries()
STATEMENTS = load_all_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
