"""Tests that every query with an exact, deterministic result matches its reference SQL."""

import pytest

from tallyhouse.queries.catalog import load_reference_sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = load_reference_sql()


@pytest.fixture(scope="module")
def results(start_queries, data_dir):
    return start_queries(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(results, data_dir, name):
    expected = run_sql(data_dir, STATEMENTS[name])
    assert expected, "the data must give the query something to find"
    assert_same_rows(results[name].result(), expected)
