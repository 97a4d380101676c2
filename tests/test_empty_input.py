"""Tests that run every query against empty input tables."""

import pytest

from tallyhouse.errors import EmptyOutputError
from tallyhouse.queries.catalog import get_queries
from tests.support import write_tables

JOBS_REJECTING_EMPTY_INPUT = {
    "consolidate_count_folder",
    "consolidate_xlsx_folder",
    "export_counts_csv",
    "publish_counts_table",
}
SINGLE_ROW_QUERIES = {
    "consolidation_audit",
    "refresh_run_summary",
    "count_sheet_matrix",
}


@pytest.fixture(scope="module")
def results(start_queries, tmp_path_factory):
    return start_queries(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", sorted(JOBS_REJECTING_EMPTY_INPUT))
def test_export_jobs_raise_on_empty_input(results, name):
    with pytest.raises(EmptyOutputError):
        results[name].result()


@pytest.mark.parametrize(
    "name", sorted(set(get_queries()) - JOBS_REJECTING_EMPTY_INPUT)
)
def test_empty_input_returns_no_rows_except_for_single_row_queries(results, name):
    assert len(results[name].result()) == (name in SINGLE_ROW_QUERIES)
