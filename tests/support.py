"""Test helpers for building small landed tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.functions.files import XLSX_MIME_TYPE
from tallyhouse.sources.landed import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def append_rows(root, table, rows):
    """Append ``rows`` (dicts) to a table as one Parquet file. Missing columns are null."""
    fields = (field.split() for field in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    table_dir = Path(root) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write, then rename, so that a running streaming query never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_draft")
    (table_dir / "_draft").rename(part_file)


def write_tables(root, **tables):
    """Write all landed tables and return their root directory. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        append_rows(root, table, tables.get(table, []))
    return str(root)


def read_table_rows(root, table):
    """Read a landed table as a list of dicts."""
    return pq.read_table(Path(root) / f"{table}.parquet").to_pylist()


def get_data_file_mtimes(root):
    """Return a (path, modification time) pair for every data file under ``root``."""
    return {(path, path.stat().st_mtime_ns) for path in Path(root).rglob("part-*")}


def make_listing_row(
    file_id,
    name,
    folder="counts",
    mime_type=XLSX_MIME_TYPE,
    uploaded=datetime(2025, 12, 1),
):
    """Build a file listing row for a non-trashed file."""
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": name,
        "mime_type": mime_type,
        "trashed": False,
        "modified_at": uploaded,
    }


def make_grid_rows(file_id, *rows):
    """Build the grid rows for one file from lists of cell values."""
    return [
        {"file_id": file_id, "row_idx": i, "cells": cells}
        for i, cells in enumerate(rows)
    ]


def run_sql(root, query, tables=TABLE_SCHEMAS):
    """Run a DuckDB query on ``tables`` (default: the landed tables) and return rows as dicts."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{root}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_row_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _row_sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        (is_null, type(value).__name__, value) for is_null, value in non_floats
    ], floats


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    sorted_rows = (
        sorted((row.values() for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
