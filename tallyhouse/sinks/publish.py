"""CSV exports and published tables for end users and dashboards."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import UnreadableTableError
from tallyhouse.functions.dates import format_timestamp
from tallyhouse.functions.numbers import format_decimal, finite_or_null
from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.schemas import ONLINE_SHEET_MAX_CELLS, SHEET_MAX_ROWS
from tallyhouse.sinks.tables import StoredTable


def export_csv(rows: DataFrame, path: str) -> StoredTable:
    """Overwrite the CSV export in ``<path>/current``; empty input raises and leaves it intact."""
    export = StoredTable(rows.sparkSession, path).replace(
        rows, encoding="csv", allow_empty=False
    )
    if export.read().isEmpty():
        raise UnreadableTableError(f"the export at {export.location} did not arrive")
    return export


def sanitize_cells(rows: DataFrame, *, missing_text: str | None = None) -> DataFrame:
    """Make values spreadsheet-safe: format dates and timestamps, and null out NaN and infinity.

    Null strings, dates and timestamps are replaced with ``missing_text``.
    """

    def sanitize_column(name: str, dtype: str) -> Column:
        if dtype in ("float", "double"):
            return finite_or_null(rows[name])
        if dtype in ("boolean", "tinyint", "smallint", "int", "bigint"):
            return rows[name]
        is_temporal = dtype in ("date", "timestamp", "timestamp_ntz")
        string_col = (
            format_timestamp(rows[name]) if is_temporal else rows[name].cast("string")
        )
        return (
            string_col
            if missing_text is None
            else F.coalesce(string_col, F.lit(missing_text))
        )

    return rows.withColumns(
        {name: sanitize_column(name, dtype) for name, dtype in rows.dtypes}
    )


def to_cell_matrix(
    rows: DataFrame, order: Sequence[str], sheet_rows: int | None = None
) -> DataFrame:
    """Paginate rows into sheets by ``order``, returning ``sheet_no, row_no, cells``.

    Sheets are numbered from 1, and each has the header as row 0. By default, a sheet holds as many
    rows as the limits of both desktop and online spreadsheets allow.
    """
    rows_per_sheet = (
        sheet_rows
        or min(SHEET_MAX_ROWS, ONLINE_SHEET_MAX_CELLS // len(rows.columns)) - 1
    )
    numbered_df = sanitize_cells(with_row_numbers(rows, [], order, "row_no"))
    string_cols = (
        format_decimal(name) if dtype == "double" else F.col(name).cast("string")
        for name, dtype in rows.dtypes
    )
    body_df = numbered_df.select(
        F.expr(f"(row_no - 1) div {rows_per_sheet} + 1 AS sheet_no"),
        F.expr(f"(row_no - 1) % {rows_per_sheet} + 1 AS row_no"),
        F.array(*string_cols).alias("cells"),
    )
    num_sheets = max(1, -(-numbered_df.count() // rows_per_sheet))
    headers_df = rows.sparkSession.range(1, num_sheets + 1).select(
        "id", F.lit(0), F.lit(rows.columns)
    )
    return body_df.union(headers_df)


def publish_counts(counts_df: DataFrame, path: str, run_time: datetime) -> StoredTable:
    """Overwrite the dashboard's count table, adding the run time to each row; raise if empty."""
    output_df = sanitize_cells(counts_df).withColumn(
        "last_update", F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}")
    )
    return StoredTable(counts_df.sparkSession, path).replace(
        output_df, allow_empty=False
    )


def export_and_publish(
    counts_df: DataFrame, export_path: str, published_path: str, run_time: datetime
) -> tuple[StoredTable, StoredTable]:
    """Export the counts, and publish them only after the export succeeds."""
    return export_csv(counts_df, export_path), publish_counts(
        counts_df, published_path, run_time
    )


def publish_base(base_df: DataFrame, path: str) -> StoredTable:
    """Overwrite the dashboard's rolling base from the saved table; null strings become empty."""
    return StoredTable(base_df.sparkSession, path).rebuild(
        sanitize_cells(base_df, missing_text="")
    )


def create_table_view(table: StoredTable, view_name: str) -> None:
    """Create a view over a Parquet table for SQL clients; the view reflects later writes."""
    if not table.exists() or table.encoding != "parquet":
        raise UnreadableTableError(f"{table.path} is not a Parquet table")
    quoted_name = ".".join(map(_quote_identifier, view_name.split(".")))
    source = f"parquet.{_quote_identifier(table.location)}"
    table.spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS SELECT * FROM {source}")


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
