"""Ingest all usable sheets in a count folder into one raw table and log each file's status."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.functions.text import as_text
from tallyhouse.operators.headers import (
    HEADER_SEARCH_ROWS,
    column_names,
    detect_headers,
    has_values,
    is_header_row,
    promote_headers,
)
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.listing import filter_by_files
from tallyhouse.schemas import COUNT_COLUMNS, ROW_ID
from tallyhouse.sinks.tables import save
from tallyhouse.sources.delivery import Delivery


@dataclass(frozen=True)
class IngestionResult:
    """The saved raw ``rows``, per-file statuses (``files``) and column fill stats (``shape``)."""

    rows: DataFrame
    files: DataFrame
    shape: DataFrame


def ingest(delivery: Delivery, output_path: str) -> IngestionResult:
    """Ingest a delivery, overwriting ``raw_rows`` and the ``files`` log under ``output_path``."""
    headers_df = checkpoint(workbook_headers(delivery))
    unioned_df = union_sheets(
        delivery, headers_df, column_names(headers_df, COUNT_COLUMNS)
    )
    raw_df = save(unioned_df, f"{output_path}/raw_rows")
    non_blank_counts = (
        F.count(as_text(name)).alias(name)
        for name in raw_df.columns
        if name not in ROW_ID
    )
    file_stats_df = checkpoint(
        raw_df.groupBy("file_id").agg(F.count("*").alias("row_idx"), *non_blank_counts)
    )
    row_counts_df = file_stats_df.selectExpr("file_id", "row_idx AS row_count")
    outcomes_df = file_outcomes(delivery, headers_df, row_counts_df)
    files_df, column_stats_df = run_concurrently(
        raw_df.sparkSession,
        lambda: save(outcomes_df, f"{output_path}/files"),
        lambda: _column_fill_stats(file_stats_df),
    )
    return IngestionResult(raw_df, files_df, column_stats_df)


def workbook_headers(delivery: Delivery) -> DataFrame:
    """Detect the headers of the delivery's workbooks."""
    return detect_headers(
        delivery.grids, delivery.files.filter("kind IN ('xlsx', 'xls')")
    )


def union_sheets(
    delivery: Delivery, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union workbook data rows and online sheet records by column name.

    Headers are normalised per file before the union, so spelling variants cause no data loss.
    """
    workbook_rows_df = promote_headers(delivery.grids, headers_df, columns)
    if delivery.lines is None:
        return workbook_rows_df
    return union_by_name(
        workbook_rows_df,
        filter_by_files(delivery.lines, delivery.files.filter("kind = 'gsheet'")),
    )


def file_outcomes(
    delivery: Delivery, headers_df: DataFrame, row_counts_df: DataFrame
) -> DataFrame:
    """Return the ``status`` and ``data_rows`` count of every listed file.

    ``row_counts_df`` holds one or more ``row_count`` values per ``file_id``, which are summed.
    """
    indicators_df = union_by_name(
        delivery.grids.selectExpr("file_id", "true AS has_grid"),
        headers_df.selectExpr("file_id", "true AS has_header"),
        row_counts_df.select("file_id", "row_count"),
    )
    file_stats_df = indicators_df.groupBy("file_id").agg(
        F.max("has_grid").alias("has_grid"),
        F.max("has_header").alias("has_header"),
        F.sum("row_count").alias("data_rows"),
    )
    return _with_status(
        join_lookup(delivery.files_with_errors(), file_stats_df, ["file_id"], "left")
    )


def expected_outcomes(delivery: Delivery) -> DataFrame:
    """Compute file outcomes as a dry run, in a single pass over the sheets."""
    # Headers only occur in a grid's top rows, so all later rows share one bucket.
    row_flags_df = union_by_name(
        delivery.grids.select(
            "file_id",
            F.least("row_idx", F.lit(HEADER_SEARCH_ROWS)).alias("place"),
            is_header_row().alias("is_header"),
            has_values().alias("is_filled"),
        ),
        delivery.lines.selectExpr("file_id", "true AS is_filled"),
    )
    rows_below_header_sql = (
        "aggregate(places, 0L, (n, p) -> n + if(p.place > header_row, p.filled, 0))"
    )
    file_stats_df = (
        row_flags_df.groupBy("file_id", "place")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.count_if("is_filled").alias("filled"),
        )
        .groupBy("file_id")
        .agg(
            F.expr("count(place) > 0 AS has_grid"),
            F.expr("bool_or(is_header) AS has_header"),
            F.expr("min(place) FILTER (WHERE is_header) AS header_row"),
            F.expr("collect_list(struct(place, filled)) AS places"),
            F.expr("sum(filled) FILTER (WHERE place IS NULL) AS records"),
        )
    )
    files_df = join_lookup(
        delivery.files_with_errors(), file_stats_df, ["file_id"], "left"
    )
    data_rows = F.expr(
        f"CASE kind WHEN 'gsheet' THEN records WHEN 'xlsx' THEN {rows_below_header_sql} END"
    )
    return _with_status(files_df.withColumn("data_rows", data_rows))


def _with_status(files_df: DataFrame) -> DataFrame:
    status_sql = """
        CASE
            WHEN kind = 'unknown' THEN 'unknown_kind'
            WHEN error IS NOT NULL THEN 'unreadable'
            WHEN data_rows > 0 THEN 'loaded'
            WHEN kind = 'gsheet' OR has_grid IS NOT TRUE THEN 'no_content'
            WHEN has_header IS NOT TRUE THEN 'no_header'
            ELSE 'empty'
        END AS status"""
    return files_df.selectExpr(
        "file_id",
        "file_name",
        "kind",
        status_sql,
        "coalesce(data_rows, 0) AS data_rows",
        "error",
    )


def _column_fill_stats(file_stats_df: DataFrame) -> DataFrame:
    """Return file and non-blank cell counts per populated column, along with table totals."""
    column_stats_df = checkpoint(
        file_stats_df.unpivot(["file_id"], None, "column_name", "filled_cells")
        .filter("filled_cells > 0")
        .groupBy("column_name")
        .agg(F.count("*").alias("files"), F.sum("filled_cells").alias("filled_cells"))
    )
    # Every row has a row_idx, so that column's counts are the table totals.
    totals_df = column_stats_df.filter("column_name = 'row_idx'")
    return column_stats_df.filter("column_name != 'row_idx'").withColumns(
        {
            "total_files": totals_df.select("files").scalar(),
            "total_rows": totals_df.select("filled_cells").scalar(),
        }
    )
