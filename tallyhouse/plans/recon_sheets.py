"""Parse reconciliation sheets into typed rows for the rolling base.

Sheets do not contain the inventory date or store; both are extracted from the file name.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.files import extract_iso_date, short_day, store
from tallyhouse.functions.numbers import comma_number, plain_number
from tallyhouse.operators.headers import (
    FIXED_HEADER_ROW,
    extract_fixed_headers,
    has_values,
    missing_columns,
    promote_headers,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.records import (
    NumberParser,
    impute_quantities,
    drop_blank_recon_lines,
    recompute_difference,
    parse_recon_lines,
)
from tallyhouse.schemas import (
    BASE_COLUMNS,
    DELIVERY_ORDER,
    RECON_COLUMNS,
    RECON_QUANTITIES,
)
from tallyhouse.sinks.tables import save
from tallyhouse.sources.delivery import Delivery

REQUIRED_COLUMNS = ("item_id", *RECON_QUANTITIES)
OPTIONAL_COLUMNS = tuple(name for name in RECON_COLUMNS if name not in REQUIRED_COLUMNS)


@dataclass(frozen=True)
class ReconLoadResult:
    """Typed ``rows`` from the accepted workbooks and the validation status of all ``files``."""

    rows: DataFrame
    files: DataFrame


def load_sheets(
    delivery: Delivery,
    output_path: str,
    *,
    run_time: datetime,
    number_rule: NumberParser = comma_number,
) -> ReconLoadResult:
    """Overwrite ``rows`` and ``files`` under ``output_path``; rejected files don't fail the load."""
    files_df = save(check_files(delivery), f"{output_path}/files")
    rows_df = save(
        load_daily_rows(delivery.grids, files_df, run_time, number_rule),
        f"{output_path}/rows",
    )
    return ReconLoadResult(rows_df, files_df)


def check_files(delivery: Delivery) -> DataFrame:
    """Validate each daily workbook, returning its ``status`` and its found and missing columns."""
    status_sql = """
        CASE
            WHEN error IS NOT NULL THEN 'unreadable'
            WHEN header_row IS NULL THEN 'no_header'
            WHEN size(missing_required) > 0 THEN 'missing_columns'
            ELSE 'accepted'
        END AS status"""
    return (
        join_lookup(
            delivery.files_with_errors(),
            extract_fixed_headers(delivery.grids),
            ["file_id"],
            "left",
        )
        .withColumns(
            {
                "missing_required": missing_columns("names", REQUIRED_COLUMNS),
                "absent_optional": missing_columns("names", OPTIONAL_COLUMNS),
            }
        )
        .selectExpr(
            "file_id",
            "file_name",
            "modified_at",
            status_sql,
            "missing_required",
            "absent_optional",
            "names AS found_columns",
            "error",
        )
    )


def with_row_counts(files_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Add ``data_rows``, each file's count of non-blank rows below the fixed header."""
    row_counts_df = (
        grids_df.filter((F.col("row_idx") > FIXED_HEADER_ROW) & has_values())
        .groupBy("file_id")
        .agg(F.count("*").alias("data_rows"))
    )
    return join_lookup(files_df, row_counts_df, ["file_id"], "left").fillna(
        {"data_rows": 0}
    )


def _file_metadata_columns(
    inventory_date: Column, store_col: Column, run_time: datetime
) -> list[Column]:
    """Return the file-level metadata columns added to each row."""
    return [
        F.col("modified_at"),
        inventory_date.alias("dt_inventario"),
        store_col.alias("loja"),
        timestamp_literal(run_time).alias("ingestion_ts"),
    ]


def load_daily_rows(
    grids_df: DataFrame,
    checked_files_df: DataFrame,
    run_time: datetime,
    number_rule: NumberParser = comma_number,
) -> DataFrame:
    """Load rows from the workbooks accepted by ``check_files`` and impute missing quantities.

    Falls back to the run date if the file name has no valid date.
    """
    inventory_date = F.coalesce(short_day(), F.to_date(timestamp_literal(run_time)))
    headers_df = checked_files_df.filter("status = 'accepted'").select(
        "file_id",
        F.lit(FIXED_HEADER_ROW).alias("header_row"),
        F.col("found_columns").alias("names"),
        *_file_metadata_columns(inventory_date, store(), run_time),
    )
    lines_df = promote_headers(grids_df, headers_df, RECON_COLUMNS)
    return impute_quantities(parse_recon_lines(lines_df, number_rule)).select(
        *DELIVERY_ORDER, *BASE_COLUMNS
    )


def _iso_day_or_run_day(run_time: datetime) -> Column:
    return extract_iso_date(if_absent=F.to_date(timestamp_literal(run_time)))


def check_iso_files(delivery: Delivery, run_time: datetime) -> DataFrame:
    """Classify each ISO-dated sheet as accepted, unreadable or named with an invalid date."""
    status = (
        F.when(F.isnotnull("error"), "unreadable")
        .when(F.isnull(_iso_day_or_run_day(run_time)), "impossible_day")
        .otherwise("accepted")
    )
    return delivery.files_with_errors().select(
        "file_id", "file_name", status.alias("status"), "error"
    )


def load_iso_rows(delivery: Delivery, run_time: datetime) -> DataFrame:
    """Load rows from ISO-dated sheets, recomputing the difference since theirs is unreliable."""
    metadata_columns = _file_metadata_columns(
        _iso_day_or_run_day(run_time), store(any_case=False), run_time
    )
    files_df = delivery.files.select("file_id", *metadata_columns).filter(
        "dt_inventario IS NOT NULL"
    )
    lines_df = join_lookup(
        drop_blank_recon_lines(delivery.lines), files_df, ["file_id"]
    )
    return recompute_difference(parse_recon_lines(lines_df, plain_number)).select(
        *DELIVERY_ORDER, *BASE_COLUMNS
    )
