"""Queries that build, export and publish the count base."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.history import filter_recent_months
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.records import parse_count_lines
from tallyhouse.plans import consolidation, ingestion, migration
from tallyhouse.plans.release import release
from tallyhouse.queries import RUN_TIME, resolve_output_folder
from tallyhouse.schemas import COUNT_COLUMNS, ROW_ID
from tallyhouse.sinks.publish import to_cell_matrix, export_csv, publish_counts
from tallyhouse.sources.landed import LandedTables

_COUNT_ROW_COLUMNS = (*ROW_ID, *COUNT_COLUMNS)


def consolidate_count_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build, export and publish the typed twelve-month base from the count folder's sheets."""
    result = consolidation.consolidate(
        LandedTables(spark, data_dir).count_sheets(),
        resolve_output_folder(spark, output),
        run_time=run_time,
    )
    return result.base.select(*consolidation.COUNT_BASE_COLUMNS)


def consolidate_xlsx_folder(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build, export and publish the count base directly from binary XLSX content."""
    result = consolidation.consolidate(
        LandedTables(spark, data_dir).converted_sheets(),
        resolve_output_folder(spark, output),
        run_time=run_time,
    )
    return result.base.select(*_COUNT_ROW_COLUMNS, "data_contagem_raw")


def backfill_legacy_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the typed twelve-month base from legacy ``.xls`` exports and save it as a table."""
    delivery = LandedTables(spark, data_dir).legacy_sheets()
    result = consolidation.backfill(delivery, resolve_output_folder(spark, output))
    return result.base.select(*_COUNT_ROW_COLUMNS, "data_contagem_raw")


def ingest_count_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the count folder's sheets into one raw table and report column completeness."""
    delivery = LandedTables(spark, data_dir).count_sheets()
    return ingestion.ingest(delivery, resolve_output_folder(spark, output)).shape


def count_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether consolidation loads each file in the count folder, or why it is skipped."""
    file_statuses = ingestion.expected_outcomes(
        LandedTables(spark, data_dir).count_sheets()
    )
    return file_statuses.select("file_id", "kind", "status", "data_rows")


def _load_typed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery = LandedTables(spark, data_dir).count_sheets()
    headers = ingestion.workbook_headers(delivery)
    return parse_count_lines(
        ingestion.union_sheets(delivery, headers, consolidation.SHEET_COLUMNS)
    )


def consolidation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows consolidation keeps, drops for invalid dates or drops as too old."""
    daily_stats = consolidation.day_statistics(_load_typed_counts(spark, data_dir))
    return consolidation.build_row_audit(daily_stats)


def reproduce_old_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy single-machine job's count base, including its data loss."""
    tables = LandedTables(spark, data_dir)
    return migration.build_old_count_base(
        tables.count_sheets(), tables.online_headings()
    )


def compare_old_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the rows and values that the legacy job lost or changed."""
    return migration.compare_bases(
        old=reproduce_old_consolidation(spark, data_dir),
        new=filter_recent_months(_load_typed_counts(spark, data_dir)),
    )


def export_counts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all typed counts as CSV for spreadsheet programs, and read the export back."""
    counts = LandedTables(spark, data_dir).counts().select(*_COUNT_ROW_COLUMNS)
    return export_csv(counts, resolve_output_folder(spark, output)).read()


def publish_counts_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the last twelve months of counts for the dashboard, and read the table back."""
    counts = filter_recent_months(LandedTables(spark, data_dir).counts()).select(
        *_COUNT_ROW_COLUMNS
    )
    return publish_counts(counts, resolve_output_folder(spark, output), run_time).read()


def release_count_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = (datetime(2025, 12, 1, 6), RUN_TIME),
) -> DataFrame:
    """Release the online sheets' counts once per run time and log each published state."""
    delivery = LandedTables(spark, data_dir).count_sheets()
    folder = resolve_output_folder(spark, output)
    output_paths = f"{folder}/counts_csv", f"{folder}/published"
    return union_by_name(
        *(release(delivery, *output_paths, run_time=run_time) for run_time in run_times)
    )


def count_sheet_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the last twelve months of counts as numbered text rows, with a header per sheet."""
    counts = filter_recent_months(LandedTables(spark, data_dir).counts()).select(
        *_COUNT_ROW_COLUMNS
    )
    return to_cell_matrix(counts, order=ROW_ID)
