"""Queries that load reconciliation sheets into the rolling base, or preview a load as a dry run.

Each run resumes from the history that a previous run wrote to ``output``; the first run starts from
the landed history.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import checkpoint, stage
from tallyhouse.plans import recon_sheets, refresh, replay, versions
from tallyhouse.plans.history import (
    Destination,
    history_table,
    load_history,
    accept_decoded_rows,
)
from tallyhouse.queries import RUN_TIME, resolve_output_folder
from tallyhouse.reports import changes
from tallyhouse.schemas import BASE_COLUMNS, BASE_KEY, ROW_ID
from tallyhouse.sources.history_csv import decode_exports
from tallyhouse.sources.landed import LandedTables


def recon_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each daily reconciliation workbook has the columns required for a refresh."""
    delivery = LandedTables(spark, data_dir).recon_sheets()
    files = recon_sheets.with_row_counts(
        recon_sheets.check_files(delivery), delivery.grids
    )
    return files.select(
        "file_id", "status", "missing_required", "absent_optional", "data_rows"
    )


def load_recon_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load typed, imputed rows from the daily workbooks, quarantining invalid files."""
    delivery = LandedTables(spark, data_dir).recon_sheets()
    result = recon_sheets.load_sheets(
        delivery, resolve_output_folder(spark, output), run_time=run_time
    )
    return result.rows.select(*ROW_ID, *BASE_COLUMNS)


def refresh_rolling_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the twelve-month base, overwriting the days covered by the daily workbooks."""
    tables = LandedTables(spark, data_dir)
    destination = Destination.within(resolve_output_folder(spark, output))
    history_df = load_history(
        spark, destination.history_path, if_missing=tables.history()
    )
    return refresh.refresh(
        tables.recon_sheets(), history_df, destination, run_time=run_time
    ).base


def refresh_from_csv_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the twelve-month base, starting from plain CSV exports if no history table exists."""
    tables = LandedTables(spark, data_dir)
    destination = Destination.within(resolve_output_folder(spark, output))
    path = destination.history_path
    if history_table(spark, path).exists():
        history_df = load_history(spark, path)
    else:
        history_df = accept_decoded_rows(
            checkpoint(decode_exports(tables.history_exports())), path
        )
    result = refresh.refresh(
        tables.recon_sheets(), history_df, destination, run_time=run_time
    )
    return result.base.select(*BASE_COLUMNS)


def refresh_run_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarize a refresh without running it: file counts, rows per stage and date range."""
    tables = LandedTables(spark, data_dir)
    delivery = tables.recon_sheets()
    files = stage(recon_sheets.check_files(delivery))
    new_keys = stage(
        recon_sheets.load_daily_rows(delivery.grids, files, run_time).select(*BASE_KEY)
    )
    return refresh.refresh_summary(files, tables.history(), new_keys, run_time.date())


def upsert_rolling_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the ISO-dated sheets by key and return the updated twelve-month base."""
    tables = LandedTables(spark, data_dir)
    destination = Destination.within(resolve_output_folder(spark, output))
    history_df = load_history(
        spark, destination.history_path, if_missing=tables.history()
    )
    return refresh.upsert(
        tables.iso_sheets(), history_df, destination, run_time=run_time
    ).base


def day_replacement_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores that would lose a day of history because only other stores redelivered it."""
    tables = LandedTables(spark, data_dir)
    return changes.replacement_losses(tables.history(), tables.dated_recon_rows())


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what overwriting the delivered days would add, remove, change or leave unchanged."""
    tables = LandedTables(spark, data_dir)
    return changes.change_log(tables.history(), tables.dated_recon_rows())


def replay_refresh_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the base as one refresh per upload day would, and report every run's changes."""
    delivered_df = LandedTables(spark, data_dir).dated_recon_rows()
    return replay.replay(delivered_df, resolve_output_folder(spark, output))


def version_rolling_base(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the row versions and validity periods that one refresh per upload day would produce."""
    delivered_df = LandedTables(spark, data_dir).dated_recon_rows()
    return versions.merge_runs(delivered_df, resolve_output_folder(spark, output))
