"""Queries that save, publish, import and maintain the history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.measures import accuracy_columns
from tallyhouse.operators.history import is_retained
from tallyhouse.plans import history
from tallyhouse.queries import RUN_TIME, resolve_output_folder
from tallyhouse.schemas import RECON_QUANTITIES, RETENTION_MONTHS, ROW_ID
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.sources.landed import LandedTables


def _open_or_seed_history(tables: LandedTables, output: str | None) -> StoredTable:
    """Open the history at ``output``, seeding it with a copy of the landed history if missing."""
    path = resolve_output_folder(tables.spark, output)
    return history.history_table(
        tables.spark, path, if_missing=tables.read("base_history")
    )


def import_history_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import typed rows from CSV exports of other bases, rejecting malformed files entirely."""
    exports = LandedTables(spark, data_dir).history_exports()
    imported_df, _ = history.import_exports(
        exports, f"{resolve_output_folder(spark, output)}/history"
    )
    return imported_df.withColumnRenamed("line_no", "record_no")


def save_history_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the history as CSV, and return what the next run would read back."""
    saved_history = history.save_history(
        LandedTables(spark, data_dir).read("base_history"),
        resolve_output_folder(spark, output),
    )
    return history.read_history(saved_history)


def publish_history_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Save the last twelve months as CSV, publish them, and read the published table back."""
    base = LandedTables(spark, data_dir).history().filter(is_retained(run_time.date()))
    destination = history.Destination.within(resolve_output_folder(spark, output))
    history.save_and_publish(base.withColumns(accuracy_columns()), destination)
    return StoredTable(spark, destination.published_path).read()


def replace_history_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each redelivered day in the stored history and return the updated history."""
    tables = LandedTables(spark, data_dir)
    history_df = history.replace_days(
        _open_or_seed_history(tables, output), tables.dated_recon_rows()
    )
    return history_df.selectExpr(
        "if(line_no IS NULL, 'new', 'saved') AS origin",
        "line_no",
        *ROW_ID,
        "dt_inventario",
        "loja",
        "id",
        "item_id",
        *RECON_QUANTITIES,
    )


def compact_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stored history to the latest row per key and report conflicting versions."""
    deduplicated_df, _ = history.compact(
        _open_or_seed_history(LandedTables(spark, data_dir), output)
    )
    return deduplicated_df


def expire_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Apply the retention policy to the history and report retained and expired rows per store."""
    table = _open_or_seed_history(LandedTables(spark, data_dir), output)
    return history.expire(table, run_time.date(), months)
