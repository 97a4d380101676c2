"""Load, save, publish, import and maintain the history table."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import (
    checkpoint,
    folder_name,
    run_concurrently,
    temporary_stages,
)
from tallyhouse.errors import UnreadableTableError
from tallyhouse.functions.dates import subtract_months
from tallyhouse.functions.measures import accuracy_columns
from tallyhouse.functions.text import as_text
from tallyhouse.operators.history import deduplicate_history, is_retained
from tallyhouse.operators.records import nullify_non_finite
from tallyhouse.schemas import BASE_COLUMNS, HISTORY_SCHEMA, RETENTION_MONTHS, ROW_ID
from tallyhouse.sinks.publish import publish_base
from tallyhouse.sinks.storage import Storage
from tallyhouse.sinks.tables import StoredTable, save
from tallyhouse.sources.folders import FolderSource
from tallyhouse.sources.history_csv import decode_exports, parse_history_rows
from tallyhouse.sources.workbooks import get_decode_errors, get_file_outcomes

logger = logging.getLogger(__name__)

# Subfolders managed by StoredTable.
_TABLE_PARTS = ("current", "_commits", "_drafts")


@dataclass(frozen=True)
class Destination:
    """Output paths for a rolling base: the CSV history and, by default, the dashboard table."""

    history_path: str
    published_path: str | None = None
    publish: bool = True

    @classmethod
    def within(cls, folder: str) -> Self:
        """Create a destination that uses ``<folder>/history`` and ``<folder>/published``."""
        return cls(f"{folder}/history", f"{folder}/published")

    @property
    def file_log_path(self) -> str:
        """Path of the table, next to the history, that logs each file's status in the last run."""
        return f"{self.history_path.rstrip('/')}_files"


def history_table(
    spark: SparkSession, path: str, if_missing: DataFrame | None = None
) -> StoredTable:
    """Return the history table at ``path``, or at ``<path>_table`` if ``path`` is a file."""
    folder = (
        f"{folder_name(path)}_table"
        if Storage(spark, folder_name(path)).is_file()
        else path
    )
    return StoredTable(spark, folder, "dt_inventario", if_missing)


def save_history(base_df: DataFrame, path: str) -> StoredTable:
    """Overwrite the history with ``base_df`` as CSV; it may be derived from that same history."""
    return history_table(base_df.sparkSession, path).replace(
        nullify_non_finite(base_df), encoding="csv"
    )


def read_history(table: StoredTable) -> DataFrame:
    """Read the history with its declared schema, converting blank strings to null."""
    df = table.read()
    return df.withColumns(
        {name: as_text(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def load_history(
    spark: SparkSession,
    path: str,
    *,
    if_missing: DataFrame | None = None,
    ignore_unreadable: bool = False,
) -> DataFrame:
    """Load the history for a refresh, validating it with a full scan before anything is written.

    Reads the table saved at ``path`` by the last run, falling back to a plain CSV file or folder.
    The history counts as missing only if the path holds nothing, in which case ``if_missing`` or an
    empty DataFrame is returned. Unreadable data raises an error. With ``ignore_unreadable``, a
    warning is logged instead and the corrupt files are backed up under ``<path>_damaged``.
    """
    try:
        history_df = _read_saved_rows(spark, path)
    except (Py4JJavaError, PySparkException, UnreadableTableError) as error:
        if not ignore_unreadable:
            reason = f": {error}" if isinstance(error, UnreadableTableError) else ""
            raise UnreadableTableError(
                f"the history at {path} can't be read{reason}"
            ) from error
        logger.warning("the history at %s can't be read; going on without it", path)
        _back_up_damaged_history(spark, path)
        return spark.createDataFrame([], HISTORY_SCHEMA)
    if history_df is not None:
        return history_df
    logger.info("no history at %s yet", path)
    return (
        spark.createDataFrame([], HISTORY_SCHEMA) if if_missing is None else if_missing
    )


def open_history(spark: SparkSession, path: str) -> StoredTable:
    """Open the history for maintenance, seeding a new table from any plain CSVs at ``path``."""
    table = history_table(spark, path)
    return (
        table
        if table.exists()
        else history_table(spark, path, _read_saved_rows(spark, path))
    )


def _read_saved_rows(spark: SparkSession, path: str) -> DataFrame | None:
    table = history_table(spark, path)
    if table.exists():
        table.read().write.save(format="noop", mode="append")
        return table.read()
    if not Storage(spark, path).exists():
        return None
    csv_source = FolderSource(spark, path, skipped_folders=_TABLE_PARTS)
    if csv_source.files().isEmpty():
        return None
    decoded_df = checkpoint(decode_exports(csv_source.history_exports()))
    if get_file_outcomes(decoded_df).filter("error IS NULL").isEmpty():
        raise UnreadableTableError("none of its files is a history in CSV")
    return accept_decoded_rows(decoded_df, path)


def _back_up_damaged_history(spark: SparkSession, path: str) -> None:
    storage = Storage(spark, history_table(spark, path).location)
    if storage.exists():
        storage.copy_to(f"{folder_name(path)}_damaged/{uuid.uuid4().hex}")


def accept_decoded_rows(decoded_df: DataFrame, path: str) -> DataFrame:
    """Parse the rows of decoded CSV exports and log rejected files to ``<path>_rejected``."""
    log_path = f"{folder_name(path)}_rejected"
    if rejected_count := save(get_decode_errors(decoded_df), log_path).count():
        logger.warning(
            "history files that were rejected: %d; see %s", rejected_count, log_path
        )
    return parse_history_rows(decoded_df)


def save_and_publish(base_df: DataFrame, destination: Destination) -> DataFrame:
    """Save the CSV history, publish it if enabled, and return the saved rows."""
    saved_df = save_history(base_df, destination.history_path).read()
    if destination.publish:
        if not destination.published_path:
            raise ValueError(
                "the history was saved, but no table is named to publish it to"
            )
        publish_base(saved_df, destination.published_path)
    return saved_df


def import_exports(contents_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Import CSV exports as the typed history at ``path``; return its rows and the rejected files.

    Rejected files and their errors are also saved to ``<path>_rejected``. An empty import does not
    overwrite an existing history.
    """
    table = history_table(contents_df.sparkSession, path)
    with temporary_stages(table.spark) as materialize:
        decoded_df = materialize(decode_exports(contents_df))
        history_df, rejected_df = run_concurrently(
            table.spark,
            lambda: table.replace(
                parse_history_rows(decoded_df), allow_empty=not table.exists()
            ).read(),
            lambda: save(
                get_decode_errors(decoded_df), f"{folder_name(path)}_rejected"
            ),
        )
    return history_df, rejected_df


def replace_days(table: StoredTable, delivered_df: DataFrame) -> DataFrame:
    """Overwrite each delivered day, leaving the other partitions of a Parquet history untouched.

    The ingestion timestamp is the file's upload time, so reruns are idempotent.
    """
    new_df = delivered_df.withColumnRenamed("modified_at", "ingestion_ts").select(
        *ROW_ID, *BASE_COLUMNS
    )
    new_df = new_df.distinct()
    columns = table.read(days=()).columns if table.exists() else []
    if "acuracia" in columns:
        new_df = new_df.withColumns(accuracy_columns())
    if table.encoding == "csv":
        new_df = new_df.select(*(name for name in columns if name in new_df.columns))
    with temporary_stages(table.spark) as materialize:
        return nullify_non_finite(table.replace_days(materialize(new_df)).read())


def compact(table: StoredTable) -> tuple[DataFrame, int]:
    """Keep the latest row per key; return those rows with version stats, and the number removed."""
    deduplicated_df = checkpoint(deduplicate_history(nullify_non_finite(table.read())))
    table.replace(deduplicated_df.drop("versions", "conflicting"))
    (removed_count,) = deduplicated_df.selectExpr(
        "coalesce(sum(versions - 1), 0)"
    ).first()
    logger.info("compaction removed %d rows from %s", removed_count, table.path)
    return deduplicated_df, removed_count


def expire(
    table: StoredTable, run_date: date, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Drop undated rows and days outside the retention window; return a per-store report."""
    retained_date = F.when(
        is_retained(run_date, retention_months), F.col("dt_inventario")
    )
    report_df = checkpoint(
        table.read()
        .groupBy("loja")
        .agg(
            F.count(retained_date).alias("kept_rows"),
            F.count_if(F.isnull(retained_date)).alias("expired_rows"),
            F.count_if(F.isnull("dt_inventario")).alias("undated_rows"),
            F.min(retained_date).alias("first_kept"),
            F.max(retained_date).alias("last_kept"),
        )
    )
    cutoff_date = subtract_months(run_date, retention_months)
    table.drop_days({day for day in table.days() if day is None or day < cutoff_date})
    return report_df
