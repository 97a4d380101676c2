"""Classify, filter and batch file listings, and enrich rows with file name metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.files import (
    detect_file_format,
    is_legacy_xls,
    has_xlsx_mime_type,
    extract_iso_date,
    store,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_row_numbers
from tallyhouse.operators.records import drop_blank_recon_lines, parse_recon_lines

FILES_PER_RUN = 450
UPLOAD_ORDER = ("modified_at", "file_id")


def classify_count_files(files: DataFrame) -> DataFrame:
    """Add the detected file format to a count folder listing as ``kind``."""
    return files.withColumn("kind", detect_file_format())


def classify_legacy_files(files: DataFrame) -> DataFrame:
    """Set ``kind`` to ``xls`` for legacy exports and ``unknown`` for all other files."""
    return files.withColumn("kind", F.when(is_legacy_xls(), "xls").otherwise("unknown"))


def filter_recon_files(files: DataFrame) -> DataFrame:
    """Filter a reconciliation folder listing to XLSX workbooks and set their ``kind``."""
    return files.filter(has_xlsx_mime_type()).withColumn("kind", F.lit("xlsx"))


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_id`` appears in ``files``."""
    return join_lookup(df, files.select("file_id"), ["file_id"], "left_semi")


def with_batch_numbers(files: DataFrame, batch_size: int = FILES_PER_RUN) -> DataFrame:
    """Assign each folder's files to batches of ``batch_size`` in upload order, numbered from 1."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one file")
    return with_row_numbers(files, ["folder"], UPLOAD_ORDER, "place").selectExpr(
        "* EXCEPT (place)", f"(place - 1) div {batch_size} + 1 AS batch_no"
    )


def dated_recon_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse non-blank reconciliation records from ``files`` with a valid ISO date in their name.

    Adds the date and store from the file name, plus the upload time. ``lines`` may be a stream.
    """
    dated_files = files.select(
        "file_id",
        "modified_at",
        extract_iso_date().alias("dt_inventario"),
        store().alias("loja"),
    ).filter("dt_inventario IS NOT NULL")
    return parse_recon_lines(
        join_lookup(drop_blank_recon_lines(lines), dated_files, ["file_id"])
    )
