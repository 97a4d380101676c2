"""Queries on the file listing and binary file contents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.formats import xlsx, xml_spreadsheet
from tallyhouse.operators.listing import with_batch_numbers
from tallyhouse.plans import legacy
from tallyhouse.plans.unpacking import unpack
from tallyhouse.queries import RUN_TIME, resolve_output_folder
from tallyhouse.reports import files
from tallyhouse.sinks.tables import save
from tallyhouse.sources.landed import LandedTables
from tallyhouse.sources.workbooks import explode_cells


def classify_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed file by the reader that handles it, if any."""
    return files.classify(LandedTables(spark, data_dir).files())


def preview_folder_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first five files in each folder, to verify a job's input location."""
    return files.earliest_uploads(LandedTables(spark, data_dir).files())


def folder_file_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign files to batches of at most 450, save the assignments and summarize each batch."""
    listing = (
        LandedTables(spark, data_dir).files().select("folder", "file_id", "modified_at")
    )
    return files.batch_bounds(
        save(with_batch_numbers(listing), resolve_output_folder(spark, output))
    )


def file_name_day_store(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse the inventory date and store from each file name, using both naming schemes."""
    return files.parse_file_names(
        LandedTables(spark, data_dir).read("folder_files"), run_time.date()
    )


def redelivered_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate count sheets, regardless of file name."""
    return files.find_duplicate_files(LandedTables(spark, data_dir).read("count_lines"))


def late_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each count sheet's rows and upload lag behind the date in its file name."""
    tables = LandedTables(spark, data_dir)
    return files.row_lags(tables.counts(), tables.files())


def read_legacy_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read cells and their positions from the legacy XML exports, recording unreadable files."""
    contents = LandedTables(spark, data_dir).read("legacy_workbooks")
    grids, _ = unpack(
        contents, xml_spreadsheet.read_rows, resolve_output_folder(spark, output)
    )
    return explode_cells(grids)


def read_xlsx_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read cells and their positions from the XLSX workbooks, recording unreadable files."""
    contents = LandedTables(spark, data_dir).read("xlsx_workbooks")
    grids, _ = unpack(contents, xlsx.read_rows, resolve_output_folder(spark, output))
    return explode_cells(grids)


def land_raw_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a raw copy of each legacy file; return a manifest of sizes, checksums and duplicates."""
    tables = LandedTables(spark, data_dir)
    manifest = legacy.land_raw_files(
        tables.files(),
        tables.read("legacy_workbooks"),
        resolve_output_folder(spark, output),
    )
    return manifest.select(
        "file_id", "file_name", "size_bytes", "sha256", "first_file_id"
    )


def convert_legacy_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the legacy folder to XLSX workbooks and return each file's status."""
    listing, contents = LandedTables(spark, data_dir).legacy_exports()
    conversion = legacy.convert(listing, contents, resolve_output_folder(spark, output))
    return conversion.files.select(
        "file_id", "status", "output_name", "row_count", "cell_count"
    )
