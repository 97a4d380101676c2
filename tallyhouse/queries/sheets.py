"""Queries on the headers and columns of raw grids."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.headers import extract_fixed_headers, detect_headers
from tallyhouse.operators.listing import filter_by_files
from tallyhouse.reports import sheets
from tallyhouse.sources.landed import LandedTables


def detect_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each grid's header row from its content."""
    return sheets.header_positions(LandedTables(spark, data_dir).read("sheet_rows"))


def promote_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each value below a header with its column name, regardless of sheet layout."""
    grids = LandedTables(spark, data_dir).read("sheet_rows")
    return sheets.named_data_cells(grids, detect_headers(grids))


def header_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map headers to normalized names and report those dropped as unnamed or duplicate."""
    return sheets.name_mapping(
        detect_headers(LandedTables(spark, data_dir).read("sheet_rows"))
    )


def header_pattern_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reconciliation workbook headers match the header patterns and which do not."""
    tables = LandedTables(spark, data_dir)
    headers = filter_by_files(
        extract_fixed_headers(tables.read("sheet_rows")), tables.files("recon")
    )
    return sheets.pattern_mapping(headers)


def sheet_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all count workbooks have the same columns and report schema mismatches."""
    tables = LandedTables(spark, data_dir)
    headers = filter_by_files(
        detect_headers(tables.read("sheet_rows")), tables.files("counts")
    )
    return sheets.structure_check(headers)


def header_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's header spellings and the number of values under each."""
    tables = LandedTables(spark, data_dir)
    grids = tables.read("sheet_rows")
    return sheets.heading_variants(grids, detect_headers(grids), tables.files())


def sheet_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the blank rows and empty columns dropped when loading each sheet."""
    grids = LandedTables(spark, data_dir).read("sheet_rows")
    return sheets.sheet_shapes(grids, detect_headers(grids))


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each reconciliation column: non-empty cells, distinct values and first values."""
    tables = LandedTables(spark, data_dir)
    grids = tables.read("sheet_rows")
    return sheets.column_profiles(
        grids, filter_by_files(extract_fixed_headers(grids), tables.files("recon"))
    )


def column_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how type inference would vary across files and where it would drop leading zeros."""
    grids = LandedTables(spark, data_dir).read("sheet_rows")
    return sheets.type_drift(grids, detect_headers(grids))
