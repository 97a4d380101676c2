"""Data quality queries that parse and validate sheet values."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import plain_number
from tallyhouse.functions.text import as_code
from tallyhouse.operators import records
from tallyhouse.plans.quarantine import quarantine
from tallyhouse.queries import resolve_output_folder
from tallyhouse.reports import quality
from tallyhouse.schemas import RECON_QUANTITIES, ROW_ID
from tallyhouse.sources.landed import LandedTables


def parse_count_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse count sheet quantities in decimal-point or Brazilian decimal-comma format."""
    return quality.quantity_parse_report(
        LandedTables(spark, data_dir).read("count_lines")
    )


def parse_count_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first count timestamps, reporting their formats and which rows would be dropped."""
    return quality.time_parse_report(LandedTables(spark, data_dir).read("count_lines"))


def count_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each count sheet's data quality, so that bad exports can be requested again."""
    return quality.file_quality(LandedTables(spark, data_dir).read("count_lines"))


def quarantine_count_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid count rows separately; return the invalid rows with their reasons."""
    lines = LandedTables(spark, data_dir).read("count_lines")
    invalid_df = quarantine(lines, resolve_output_folder(spark, output)).faulty
    return invalid_df.select(*ROW_ID, as_code("item_id").alias("item_id"), "reasons")


def impute_recon_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing reconciliation quantities and label each value as given, derived or zero."""
    lines = records.drop_blank_recon_lines(
        LandedTables(spark, data_dir).read("recon_lines")
    )
    imputed_df = records.impute_quantities(
        records.with_quantity_sources(records.parse_recon_lines(lines))
    )
    return imputed_df.select(
        *ROW_ID, *RECON_QUANTITIES, "erp_source", "wms_source", "dif_source"
    ).distinct()


def flag_inconsistent_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute reconciliation differences and flag mismatches with the sheet's reported value."""
    lines = records.drop_blank_recon_lines(
        LandedTables(spark, data_dir).read("recon_lines")
    )
    recomputed_df = records.recompute_difference(
        records.parse_recon_lines(lines, plain_number)
    )
    return recomputed_df.select(
        *ROW_ID, "qtd_erp", "qtd_wms", "reported_dif", "qtd_dif", "flag_inconsistencia"
    ).distinct()


def number_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each reconciliation sheet's number format and what each parsing rule would lose."""
    return quality.profile_number_formats(
        LandedTables(spark, data_dir).read("recon_lines")
    )


def misread_recon_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantities that a refresh parses incorrectly because of a thousands separator."""
    return quality.misread_quantities(LandedTables(spark, data_dir).read("recon_lines"))
