"""Queries that post adjustments and run the month-end close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.accounting import close_months, post_adjustments
from tallyhouse.queries import resolve_output_folder
from tallyhouse.sources.landed import LandedTables


def post_stock_adjustments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post stock gains and losses from accepted counts and return the journal with their values."""
    tables = LandedTables(spark, data_dir)
    value_differences = tables.history("qtd_dif != 0 AND valor_dif != 0")
    return post_adjustments(
        tables.counts(), value_differences, resolve_output_folder(spark, output)
    )


def close_monthly_differences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_month: date = date(2025, 1, 1),
    n_months: int = 12,
) -> DataFrame:
    """Close each month and return the differences opened, cleared and carried forward per store."""
    history = LandedTables(spark, data_dir).history()
    return close_months(
        history, first_month, n_months, resolve_output_folder(spark, output)
    )
