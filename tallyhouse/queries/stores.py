"""Dashboard queries on the rolling base."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.measures import accuracy_columns
from tallyhouse.operators.history import is_retained
from tallyhouse.queries import RUN_TIME
from tallyhouse.reports import differences, stores
from tallyhouse.sources.landed import LandedTables


def _load_retained_history(
    spark: SparkSession, data_dir: str, run_time: datetime, stored_as: str = "true"
) -> DataFrame:
    return (
        LandedTables(spark, data_dir)
        .history(stored_as)
        .filter(is_retained(run_time.date()))
    )


def history_row_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference and clipped accuracy of each history row."""
    history = LandedTables(spark, data_dir).history()
    return history.select("line_no", "qtd_wms", "qtd_dif").withColumns(
        accuracy_columns()
    )


def preview_rolling_base(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the first hundred rows of the base for an operator to check after a run."""
    return stores.preview(LandedTables(spark, data_dir).history(), run_time.date())


def daily_store_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main accuracy metrics per store and day."""
    return stores.daily_accuracy(LandedTables(spark, data_dir).history())


def monthly_accuracy_rollup(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Roll up the last twelve months by store and month, with totals."""
    return stores.monthly_rollup(_load_retained_history(spark, data_dir, run_time))


def trailing_store_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's trailing thirty-day accuracy with the previous thirty days."""
    return stores.trailing_accuracy(LandedTables(spark, data_dir).history())


def smoothed_store_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's smoothed daily accuracy and flag days that fall sharply below it."""
    return stores.smoothed_accuracy(LandedTables(spark, data_dir).history())


def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a store delivered no data."""
    return stores.delivery_gaps(LandedTables(spark, data_dir).history())


def top_items_by_value_gap(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each store's top ten items by monetary difference over the last twelve months."""
    return differences.top_items(
        _load_retained_history(spark, data_dir, run_time, "valor_dif != 0")
    )


def item_value_classes(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Assign items to ABC classes by monetary difference, to prioritize recounts."""
    value_differences = _load_retained_history(
        spark, data_dir, run_time, "valor_dif != 0"
    )
    return differences.abc_classes(value_differences)


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's differences by reason, showing how much is unexplained."""
    return differences.differences_by_reason(
        LandedTables(spark, data_dir).history("qtd_dif != 0")
    )


def discrepancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with a discrepancy in three or more consecutive reconciliations."""
    return differences.find_streaks(
        LandedTables(spark, data_dir).history("qtd_dif IS NOT NULL")
    )


def value_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each store's monetary differences, which are often typos or unit errors."""
    return differences.find_outliers(
        LandedTables(spark, data_dir).history("valor_dif != 0")
    )


def match_history_to_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each difference to its store's most recent physical count of the item."""
    tables = LandedTables(spark, data_dir)
    history = tables.history("qtd_dif != 0")
    return differences.join_latest_counts(history, tables.counts(), tables.files())
