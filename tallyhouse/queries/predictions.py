"""Queries that train models on earlier rows and make predictions for later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    column_names,
    count_risk,
    error_profiles,
    forecast,
    reasons,
)
from tallyhouse.sources.landed import LandedTables

# By default, models predict the last quarter, or its last two months of uploads.
LAST_QUARTER = date(2025, 10, 1)
RECENT_UPLOADS = date(2025, 11, 1)


def predict_count_discrepancy(
    spark: SparkSession, data_dir: str, first_day: date = LAST_QUARTER
) -> DataFrame:
    """Score each upcoming count's discrepancy risk, so that high-risk slots are counted first."""
    return count_risk.score_counts(LandedTables(spark, data_dir).counts(), first_day)


def predict_discrepancy_reason(
    spark: SparkSession, data_dir: str, first_day: date = LAST_QUARTER
) -> DataFrame:
    """Predict a likely reason for each recent stock difference."""
    return reasons.suggest_reasons(LandedTables(spark, data_dir).history(), first_day)


def forecast_store_hit_rate(
    spark: SparkSession, data_dir: str, first_month: date = LAST_QUARTER
) -> DataFrame:
    """Forecast each store's hit rate (share of rows without a difference) over three months."""
    return forecast.forecast_hit_rates(
        LandedTables(spark, data_dir).history(), first_month
    )


def cluster_item_error_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into four clusters by error profile, so each can have its own counting policy."""
    return error_profiles.cluster_items(LandedTables(spark, data_dir).counts())


def suggest_column_names(
    spark: SparkSession, data_dir: str, first_day: date = RECENT_UPLOADS
) -> DataFrame:
    """Suggest a name for each column of the recent sheets, based only on its values."""
    tables = LandedTables(spark, data_dir)
    return column_names.suggest_names(
        tables.read("sheet_rows"), tables.files(), first_day
    )
