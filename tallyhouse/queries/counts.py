"""Dashboard queries on physical counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import counts, estimates, mixups
from tallyhouse.sources.landed import LandedTables


def latest_count_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count per slot and day."""
    return counts.latest_daily_counts(LandedTables(spark, data_dir).counts())


def count_status_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts by warehouse, month and status, with surplus and shortage quantities."""
    return counts.status_by_warehouse(LandedTables(spark, data_dir).counts())


def counter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each counter's workload, discrepancy rate and discard rate."""
    return counts.counter_scores(LandedTables(spark, data_dir).counts())


def aisle_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count accuracy per warehouse aisle."""
    return counts.accuracy_by_aisle(LandedTables(spark, data_dir).counts())


def latest_stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently counted stock of each item in each warehouse."""
    return counts.stock_positions(LandedTables(spark, data_dir).counts())


def overdue_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots not counted for more than ninety days, to plan the next cycle count."""
    return counts.find_overdue_slots(LandedTables(spark, data_dir).counts())


def recount_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether same-day recounts cleared, confirmed or changed the initial difference."""
    return counts.classify_recounts(LandedTables(spark, data_dir).counts())


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an item catalog with one description per code, resolving renames and typos."""
    return counts.build_item_catalog(LandedTables(spark, data_dir).counts())


def misplaced_stock_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shortages to equal same-day surpluses of the same item at another address."""
    return mixups.misplaced_pairs(LandedTables(spark, data_dir).counts())


def mixup_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses between which stock is repeatedly misplaced, to recount them together."""
    return mixups.address_groups(LandedTables(spark, data_dir).counts())


def item_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item codes that refer to the same product, so that its history isn't split."""
    return mixups.code_groups(LandedTables(spark, data_dir).read("count_lines"))


def approx_count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items and addresses counted per warehouse and month."""
    return estimates.coverage(LandedTables(spark, data_dir).counts())


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the differences in each warehouse, to set recount tolerances."""
    return estimates.difference_quantiles(LandedTables(spark, data_dir).counts())


def approx_frequent_off_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which items account for a large share of each warehouse's differences."""
    return estimates.frequent_discrepancy_items(LandedTables(spark, data_dir).counts())


def sample_counts_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample per warehouse and month for an independent audit."""
    return estimates.audit_sample(LandedTables(spark, data_dir).counts())
