"""Approximate count reports using sketches and samples with fixed-size state per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import is_off
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schemas import ROW_ID

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
COVERAGE_LOG2_BUCKETS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Keeps the error in an item's frequency below 0.1% of its warehouse's row count.
FREQUENT_ITEM_COUNTERS = 4_000
FREQUENT_ITEM_SHARE = 0.0075
AUDIT_SAMPLE_ROWS = 20


def coverage(counts: DataFrame) -> DataFrame:
    """Estimate distinct items and addresses per warehouse and month, with monthly totals."""
    address_hash = F.when(F.isnotnull("endereco"), F.xxhash64("almox", "endereco"))
    sketches = (
        counts.filter("almox IS NOT NULL")
        .groupBy(month_start("count_day").alias("month_start"), "almox")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("item_id", COVERAGE_LOG2_BUCKETS).alias("item"),
            F.hll_sketch_agg(address_hash, COVERAGE_LOG2_BUCKETS).alias("address"),
        )
    )
    grouping_sets = [["almox", "month_start"], ["month_start"]]
    return sketches.groupingSets(grouping_sets, "almox", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("item")).alias("item_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("address")).alias("address_estimate"),
    )


def difference_quantiles(counts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of absolute quantity differences per warehouse."""
    abs_diff = F.abs("qtd_dif")
    return (
        counts.filter(is_off())
        .groupBy("almox")
        .agg(
            F.count("*").alias("off_rows"),
            F.percentile_approx(abs_diff, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "p"
            ),
            F.max(abs_diff).alias("max_dif"),
        )
        .selectExpr(
            "almox", "off_rows", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99", "max_dif"
        )
    )


def frequent_discrepancy_items(
    counts: DataFrame, min_share: float = FREQUENT_ITEM_SHARE
) -> DataFrame:
    """Find items estimated to make up at least ``min_share`` of a warehouse's discrepancy rows."""
    # At most 1 / min_share items can reach the threshold; double that to allow for overestimates.
    top_k = int(2 / min_share)
    max_items_tracked = max(FREQUENT_ITEM_COUNTERS, 10 * top_k)
    return (
        counts.dropna(subset=["almox", "item_id"])
        .filter(is_off())
        .groupBy("almox")
        .agg(
            F.expr(f"approx_top_k(item_id, {top_k}, {max_items_tracked}) AS items"),
            F.count("*").alias("warehouse_off_rows"),
        )
        .selectExpr(
            "almox", "inline(items) AS (item_id, off_estimate)", "warehouse_off_rows"
        )
        .filter(f"off_estimate >= {min_share} * warehouse_off_rows")
    )


def audit_sample(
    counts: DataFrame, sample_size: int = AUDIT_SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` counts per warehouse and month.

    Rows are ranked by a seeded hash of their ID, so the sample doesn't depend on row order. Each
    task keeps only its top-ranked rows per group before the shuffle.
    """
    group_keys = ["almox", "month_start"]
    candidates = checkpoint(
        counts.withColumn("month_start", month_start("count_day")).select(
            *ROW_ID, *group_keys, "item_id", "qtd_dif"
        )
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.xxhash64(F.lit(seed), *ROW_ID), *ROW_ID
    )
    sampled = candidates.withColumn("draw", F.row_number().over(rank_window)).filter(
        F.col("draw") <= sample_size
    )
    group_sizes = candidates.groupBy(*group_keys).agg(F.count("*").alias("group_rows"))
    return join_lookup(sampled.drop("draw"), group_sizes, group_keys)
