"""Reports on the cost, causes and duration of stock differences in the rolling base table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.files import store
from tallyhouse.functions.measures import is_off, sum_or_zero
from tallyhouse.functions.text import all_not_null, slugify_or_null
from tallyhouse.operators.joins import join_lookup, join_as_of, with_group_stats
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.schemas import COUNT_ORDER, SLOT_KEY

TOP_ITEMS = 10
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
MIN_STREAK_LENGTH = 3
FENCE_MIN_ROWS = 20
FENCE_IQR_MULTIPLIER = 3
FENCE_MARGIN = 0.001
COUNT_MAX_AGE_DAYS = 30


def _total_abs_value_difference() -> Column:
    """Sum absolute monetary differences so that surpluses and shortages don't cancel out."""
    return F.round(F.sum(F.abs("valor_dif")), 2).alias("value_gap")


def top_items(base: DataFrame, limit: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``limit`` items per store by total absolute monetary difference."""
    rank_window = Window.partitionBy("loja").orderBy(F.desc("value_gap"), "item_id")
    return (
        base.filter("item_id IS NOT NULL AND valor_dif != 0")
        .groupBy("loja", "item_id")
        .agg(
            _total_abs_value_difference(),
            F.count("*").alias("row_count"),
            F.max("dt_inventario").alias("last_day"),
        )
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= limit)
        .select("loja", "item_rank", "item_id", "value_gap", "row_count", "last_day")
    )


def abc_classes(base: DataFrame) -> DataFrame:
    """Assign ABC classes to items by their share of the total absolute monetary difference."""
    item_totals = (
        base.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(_total_abs_value_difference())
    )
    # Whole cents sum exactly, so items on a class boundary are classified deterministically.
    ranked = with_running_sums(
        item_totals.filter("value_gap > 0"),
        [],
        [F.desc("value_gap"), "item_id"],
        {"item_rank": F.lit(1), "cents": F.expr("rint(value_gap * 100)")},
    )
    preceding_percent = "100 * (cents - rint(value_gap * 100)) / cents_total"
    return ranked.selectExpr(
        "item_id",
        "value_gap",
        "item_rank",
        "cents / cents_total AS cumulative_share",
        f"""CASE
            WHEN {preceding_percent} < {CLASS_A_PERCENT} THEN 'A'
            WHEN {preceding_percent} < {CLASS_B_PERCENT} THEN 'B'
            ELSE 'C'
        END AS value_class""",
    )


def differences_by_reason(history: DataFrame) -> DataFrame:
    """Aggregate differences by month and normalized reason."""
    by_raw_reason = (
        history.filter(F.isnotnull("dt_inventario") & is_off())
        .groupBy(month_start("dt_inventario").alias("month_start"), "motivo", "loja")
        .agg(
            F.count("*").alias("off_rows"),
            sum_or_zero(F.abs("valor_dif")).alias("value_gap"),
        )
    )
    by_reason = (
        by_raw_reason.withColumn("reason", slugify_or_null("motivo"))
        .groupBy("month_start", "reason")
        .agg(
            F.sum("off_rows").alias("off_rows"),
            F.count_distinct("loja").alias("store_count"),
            F.sum("value_gap").alias("value_gap"),
        )
    )
    month_rows = F.sum("off_rows").alias("month_rows")
    return with_group_stats(by_reason, ["month_start"], month_rows).selectExpr(
        "* EXCEPT (month_rows)", "off_rows / month_rows AS month_share"
    )


def find_streaks(history: DataFrame, min_length: int = MIN_STREAK_LENGTH) -> DataFrame:
    """Find streaks of consecutive reconciliations with a difference, per store and item."""
    daily_status = (
        history.filter(all_not_null("dt_inventario", "loja", "item_id", "qtd_dif"))
        .groupBy("loja", "item_id", "dt_inventario")
        .agg(F.bool_or(is_off()).alias("is_off"))
    )
    item_window = Window.partitionBy("loja", "item_id").orderBy("dt_inventario")
    with_streak_ids = daily_status.withColumns(
        {
            "clean_days_before": F.count_if(~F.col("is_off")).over(item_window),
            "is_last": F.isnull(F.lead("dt_inventario").over(item_window)),
        }
    )
    return (
        with_streak_ids.filter("is_off")
        .groupBy("loja", "item_id", "clean_days_before")
        .agg(
            F.min("dt_inventario").alias("first_day"),
            F.max("dt_inventario").alias("last_day"),
            F.count("*").alias("off_days"),
            F.bool_or("is_last").alias("still_open"),
        )
        .filter(F.col("off_days") >= min_length)
        .drop("clean_days_before")
    )


def find_outliers(history: DataFrame, min_rows: int = FENCE_MIN_ROWS) -> DataFrame:
    """Find differences whose absolute monetary value exceeds their store's outer Tukey fence."""
    abs_differences = history.filter("valor_dif != 0").selectExpr(
        "line_no", "loja", "dt_inventario", "item_id", "abs(valor_dif) AS value_gap"
    )
    # Use cumulative counts: Spark's exact percentile would hold all of a store's values in one task.
    cumulative_counts = with_running_sums(
        abs_differences.groupBy("loja", "value_gap").count(),
        ["loja"],
        ["value_gap"],
        {"seen": F.col("count")},
    )
    fences = (
        cumulative_counts.filter(F.col("seen_total") >= min_rows)
        .groupBy("loja", "seen_total")
        .agg(_quantile(0.25).alias("q1"), _quantile(0.75).alias("q3"))
        .selectExpr("loja", f"q3 + {FENCE_IQR_MULTIPLIER} * (q3 - q1) AS fence")
    )
    return join_lookup(
        abs_differences,
        fences,
        ["loja"],
        condition=f"value_gap - fence > {FENCE_MARGIN}",
    )


def _quantile(probability: float) -> Column:
    """Build a quantile aggregate that interpolates linearly around a zero-based sorted position."""
    position = f"({probability}D * (seen_total - 1))"
    lower = f"min(if(seen > floor({position}), value_gap, null))"
    upper = f"min(if(seen > ceil({position}), value_gap, null))"
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def join_latest_counts(
    history: DataFrame, counts: DataFrame, files: DataFrame
) -> DataFrame:
    """As-of join each difference to the latest physical count for the same store and item."""
    file_stores = files.select("file_id", store().alias("loja")).dropna()
    store_counts = join_lookup(
        counts.dropna(subset=["item_id", "qtd_fisico"]), file_stores, ["file_id"]
    )
    group_keys = ["loja", "item_id", "count_day"]
    daily_totals = (
        latest_per_key(
            store_counts,
            ["loja", "count_day", *SLOT_KEY],
            COUNT_ORDER,
            only=[*group_keys, "qtd_fisico"],
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("slot_count"),
            F.round(F.sum("qtd_fisico"), 3).alias("qtd_fisico"),
        )
    )
    differences = (
        history.filter(is_off())
        .filter(all_not_null("dt_inventario", "loja", "item_id"))
        .select("line_no", "dt_inventario", "loja", "item_id", "qtd_erp", "qtd_wms")
    )
    return join_as_of(
        differences,
        daily_totals,
        ["loja", "item_id"],
        row_day="dt_inventario",
        event_day="count_day",
        max_age_days=COUNT_MAX_AGE_DAYS,
    ).fillna({"slot_count": 0})
