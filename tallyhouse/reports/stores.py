"""Per-store accuracy and completeness reports on the rolling base table."""

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import (
    accuracy,
    accuracy_columns,
    hit_rate,
    is_off,
    sum_shortage,
    sum_surplus,
    sum_or_zero,
)
from tallyhouse.operators.history import is_retained, get_latest_versions

PREVIEW_ROWS = 100
TREND_DAYS = 30
SMOOTHING_FACTOR = 0.2
SHARP_DROP_THRESHOLD = 0.05


def preview(history: DataFrame, run_date: date, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` deduplicated rows within the retention window, in load order."""
    load_order = [F.asc_nulls_last("ingestion_ts"), "line_no"]
    first_rows = (
        get_latest_versions(history.where(is_retained(run_date)))
        .orderBy(*load_order)
        .limit(limit)
    )
    row_no = F.row_number().over(Window.orderBy(*load_order))
    return first_rows.select(row_no.alias("row_no"), "*").withColumns(
        accuracy_columns()
    )


def daily_accuracy(history: DataFrame) -> DataFrame:
    """Compute match counts, mean accuracy, and surplus and shortage values per day and store."""
    return history.groupBy("dt_inventario", "loja").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_off()).alias("exact_rows"),
        F.count_if(is_off()).alias("off_rows"),
        F.avg(accuracy()).alias("mean_accuracy"),
        sum_or_zero(F.abs("qtd_dif")).alias("dif_abs"),
        sum_surplus("valor_dif").alias("surplus_value"),
        sum_shortage("valor_dif").alias("shortage_value"),
    )


def monthly_rollup(base: DataFrame) -> DataFrame:
    """Compute accuracy by store and month, with store and month subtotals and a grand total."""
    grouping_level = F.expr(
        "array('store_month', 'store', 'month', 'all')[int(grouping_id())]"
    )
    return (
        base.withColumns(
            {"month_start": month_start("dt_inventario"), "acuracia": accuracy()}
        )
        .cube("loja", "month_start")
        .agg(
            grouping_level.alias("total_level"),
            F.count("*").alias("row_count"),
            F.count_distinct("item_id").alias("item_count"),
            F.avg("acuracia").alias("mean_accuracy"),
            hit_rate().alias("hit_rate"),
        )
        .selectExpr("total_level", "* EXCEPT (total_level)")
    )


def _aggregate_store_days(history: DataFrame) -> DataFrame:
    """Sum accuracy per store and day, bounding downstream store partitions to one row per day."""
    return (
        history.where("dt_inventario IS NOT NULL")
        .withColumn("acuracia", accuracy())
        .groupBy("loja", "dt_inventario")
        .agg(
            F.count("acuracia").alias("rated_rows"),
            F.sum("acuracia").alias("accuracy_sum"),
        )
    )


def trailing_accuracy(history: DataFrame, window_days: int = TREND_DAYS) -> DataFrame:
    """Compute mean accuracy per store and day over the trailing window and the one before it."""
    store_window = Window.partitionBy("loja").orderBy("day_no")
    metrics = []
    for period, offset_days in (("recent", 0), ("prior", window_days)):
        frame = store_window.rangeBetween(1 - window_days - offset_days, -offset_days)
        row_count = F.coalesce(F.sum("rated_rows").over(frame), F.lit(0))
        mean = F.try_divide(F.sum("accuracy_sum").over(frame), row_count)
        metrics += [row_count.alias(f"{period}_rows"), mean.alias(f"{period}_accuracy")]
    daily_stats = _aggregate_store_days(history).withColumn(
        "day_no", F.unix_date("dt_inventario")
    )
    return daily_stats.select("loja", "dt_inventario", *metrics)


def smoothed_accuracy(
    history: DataFrame,
    alpha: float = SMOOTHING_FACTOR,
    drop_threshold: float = SHARP_DROP_THRESHOLD,
) -> DataFrame:
    """Compute an EWMA of each store's daily accuracy and flag sharp drops below the prior average."""

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("dt_inventario")
        ewma = pdf.mean_accuracy.ewm(alpha=alpha, adjust=False).mean()
        is_sharp_drop = pdf.mean_accuracy < ewma.shift() - drop_threshold
        return pdf.assign(smoothed=ewma, sharp_drop=is_sharp_drop)

    daily_means = (
        _aggregate_store_days(history)
        .where("loja IS NOT NULL AND rated_rows > 0")
        .selectExpr(
            "loja", "dt_inventario", "accuracy_sum / rated_rows AS mean_accuracy"
        )
    )
    return daily_means.groupBy("loja").applyInPandas(
        smooth, f"{daily_means.schema.toDDL()}, smoothed double, sharp_drop boolean"
    )


def delivery_gaps(history: DataFrame) -> DataFrame:
    """Find date ranges in which a store has no rows, ignoring gaps of a single Sunday."""
    store_dates = history.select("loja", "dt_inventario").dropna().distinct()
    next_day = F.lead("dt_inventario").over(
        Window.partitionBy("loja").orderBy("dt_inventario")
    )
    last_day = store_dates.agg(F.max("dt_inventario")).scalar()
    return (
        store_dates.withColumns({"next_day": next_day, "last_day": last_day})
        .selectExpr(
            "loja",
            "date_add(dt_inventario, 1) AS gap_start",
            "coalesce(date_sub(next_day, 1), last_day) AS gap_end",
            "datediff(gap_end, dt_inventario) AS missing_days",
            "next_day IS NULL AS still_open",
        )
        .where("missing_days > if(dayname(gap_start) = 'Sun', 1, 0)")
    )
