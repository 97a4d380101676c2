"""Accounting jobs: the inventory adjustment journal and the monthly close."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import stage, temporary_stages
from tallyhouse.functions.dates import month_start, subtract_months
from tallyhouse.functions.measures import is_off, sum_shortage, sum_surplus, sum_or_zero
from tallyhouse.functions.text import all_not_null, trim_whitespace
from tallyhouse.operators.history import get_latest_versions
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import BASE_KEY, COUNT_ORDER, SLOT_KEY
from tallyhouse.sinks.tables import StoredTable, save

logger = logging.getLogger(__name__)

_JOURNAL_ENTRY_KEY = ("almox", "count_day", "item_id")


def post_adjustments(
    counts: DataFrame, history: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``<output_dir>/journal`` with the gains and losses per warehouse, day and item.

    Posts the latest count per slot and day, excluding discarded counts. Entries use the unit value
    implied by the item's latest reconciliation as of that day. Entries without a unit value have
    null amounts and are also written to ``<output_dir>/unvalued``.
    """
    valid_counts = counts.filter(all_not_null("almox", "item_id", "qtd_dif")).filter(
        ~F.lower(trim_whitespace("situacao")).eqNullSafe("desconsiderado")
    )
    latest_counts = latest_per_key(
        valid_counts,
        ["count_day", *SLOT_KEY],
        COUNT_ORDER,
        only=[*_JOURNAL_ENTRY_KEY, "qtd_dif"],
    )
    with temporary_stages(counts.sparkSession) as materialize:
        entries = materialize(
            latest_counts.filter(is_off())
            .groupBy(*_JOURNAL_ENTRY_KEY)
            .agg(
                F.count("*").alias("off_slots"),
                sum_surplus("qtd_dif").alias("gain_qty"),
                sum_shortage("qtd_dif").alias("loss_qty"),
            )
        )
        priced_entries = join_lookup(
            entries, _get_effective_prices(entries, history), ["item_id", "count_day"]
        )
        journal = save(
            priced_entries.selectExpr(
                "*",
                "gain_qty * unit_value AS gain_value",
                "loss_qty * unit_value AS loss_value",
            ),
            f"{output_dir}/journal",
        )
    if unvalued_count := save(
        journal.filter("price_day IS NULL"), f"{output_dir}/unvalued"
    ).count():
        logger.warning(
            "entries without a unit value: %d; see %s/unvalued",
            unvalued_count,
            output_dir,
        )
    return journal


def _get_effective_prices(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest ``price_day`` and unit value for each entry's item as of its ``count_day``.

    Both inputs are aggregated to one row per item and day before forward-filling, so the number of
    days bounds the size of each window partition.
    """
    priced_history = history.filter(
        "qtd_dif > 0 AND valor_dif > 0 OR qtd_dif < 0 AND valor_dif < 0"
    )
    item_days = union_by_name(
        entries.selectExpr("item_id", "count_day", "true AS has_entry"),
        priced_history.filter(all_not_null("dt_inventario", "item_id")).selectExpr(
            "item_id", "dt_inventario AS count_day", "qtd_dif", "valor_dif"
        ),
    )
    item_window = Window.partitionBy("item_id").orderBy("count_day")
    price = F.when(
        F.isnotnull("unit_value"),
        F.struct(F.col("count_day").alias("price_day"), "unit_value"),
    )
    return (
        item_days.groupBy("item_id", "count_day")
        .agg(
            F.max("has_entry").alias("has_entry"),
            F.expr("sum(abs(valor_dif)) / sum(abs(qtd_dif)) AS unit_value"),
        )
        .withColumn("price", F.last(price, ignorenulls=True).over(item_window))
        .filter("has_entry")
        .select("item_id", "count_day", "price.*")
    )


def close_months(
    history: DataFrame, first_month: date, n_months: int, path: str
) -> DataFrame:
    """Summarize opened, cleared and outstanding item discrepancies per store and month.

    An item is open from the day it has a discrepancy until its next recorded day without one.
    Overwrites the closed months in the table at ``path`` with the items open at each month end.
    """
    if n_months < 1:
        raise ValueError("at least one month must be closed")
    months = [subtract_months(first_month.replace(day=1), -i) for i in range(n_months)]
    exploded_months = F.explode(F.lit(months)).alias("month_start")
    table = StoredTable(history.sparkSession, path, "month_start")
    with temporary_stages(history.sparkSession) as materialize:
        states = materialize(_item_states(history))
        open_items = (
            states.filter("is_open")
            .select("*", exploded_months)
            .filter("dt_inventario <= last_day(month_start)")
            .filter("next_day IS NULL OR next_day > last_day(month_start)")
            .selectExpr(
                "loja", "month_start", "item_id", "dt_inventario AS last_seen", "value"
            )
        )
        transitions = states.filter("is_open != was_open").select(
            "loja", month_start("dt_inventario").alias("month_start"), "is_open"
        )
        facts = union_by_name(
            states.select("loja").distinct().select("loja", exploded_months),
            transitions.filter(F.col("month_start").isin(months)),
            table.replace_days(open_items, months).read(months),
        )
        return stage(facts.groupBy("loja", "month_start").agg(*_closing_aggregates()))


def _item_states(history: DataFrame) -> DataFrame:
    """Return current and previous open state, value and next date per store, item and date."""
    valid_rows = history.filter(all_not_null("dt_inventario", "loja", "item_id"))
    item_window = Window.partitionBy("loja", "item_id").orderBy("dt_inventario")
    return (
        get_latest_versions(valid_rows, only=[*BASE_KEY, "qtd_dif", "valor_dif"])
        .filter("qtd_dif IS NOT NULL")
        .groupBy("loja", "item_id", "dt_inventario")
        .agg(
            F.bool_or(is_off()).alias("is_open"),
            sum_or_zero(F.abs("valor_dif")).alias("value"),
        )
        .withColumn("was_open", F.lag("is_open", default=False).over(item_window))
        .withColumn("next_day", F.lead("dt_inventario").over(item_window))
    )


def _closing_aggregates() -> list[Column]:
    opened = F.count_if("is_open")
    cleared = F.count_if(~F.col("is_open"))
    closing = F.count("item_id")
    return [
        (closing - opened + cleared).alias("opening_items"),
        opened.alias("opened"),
        cleared.alias("cleared"),
        closing.alias("closing_items"),
        sum_or_zero("value").alias("closing_value"),
    ]
