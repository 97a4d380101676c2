"""Dry-run reports that show how a refresh would change the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.history import get_latest_versions, mark_replaced
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import BASE_KEY, DELIVERY_ORDER, QUANTITY_TOLERANCE

_STORE_DAY_KEY = ("dt_inventario", "loja")


def replacement_losses(history_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Find stores that would lose a day of history because only other stores redelivered it."""
    delivered_keys = checkpoint(delivered_df.select(*_STORE_DAY_KEY).distinct())
    stores_per_day = delivered_keys.groupBy("dt_inventario").agg(
        F.count("*").alias("delivering_stores")
    )
    history_totals = history_df.groupBy(*_STORE_DAY_KEY).agg(
        F.count("*").alias("lost_rows"),
        sum_or_zero(F.abs("valor_dif")).alias("lost_value"),
    )
    return join_lookup(
        join_lookup(history_totals, delivered_keys, _STORE_DAY_KEY, "left_anti"),
        stores_per_day,
        ["dt_inventario"],
    )


def change_log(history_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Classify each key on a delivered day as added, removed, changed or the same."""

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*BASE_KEY).alias("key"),
            F.expr(f"struct(qtd_wms, qtd_dif) AS {alias}"),
        )

    def build_match_condition(column: str) -> str:
        old_col = f"old.{column}"
        new_col = f"new.{column}"
        return f"({old_col} <=> {new_col} OR abs({old_col} - {new_col}) <= {QUANTITY_TOLERANCE})"

    compared_columns = [*BASE_KEY, "qtd_wms", "qtd_dif"]
    new_df = checkpoint(
        latest_per_key(delivered_df, BASE_KEY, DELIVERY_ORDER, only=compared_columns)
    )
    old_df = get_latest_versions(
        mark_replaced(history_df, new_df).filter("replaced"), only=compared_columns
    )
    return (
        to_keyed_struct(old_df, "old")
        .join(to_keyed_struct(new_df, "new"), "key", "full")
        .selectExpr(
            "key.*",
            f"""CASE
                WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN {build_match_condition("qtd_wms")} AND {build_match_condition("qtd_dif")} THEN 'same'
                ELSE 'changed'
            END AS change""",
            "old.qtd_wms AS old_wms",
            "old.qtd_dif AS old_dif",
            "new.qtd_wms AS new_wms",
            "new.qtd_dif AS new_dif",
        )
    )
