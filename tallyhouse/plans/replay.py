"""Rebuild the rolling base as if one refresh had run on every upload day.

The runs are not executed individually. A run's rows for an inventory date remain until that date is
redelivered or falls outside a run's retention window, and both can be derived from the delivery
dates alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.measures import accuracy_columns
from tallyhouse.operators.history import get_latest_versions
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.records import impute_quantities
from tallyhouse.plans.history import history_table
from tallyhouse.schemas import BASE_COLUMNS, BASE_KEY, RETENTION_MONTHS

_DELIVERY_KEY = ("run_day", "dt_inventario")


def replay(
    delivered_df: DataFrame, history_path: str, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Write the final state of the base and return a summary of each run's changes."""
    rows = delivered_df.selectExpr(
        "*", "modified_at AS ingestion_ts", "date(modified_at) AS run_day"
    )
    deliveries = _with_removal_runs(
        checkpoint(
            rows.groupBy(*_DELIVERY_KEY).agg(
                F.count_distinct("file_id").alias("file_count"),
                F.count_distinct(F.struct(*BASE_KEY)).alias("added_rows"),
            )
        ),
        months,
    )
    active_deliveries = deliveries.filter("removed_on IS NULL").select(*_DELIVERY_KEY)
    base = impute_quantities(
        get_latest_versions(
            join_lookup(rows, active_deliveries, _DELIVERY_KEY, "left_semi")
        )
    )
    history_table(rows.sparkSession, history_path).replace(
        base.select(*BASE_COLUMNS).withColumns(accuracy_columns())
    )
    return _summarize_runs(deliveries)


def _with_removal_runs(deliveries: DataFrame, months: int) -> DataFrame:
    """Add the run that removes each delivery, if any, and whether it does so by replacing it."""
    day_window = Window.partitionBy("dt_inventario").orderBy("run_day")
    is_expired = f"run -> run >= run_day AND add_months(run, {-months}) > dt_inventario"
    return (
        deliveries.withColumn("next_delivery", F.lead("run_day").over(day_window))
        .withColumn("runs", deliveries.agg(F.collect_set("run_day")).scalar())
        .selectExpr(
            "* EXCEPT (runs)",
            f"least(next_delivery, array_min(filter(runs, {is_expired}))) AS removed_on",
        )
        .selectExpr("*", "removed_on = next_delivery AS is_replaced")
    )


def _summarize_runs(deliveries: DataFrame) -> DataFrame:
    removals = deliveries.filter("removed_on IS NOT NULL").selectExpr(
        "removed_on AS run_day",
        "if(is_replaced, added_rows, 0) AS replaced_rows",
        "if(is_replaced, 0, added_rows) AS expired_rows",
    )
    metric_columns = ("file_count", "replaced_rows", "added_rows", "expired_rows")
    runs = (
        union_by_name(
            deliveries.select("run_day", "file_count", "added_rows"), removals
        )
        .groupBy("run_day")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
        )
    )
    # An unpartitioned window is safe here: it has one row per calendar day at any data volume.
    return runs.selectExpr(
        "*",
        "sum(added_rows - replaced_rows - expired_rows) OVER (ORDER BY run_day) AS base_rows",
    )
