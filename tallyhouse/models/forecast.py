"""Forecast each store's hit rate: the share of reconciliation rows with no discrepancy."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import is_off

HORIZON_MONTHS = 3
HALF_LIFE_MONTHS = 9


def forecast_hit_rates(
    history: DataFrame, first_month: date, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Return forecast and actual hit rates for ``months`` months starting at ``first_month``.

    The forecast is the store's exponentially weighted hit rate over all earlier months.
    """
    start = f"DATE '{first_month.replace(day=1)}'"
    monthly_stats = (
        history.dropna(subset=["dt_inventario", "loja", "qtd_dif"])
        .groupBy("loja", month_start("dt_inventario").alias("month_start"))
        .agg(F.count("*").alias("n"), F.count_if(~is_off()).alias("hits"))
    )
    # Integer weights keep the sums exact regardless of aggregation order.
    weight = f"ceil(1000 * pow(0.5, months_between({start}, month_start) / {HALF_LIFE_MONTHS}))"
    forecasts = (
        monthly_stats.filter(f"month_start < {start}")
        .groupBy("loja")
        .agg(
            F.expr("sum(hits) / sum(n) AS past_rate"),
            F.expr(f"sum({weight} * hits) / sum({weight} * n) AS forecast_rate"),
        )
        .selectExpr("*", f"explode(sequence(0, {months - 1})) AS months_ahead")
        .selectExpr("*", f"add_months({start}, months_ahead) AS month_start")
    )
    actuals = monthly_stats.filter(f"month_start >= {start}")
    return forecasts.join(actuals, ["loja", "month_start"], "left").selectExpr(
        "loja",
        "month_start",
        "past_rate",
        "coalesce(n, 0) AS actual_rows",
        "hits / n AS actual_rate",
        "forecast_rate",
    )
