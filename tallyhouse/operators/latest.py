"""Keep-latest deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *agg_exprs: Column,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus its group's ``agg_exprs``.

    Nulls compare equal. Partial aggregation means a hot key shuffles only one row per task. The
    whole row is shuffled unless ``only`` selects a subset of columns to return.
    """
    output_columns = df.columns if only is None else only
    value_columns = [name for name in output_columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest")
    aggregated = df.groupBy(*keys).agg(latest, *agg_exprs)
    projection = [name if name in keys else f"latest.{name}" for name in output_columns]
    return aggregated.select(*projection, *aggregated.columns[len(keys) + 1 :])
