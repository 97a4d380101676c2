"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, fits_broadcast, has_join


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join a large DataFrame to a ``lookup`` with few rows per key, using null-safe equality.

    The lookup is broadcast only if it fits the session's threshold. Otherwise adaptive query
    execution (AQE) splits skewed partitions, which requires the join to have its own shuffle on
    both sides. Null-safe keys never match an aggregation's partitioning, and the rebalance hint
    prevents reuse of the partitioning from an upstream join in the lookup.
    """
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif has_join(lookup):
        lookup = lookup.hint("rebalance", *keys)
    aliases = {key: f"lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(aliases)
    key_condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return df.join(lookup, F.expr(f"{key_condition} AND ({condition})"), how).drop(
        *aliases.values()
    )


def with_group_stats(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put each group in one task."""
    df = checkpoint(df)
    return join_lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_day: str,
    event_day: str,
    max_age_days: int,
) -> DataFrame:
    """Left join each row to its key's latest event as of ``row_day``, up to ``max_age_days`` old.

    ``events`` must have one row per key and day. An event is valid until it is superseded or
    expires, so it overlaps at most two buckets of ``max_age_days + 1`` days. Joining on key and
    bucket leaves each row a few candidate events, of which at most one is valid on its date.
    """
    bucket_days = max_age_days + 1
    next_event_day = F.lead(event_day).over(
        Window.partitionBy(*keys).orderBy(event_day)
    )
    intervals = events.withColumn(
        "holds_until",
        F.least(F.date_add(event_day, max_age_days), F.date_sub(next_event_day, 1)),
    ).selectExpr(
        "*",
        f"explode(sequence(unix_date({event_day}) div {bucket_days},"
        f" unix_date(holds_until) div {bucket_days})) AS period",
    )
    return join_lookup(
        df.selectExpr("*", f"unix_date({row_day}) div {bucket_days} AS period"),
        intervals,
        [*keys, "period"],
        "left",
        f"{row_day} BETWEEN {event_day} AND holds_until",
    ).drop("period", "holds_until")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
