"""Row numbers and running sums over groups that are too large for one window partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint
from tallyhouse.functions.text import ColumnOrName
from tallyhouse.operators.joins import join_lookup


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's per-group running sum as ``<name>`` and its total as ``<name>_total``.

    ``order_by`` must be unique within a group. Rows are range-partitioned and summed within each
    partition, then offset by the subtotals of preceding partitions. Only a group's subtotals, one
    per partition, are shuffled to a single task.
    """
    # Range bounds are sampled, so checkpoint to give both branches below the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"range_no": F.spark_partition_id(), **measures}
        )
    )
    range_key = [*keys, "range_no"]
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(*range_key).agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"{name}_offset")
            for name in measures
        ),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total")
            for name in measures
        ),
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_sums = partitioned.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    return (
        join_lookup(partial_sums, offsets, range_key)
        .withColumns(
            {name: F.expr(f"{name} + coalesce({name}_offset, 0)") for name in measures}
        )
        .drop("range_no", *(f"{name}_offset" for name in measures))
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Add 1-based row numbers within groups of any size."""
    return with_running_sums(df, keys, order_by, {output_column: F.lit(1)}).drop(
        f"{output_column}_total"
    )
