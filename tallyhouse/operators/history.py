"""Rules for merging new rows into history: overwrite by date, deduplication and retention."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import stage
from tallyhouse.functions.dates import subtract_months, timestamp_literal
from tallyhouse.functions.text import ColumnOrName
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import BASE_KEY, RECON_QUANTITIES, RETENTION_MONTHS

# Break ties on ingestion time. Only new rows have an upload time, so they take precedence.
_TIE_BREAKERS = ("modified_at", "file_id", "row_idx", "line_no")


def mark_replaced(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add a ``replaced`` flag, true if any store has incoming rows for the existing row's date."""
    incoming_dates = (
        incoming.select("dt_inventario")
        .dropna()
        .distinct()
        .withColumn("replaced", F.lit(True))
    )
    # Staging gives the dates a known size, so they are broadcast and the history isn't shuffled.
    return join_lookup(
        existing, stage(incoming_dates), ["dt_inventario"], "left"
    ).fillna({"replaced": False})


def get_latest_versions(
    df: DataFrame,
    *agg_exprs: Column,
    only: Sequence[str] | None = None,
    preferring: Column | None = None,
) -> DataFrame:
    """Return the most recently ingested row per base key, treating null timestamps as latest.

    Rows matching the ``preferring`` predicate take precedence over all others.
    """
    tie_breakers = [name for name in _TIE_BREAKERS if name in df.columns]
    order_by = [F.isnull("ingestion_ts"), "ingestion_ts", *tie_breakers]
    order_by = order_by if preferring is None else [preferring, *order_by]
    return latest_per_key(df, BASE_KEY, order_by, *agg_exprs, only=only)


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Return the latest row per key with a ``versions`` count and a quantity conflict flag."""
    quantities = F.struct(*RECON_QUANTITIES)
    return get_latest_versions(
        history,
        F.count("*").alias("versions"),
        (F.min(quantities) != F.max(quantities)).alias("conflicting"),
    )


def is_retained(run_date: date, months: int = RETENTION_MONTHS) -> Column:
    """Check that the inventory date is at most ``months`` before ``run_date``; null if undated."""
    return F.col("dt_inventario") >= F.to_date(
        F.lit(subtract_months(run_date, months).isoformat())
    )


def window_start(
    df: DataFrame, time_column: ColumnOrName, months: int = RETENTION_MONTHS
) -> Column:
    """Return the start date of the retention window as a scalar subquery.

    The window ends at the latest date in the data, so a gap in deliveries doesn't empty the base
    table.
    """
    return df.agg(F.add_months(F.to_date(F.max(time_column)), -months)).scalar()


def filter_recent_months(
    counts: DataFrame, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Filter counts to the retention window ending at the latest count date.

    Intended for results that are read more than once: the cutoff is computed eagerly, so each
    consumer gets a literal filter on the scan.
    """
    (max_date,) = counts.agg(F.to_date(F.max("data_contagem"))).first()
    if max_date is None:
        return counts.limit(0)
    cutoff = datetime.combine(subtract_months(max_date, months), time.min)
    return counts.filter(F.col("data_contagem") >= timestamp_literal(cutoff))
