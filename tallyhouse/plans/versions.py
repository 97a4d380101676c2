"""Track row versions of the rolling base (SCD Type 2) to support point-in-time reads.

A run corresponds to one upload day. It overwrites the inventory dates that it delivers, so a row is
valid until the next run that delivers its date. A version is a contiguous sequence of such rows
with the same key and quantities.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import temporary_stages
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.schemas import BASE_KEY, DELIVERY_ORDER, RECON_QUANTITIES
from tallyhouse.sinks.tables import StoredTable

_DAY_COLUMN = "dt_inventario"


def merge_runs(delivered_df: DataFrame, path: str) -> DataFrame:
    """Merge complete runs into the version table at ``path`` and return all versions.

    Runs before an inventory date's last recorded change are treated as already processed, so the
    result is the same whether ``delivered_df`` contains all runs so far or only the latest.
    """
    table = StoredTable(delivered_df.sparkSession, path, _DAY_COLUMN)
    dedup_key = (*BASE_KEY, "valid_from")
    dated_rows = delivered_df.selectExpr("*", "date(modified_at) AS valid_from").dropna(
        subset="valid_from"
    )
    with temporary_stages(table.spark) as materialize:
        rows = materialize(
            latest_per_key(
                dated_rows, dedup_key, DELIVERY_ORDER, only=dedup_key + RECON_QUANTITIES
            )
        )
        runs = rows.select(_DAY_COLUMN, "valid_from").distinct()
        if not table.exists():
            return table.replace(
                _merge_adjacent_periods(_with_valid_to(rows, runs))
            ).read()

        last_change = F.max(F.greatest("valid_from", "valid_to")).alias("last_change")
        watermarks = (
            table.read(table.days_of(runs)).groupBy(_DAY_COLUMN).agg(last_change)
        )
        runs = materialize(
            join_lookup(
                runs, watermarks, [_DAY_COLUMN], "left_anti", "valid_from < last_change"
            )
        )
        resume_dates = runs.groupBy(_DAY_COLUMN).agg(
            F.min("valid_from").alias("resumed")
        )
        prior_versions = join_lookup(
            table.read(table.days_of(runs)),
            resume_dates,
            [_DAY_COLUMN],
            condition="valid_from < resumed",
        ).selectExpr(*rows.columns, "least(valid_to, resumed) AS valid_to")
        return table.replace_days(
            _merge_adjacent_periods(
                union_by_name(prior_versions, _with_valid_to(rows, runs))
            )
        ).read()


def base_as_of(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Return a snapshot of the base after all runs up to and including ``day``."""
    versions = StoredTable(spark, path).read()
    is_valid = (
        f"valid_from <= DATE '{day}' AND (valid_to IS NULL OR valid_to > DATE '{day}')"
    )
    return versions.filter(is_valid).select(*BASE_KEY, *RECON_QUANTITIES)


def _with_valid_to(df: DataFrame, runs: DataFrame) -> DataFrame:
    next_run = F.lead("valid_from").over(
        Window.partitionBy(_DAY_COLUMN).orderBy("valid_from")
    )
    return join_lookup(
        df, runs.withColumn("valid_to", next_run), [_DAY_COLUMN, "valid_from"]
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge each key's adjacent periods that have equal quantities.

    Assumes at most one period per key per day.
    """
    key_window = Window.partitionBy(*BASE_KEY).orderBy("valid_from")
    extends_previous = (
        F.lag(F.struct("valid_to", *RECON_QUANTITIES))
        .over(key_window)
        .eqNullSafe(F.struct(F.col("valid_from").alias("valid_to"), *RECON_QUANTITIES))
    )
    is_next_adjacent = F.lead("valid_from").over(key_window) == F.col("valid_to")
    ended_by = F.when(is_next_adjacent, "changed").when(
        F.isnotnull("valid_to"), "removed"
    )
    return (
        periods.withColumns({"is_first": ~extends_previous, "ended_by": ended_by})
        .withColumn("version_no", F.count_if("is_first").over(key_window).cast("int"))
        .groupBy(*BASE_KEY, "version_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            *(
                F.max_by(name, "valid_from").alias(name)
                for name in ("valid_to", "ended_by", *RECON_QUANTITIES)
            ),
        )
    )
