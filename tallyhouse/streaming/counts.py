"""Streaming jobs that incrementally update tables from count records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cluster import cached, run_concurrently
from tallyhouse.functions.dates import count_time, subtract_months
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.records import parse_valid_counts
from tallyhouse.reports.counts import daily_accuracy
from tallyhouse.schemas import COUNT_QUANTITIES, RETENTION_MONTHS, SLOT_KEY
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.streaming.runner import start

# Columns that identify a physical count, regardless of its source file or formatting.
COUNT_DEDUP_KEY = (*SLOT_KEY, "colaborador", "data_contagem", *COUNT_QUANTITIES)


def keep_count_base(
    lines: DataFrame,
    output: str,
    *,
    months: int = RETENTION_MONTHS,
    every: str | None = None,
) -> StreamingQuery:
    """Stream parsed counts to ``<output>/counts`` and undated raw rows to ``<output>/undated``.

    Each micro-batch is appended, then partitions outside the retention window, measured from the
    latest count, are dropped. Existing rows are never rewritten.
    """

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch.sparkSession, f"{output}/counts", "count_day")
        existing_days = table.days()
        counts = parse_valid_counts(batch)
        latest_day = max(existing_days | table.days_of(counts), default=None)
        retention_cutoff = latest_day and subtract_months(latest_day, months)
        table.append(
            counts.filter(F.col("count_day") >= F.lit(retention_cutoff)), batch_id
        )
        if expired_days := {day for day in existing_days if day < retention_cutoff}:
            table.drop_days(expired_days)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        undated_table = StoredTable(batch.sparkSession, f"{output}/undated")
        run_concurrently(
            batch.sparkSession,
            lambda: append_counts(batch, batch_id),
            lambda: undated_table.append(
                batch.filter(F.isnull(count_time("data_contagem"))), batch_id
            ),
        )

    return start(lines, process_batch, output, every)


def keep_daily_accuracy(
    lines: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert daily warehouse accuracy into ``<output>/accuracy``; late rows update past days."""

    def get_latest_metrics(metrics: DataFrame) -> DataFrame:
        # A day's row count only increases, so the version with the most rows is the latest.
        return latest_per_key(metrics, ["almox", "count_day"], ["row_count"])

    def process_batch(updates: DataFrame, _: int) -> None:
        table = StoredTable(updates.sparkSession, f"{output}/accuracy", "count_day")
        table.merge(updates, get_latest_metrics)

    return start(
        daily_accuracy(parse_valid_counts(lines)),
        process_batch,
        output,
        every,
        mode="update",
    )


def keep_distinct_counts(
    lines: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated counts to ``<output>/counts``, no matter how late duplicates arrive.

    The output table serves as the deduplication state: each micro-batch is anti-joined against
    only the partitions for the days it contains.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch.sparkSession, f"{output}/counts", "count_day")
        if not table.exists():
            table.append(batch.distinct(), batch_id)
            return
        with cached(batch.distinct()) as counts:
            existing_counts = table.read(table.days_of(counts))
            table.append(
                join_lookup(counts, existing_counts, counts.columns, "left_anti"),
                batch_id,
            )

    normalized_counts = parse_valid_counts(lines).withColumn(
        "colaborador", trim_whitespace("colaborador")
    )
    return start(
        normalized_counts.select(*COUNT_DEDUP_KEY, "count_day"),
        process_batch,
        output,
        every,
    )
