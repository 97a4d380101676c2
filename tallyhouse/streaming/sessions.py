"""Incrementally sessionize each employee's counts, handling out-of-order data."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cluster import cached
from tallyhouse.functions.measures import is_off
from tallyhouse.functions.text import trim_whitespace
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.records import parse_valid_counts
from tallyhouse.sinks.tables import Days, StoredTable
from tallyhouse.streaming.runner import start

SESSION_GAP_MINUTES = 30

_COUNTER_KEY = ("almox", "colaborador")


def keep_sessions(
    lines: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per work session in ``<output>/sessions``; late rows can merge sessions."""

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        table = StoredTable(counts.sparkSession, f"{output}/sessions", "end_day")
        if not table.exists():
            table.replace(_merge_spans(_aggregate_spans(counts)), batch_id=batch_id)
        elif not table.has_batch(batch_id):
            with cached(_aggregate_spans(counts)) as spans:
                days = _get_affected_days(table, spans)
                table.replace_days(
                    _merge_spans(union_by_name(table.read(days), spans)), days, batch_id
                )

    counts_with_employee = parse_valid_counts(lines).filter("colaborador IS NOT NULL")
    return start(
        counts_with_employee.select(
            "almox",
            trim_whitespace("colaborador").alias("colaborador"),
            "data_contagem",
            "qtd_dif",
        ),
        process_batch,
        output,
        every,
    )


def _get_affected_days(table: StoredTable, spans: DataFrame) -> Days:
    """Return the end days of the new spans and of existing sessions that may merge with them."""
    batch_days = table.days_of(spans)
    if not batch_days:
        return batch_days
    lookback_day = min(batch_days) - timedelta(days=1)
    gap = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    candidate_sessions = table.read(
        {day for day in table.days() - batch_days if day >= lookback_day}
    ).selectExpr(
        "*",
        f"explode(sequence(date(session_start - {gap}), date(session_end + {gap}))) AS day",
    )
    batch_keys = spans.selectExpr(*_COUNTER_KEY, "end_day AS day")
    cross_day_sessions = candidate_sessions.filter("day != end_day")
    return batch_days | table.days_of(
        join_lookup(cross_day_sessions, batch_keys, [*_COUNTER_KEY, "day"], "left_semi")
    )


def _aggregate_spans(counts: DataFrame) -> DataFrame:
    """Pre-aggregate counts into one span per warehouse, employee and time bucket.

    Buckets are as long as the session gap, so counts in a bucket always share a session. This
    bounds the rows per employee by the number of buckets, regardless of count volume.
    """
    time_bucket = (
        f"(hour(data_contagem) * 60 + minute(data_contagem)) div {SESSION_GAP_MINUTES}"
    )
    return (
        counts.groupBy(
            *_COUNTER_KEY,
            F.to_date("data_contagem").alias("end_day"),
            F.expr(f"{time_bucket} AS stretch"),
        )
        .agg(
            F.min("data_contagem").alias("session_start"),
            F.max("data_contagem").alias("session_end"),
            F.count("*").alias("row_count"),
            F.count_if(is_off()).alias("off_rows"),
        )
        .drop("stretch")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most one session gap apart, per warehouse and employee."""
    window = Window.partitionBy(*_COUNTER_KEY).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        spans.withColumn(
            "is_after_break", F.col("session_start") > max_previous_end + gap
        )
        .withColumn("breaks", F.count_if("is_after_break").over(window))
        .groupBy(*_COUNTER_KEY, "breaks")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("off_rows").alias("off_rows"),
            F.max("end_day").alias("end_day"),
        )
        .drop("breaks")
    )
