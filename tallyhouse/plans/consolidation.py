"""Consolidate a folder of count sheets into a typed base table covering twelve months."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, run_concurrently
from tallyhouse.errors import RejectedFileError
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.headers import column_names
from tallyhouse.operators.history import window_start
from tallyhouse.operators.records import parse_count_lines
from tallyhouse.plans.ingestion import file_outcomes, union_sheets, workbook_headers
from tallyhouse.reports.sheets import structure_check
from tallyhouse.schemas import COUNT_COLUMNS, RETENTION_MONTHS, ROW_ID
from tallyhouse.sinks.publish import export_and_publish
from tallyhouse.sinks.tables import StoredTable, save
from tallyhouse.sources.delivery import Delivery

logger = logging.getLogger(__name__)

# Sheet columns always present in the base table. Others are included only if they contain data.
SHEET_COLUMNS = (*COUNT_COLUMNS, "qtd_erp", "valor_dif")
COUNT_BASE_COLUMNS = (*ROW_ID, *SHEET_COLUMNS, "data_contagem_raw")


@dataclass(frozen=True)
class ConsolidationResult:
    """The typed base table, per-file outcomes, structure report and row audit of a run."""

    base: DataFrame
    files: DataFrame
    structure: DataFrame
    audit: dict


def consolidate(
    delivery: Delivery,
    output_dir: str,
    *,
    run_time: datetime,
    published_path: str | None = None,
    months: int = RETENTION_MONTHS,
    fail_fast: bool = False,
) -> ConsolidationResult:
    """Build the base table, export it to ``<output_dir>/counts_csv`` and publish it.

    The dashboard table at ``published_path`` (default ``<output_dir>/published``) is updated only
    after the export succeeds. An empty base table overwrites neither output. With ``fail_fast``,
    an unreadable or headerless workbook aborts the run before either is written; otherwise such
    files are only logged in ``<output_dir>/files``.
    """
    published_path = (
        f"{output_dir}/published" if published_path is None else published_path
    )
    return _run_consolidation(
        delivery,
        output_dir,
        months,
        fail_fast,
        lambda base: export_and_publish(
            base, f"{output_dir}/counts_csv", published_path, run_time
        ),
    )


def backfill(
    delivery: Delivery,
    output_dir: str,
    *,
    months: int = RETENTION_MONTHS,
    fail_fast: bool = False,
) -> ConsolidationResult:
    """Build the typed base table and write it to ``<output_dir>/counts``, overwriting on rerun."""
    return _run_consolidation(
        delivery,
        output_dir,
        months,
        fail_fast,
        lambda base: save(base, f"{output_dir}/counts"),
    )


def _run_consolidation(
    delivery: Delivery, output_dir: str, months: int, fail_fast: bool, write: Callable
) -> ConsolidationResult:
    """Build the base table, save the structure, file and audit reports, then call ``write`` on it.

    Sheets are parsed once into ``<output_dir>/typed_rows``, including rows that are later dropped.
    One pass over that table yields the file log, audit, retention window and all-null columns.
    """
    spark = delivery.files.sparkSession
    headers = checkpoint(workbook_headers(delivery))
    raw_rows = union_sheets(delivery, headers, column_names(headers, SHEET_COLUMNS))
    typed_rows, structure = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output_dir}/typed_rows")
        .rebuild(parse_count_lines(raw_rows))
        .read(),
        lambda: _check_structure(headers, f"{output_dir}/structure"),
    )
    extra_columns = [
        name for name in typed_rows.columns if name not in COUNT_BASE_COLUMNS
    ]
    daily_stats = day_statistics(typed_rows, extra_columns)
    outcomes = file_outcomes(delivery, headers, daily_stats)
    if fail_fast and (
        rejected_file := outcomes.filter(
            "status IN ('unreadable', 'no_header')"
        ).first()
    ):
        raise RejectedFileError(
            f"{rejected_file.file_name}: {rejected_file.error or 'no header found'}"
        )

    files, audit, populated_columns = run_concurrently(
        spark,
        lambda: save(outcomes, f"{output_dir}/files"),
        lambda: save(build_row_audit(daily_stats, months), f"{output_dir}/audit")
        .first()
        .asDict(),
        lambda: daily_stats.select(F.explode("filled_columns")).distinct().collect(),
    )
    logger.info("row audit: %s", audit)
    base = typed_rows.drop(
        *set(extra_columns).difference(name for (name,) in populated_columns)
    )
    if audit["data_min"] is None:
        base = base.limit(0)
    else:
        base = base.filter(
            F.col("data_contagem") >= timestamp_literal(audit["data_min"])
        )
    write(base)
    return ConsolidationResult(base, files, structure, audit)


def _check_structure(headers: DataFrame, path: str) -> DataFrame:
    structure = save(structure_check(headers), path)
    if nonconforming_count := structure.filter("NOT conforms").count():
        logger.warning(
            "workbooks with an unusual structure: %d; see %s", nonconforming_count, path
        )
    return structure


def day_statistics(
    typed_rows: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, timestamp range and populated extra columns per file and count day."""
    populated_exprs = ", ".join(
        f"if(count(`{name}`) > 0, '{name}', null)" for name in extra_columns
    )
    return checkpoint(
        typed_rows.groupBy(
            "file_id", F.to_date("data_contagem").alias("count_day")
        ).agg(
            F.count("*").alias("row_count"),
            F.min("data_contagem").alias("first_count"),
            F.max("data_contagem").alias("last_count"),
            F.expr(
                f"array_compact(cast(array({populated_exprs}) AS array<string>)) AS filled_columns"
            ),
        )
    )


def build_row_audit(
    daily_stats: DataFrame, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Aggregate ``day_statistics`` into one audit row of undated, expired and retained counts."""
    in_window = F.col("count_day") >= window_start(daily_stats, "count_day", months)
    return daily_stats.withColumn("kept", in_window).selectExpr(
        "count(DISTINCT file_id) AS arquivos_lidos",
        "coalesce(sum(row_count), 0) AS linhas_iniciais",
        "coalesce(sum(row_count), 0) AS apos_normalizacao",
        "coalesce(sum(row_count) FILTER (WHERE count_day IS NULL), 0) AS removidas_data_invalida",
        "coalesce(sum(row_count) FILTER (WHERE NOT kept), 0) AS removidas_fora_janela",
        "coalesce(sum(row_count) FILTER (WHERE kept), 0) AS linhas_finais",
        "min(first_count) FILTER (WHERE kept) AS data_min",
        "max(last_count) AS data_max",
    )
