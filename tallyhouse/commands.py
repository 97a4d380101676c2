"""Job entry points: each takes paths and options and returns a run summary."""

import inspect
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.formats import xlsx, xml_spreadsheet
from tallyhouse.functions.numbers import comma_number, local_number, plain_number
from tallyhouse.operators.listing import UPLOAD_ORDER
from tallyhouse.plans import (
    accounting,
    consolidation,
    ingestion,
    legacy,
    quarantine,
    recon_sheets,
    refresh,
    unpacking,
    versions,
)
from tallyhouse.plans import history as stored_history
from tallyhouse.plans.release import release
from tallyhouse.plans.replay import replay
from tallyhouse.queries.catalog import get_queries
from tallyhouse.reports.files import classify
from tallyhouse.sinks.publish import create_table_view
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.sources.folders import FolderSource
from tallyhouse.sources.landed import LandedTables
from tallyhouse.streaming import alerts, counts, intake, recon, sessions

NUMBER_PARSERS = {"plain": plain_number, "comma": comma_number, "local": local_number}
SHEET_READERS = {"xls": xml_spreadsheet.read_rows, "xlsx": xlsx.read_rows}

# Maps each streaming job name to its start function and landed source tables.
STREAMS = {
    "count-base": (counts.keep_count_base, "count_lines"),
    "daily-accuracy": (counts.keep_daily_accuracy, "count_lines"),
    "distinct-counts": (counts.keep_distinct_counts, "count_lines"),
    "slot-alerts": (alerts.keep_slot_alerts, "count_lines"),
    "sessions": (sessions.keep_sessions, "count_lines"),
    "recon-upsert": (recon.keep_upserted, "recon_lines", "folder_files"),
    "latest-delivery": (recon.keep_latest_deliveries, "recon_lines", "folder_files"),
    "delivery-ledger": (recon.keep_delivery_ledger, "recon_lines", "folder_files"),
    "legacy-intake": (intake.load_legacy_exports, "legacy_workbooks"),
    "arrivals": (intake.keep_arrivals, "folder_files"),
}


def _open_source(
    spark: SparkSession, source: str, landed: bool
) -> FolderSource | LandedTables:
    return LandedTables(spark, source) if landed else FolderSource(spark, source)


def _count_files_by(files_df: DataFrame, group_col: str = "status") -> dict[str, int]:
    return dict(sorted(files_df.groupBy(group_col).count().collect()))


def _preview(df: DataFrame, rows: int) -> list[dict]:
    return [row.asDict() for row in df.take(rows)]


def list_files(spark: SparkSession, source: str, landed: bool, rows: int) -> dict:
    """Count files by reader type and preview the earliest uploads without reading their contents."""
    files_df = _open_source(spark, source, landed).files()
    earliest_df = classify(files_df.orderBy(*UPLOAD_ORDER).limit(rows))
    return {
        "files": _count_files_by(classify(files_df), "kind"),
        "first": _preview(earliest_df, rows),
    }


def unpack(spark: SparkSession, source: str, extension: str, output: str) -> dict:
    """Extract and store cell grids from a folder's workbooks, and record unreadable files."""
    contents_df = FolderSource(spark, source).contents(extension)
    grids_df, errors_df = unpacking.unpack(
        contents_df, SHEET_READERS[extension], output
    )
    return {"rows": grids_df.count(), "unreadable_files": errors_df.count()}


def ingest(spark: SparkSession, source: str, landed: bool, output: str) -> dict:
    """Union a folder's count sheets into one raw table."""
    delivery = _open_source(spark, source, landed).count_sheets()
    result = ingestion.ingest(delivery, output)
    return {
        "files": _count_files_by(result.files),
        "rows": result.rows.count(),
        "filled_cells": dict(
            result.shape.select("column_name", "filled_cells").collect()
        ),
    }


def consolidate(
    spark: SparkSession,
    source: str,
    landed: bool,
    output: str,
    published: str | None,
    run_time: datetime,
    months: int,
    fail_fast: bool,
    xlsx_only: bool,
) -> dict:
    """Build the typed count base table from count sheets, export it as CSV and publish it."""
    data_source = _open_source(spark, source, landed)
    delivery = (
        data_source.converted_sheets() if xlsx_only else data_source.count_sheets()
    )
    result = consolidation.consolidate(
        delivery,
        output,
        run_time=run_time,
        published_path=published,
        months=months,
        fail_fast=fail_fast,
    )
    return {"files": _count_files_by(result.files), **result.audit}


def release_counts(
    spark: SparkSession,
    source: str,
    landed: bool,
    output: str,
    published: str | None,
    run_time: datetime,
    months: int,
) -> dict:
    """Export and publish counts from the online sheets uploaded as of the run time."""
    log_df = release(
        _open_source(spark, source, landed).count_sheets(),
        f"{output}/counts_csv",
        published or f"{output}/published",
        run_time=run_time,
        months=months,
    )
    return {"rows": dict(sorted(log_df.groupBy("target").sum("row_count").collect()))}


def backfill(
    spark: SparkSession,
    source: str,
    landed: bool,
    output: str,
    months: int,
    fail_fast: bool,
) -> dict:
    """Backfill the typed count base table directly from legacy .xls exports."""
    delivery = _open_source(spark, source, landed).legacy_sheets()
    result = consolidation.backfill(
        delivery, output, months=months, fail_fast=fail_fast
    )
    return {"files": _count_files_by(result.files), **result.audit}


def convert(spark: SparkSession, source: str, landed: bool, output: str) -> dict:
    """Convert legacy .xls exports to XLSX workbooks, keeping a raw copy of each."""
    files_df, contents_df = _open_source(spark, source, landed).legacy_exports()
    return legacy.convert(files_df, contents_df, output).totals


def land(spark: SparkSession, source: str, landed: bool, output: str) -> dict:
    """Land a raw copy of each legacy .xls export and write a manifest."""
    return {
        "files": legacy.land_raw_files(
            *_open_source(spark, source, landed).legacy_exports(), output
        ).count()
    }


def load_recon(
    spark: SparkSession,
    source: str,
    landed: bool,
    output: str,
    run_time: datetime,
    numbers: str,
) -> dict:
    """Parse the daily reconciliation workbooks into typed rows without modifying the history."""
    result = recon_sheets.load_sheets(
        _open_source(spark, source, landed).recon_sheets(),
        output,
        run_time=run_time,
        number_rule=NUMBER_PARSERS[numbers],
    )
    return {"files": _count_files_by(result.files), "rows": result.rows.count()}


def refresh_base(
    spark: SparkSession,
    source: str,
    landed: bool,
    history: str,
    destination: str,
    published: str | None,
    run_time: datetime,
    months: int,
    numbers: str,
    ignore_unreadable: bool,
) -> dict:
    """Refresh the rolling base table from the daily workbooks, overwriting each day they cover."""
    return refresh.refresh(
        _open_source(spark, source, landed).recon_sheets(),
        stored_history.load_history(
            spark, history, ignore_unreadable=ignore_unreadable
        ),
        stored_history.Destination(
            history, published, publish=destination == "published"
        ),
        run_time=run_time,
        months=months,
        number_rule=NUMBER_PARSERS[numbers],
    ).summary


def upsert_base(
    spark: SparkSession,
    source: str,
    landed: bool,
    history: str,
    destination: str,
    published: str | None,
    run_time: datetime,
    months: int,
) -> dict:
    """Upsert the ISO-dated sheets into the rolling base table by key."""
    return refresh.upsert(
        _open_source(spark, source, landed).iso_sheets(),
        stored_history.load_history(spark, history),
        stored_history.Destination(
            history, published, publish=destination == "published"
        ),
        run_time=run_time,
        months=months,
    ).summary


def import_history(
    spark: SparkSession, source: str, landed: bool, history: str
) -> dict:
    """Import CSV exports of the base table as the stored history."""
    exports = _open_source(spark, source, landed).history_exports()
    history_df, rejected_df = stored_history.import_exports(exports, history)
    return {"rows": history_df.count(), "rejected_files": rejected_df.count()}


def replace_days(spark: SparkSession, source: str, history: str) -> dict:
    """Overwrite redelivered days in the stored history with the landed reconciliation records."""
    table = stored_history.open_history(spark, history)
    result_df = stored_history.replace_days(
        table, LandedTables(spark, source).dated_recon_rows()
    )
    return {"rows": result_df.count()}


def replay_history(spark: SparkSession, source: str, history: str, months: int) -> dict:
    """Rebuild the stored history from all landed reconciliation records."""
    runs_df = replay(LandedTables(spark, source).dated_recon_rows(), history, months)
    totals_df = runs_df.selectExpr(
        "count(*) AS runs", "max_by(base_rows, run_day) AS rows"
    )
    return totals_df.first().asDict()


def version_base(spark: SparkSession, source: str, table: str) -> dict:
    """Merge the landed reconciliation runs into the versioned base table."""
    versions_df = versions.merge_runs(
        LandedTables(spark, source).dated_recon_rows(), table
    )
    return {"versions": versions_df.count()}


def base_as_of(spark: SparkSession, table: str, day: date, output: str) -> dict:
    """Write a snapshot of the versioned base table as of the given day."""
    snapshot_table = StoredTable(spark, output).replace(
        versions.base_as_of(spark, table, day)
    )
    return {"rows": snapshot_table.read().count(), "location": snapshot_table.location}


def compact_history(spark: SparkSession, history: str) -> dict:
    """Deduplicate the stored history, keeping the latest row per key."""
    _, n_removed = stored_history.compact(stored_history.open_history(spark, history))
    return {"removed_rows": n_removed}


def expire_history(
    spark: SparkSession, history: str, run_time: datetime, months: int
) -> dict:
    """Delete history rows that have no date or fall outside the retention period."""
    table = stored_history.open_history(spark, history)
    stats_df = stored_history.expire(table, run_time.date(), months)
    totals_df = stats_df.selectExpr(
        "sum(kept_rows) AS kept_rows", "sum(expired_rows) AS expired_rows"
    )
    return totals_df.first().asDict()


def post_adjustments(spark: SparkSession, source: str, output: str) -> dict:
    """Write journal entries for the stock gains and losses in the landed counts."""
    tables = LandedTables(spark, source)
    journal_df = accounting.post_adjustments(tables.counts(), tables.history(), output)
    totals_df = journal_df.selectExpr(
        "count(*) AS entries", "count_if(price_day IS NULL) AS unvalued"
    )
    return totals_df.first().asDict()


def close_months(
    spark: SparkSession, source: str, table: str, first_month: date, n_months: int
) -> dict:
    """Run the month-end close on the landed history and store each month's remaining open items."""
    history_df = LandedTables(spark, source).history()
    closing_df = accounting.close_months(history_df, first_month, n_months, table)
    open_item_counts = closing_df.groupBy("month_start").sum("closing_items").collect()
    return {
        "open_items": {
            str(month): n_items for month, n_items in sorted(open_item_counts)
        }
    }


def quarantine_counts(spark: SparkSession, source: str, output: str) -> dict:
    """Split the landed count records into valid and quarantined records."""
    return quarantine.quarantine(
        LandedTables(spark, source).read("count_lines"), output
    ).totals


def stream(
    spark: SparkSession, job: str, source: str, output: str, every: str | None
) -> dict:
    """Incrementally update a table from newly landed files, resuming from the last checkpoint."""
    start_query, *tables = STREAMS[job]
    start_query(
        *LandedTables(spark, source).streams(*tables), output, every=every
    ).awaitTermination()
    return {"output": output}


def watch_legacy(
    spark: SparkSession, source: str, output: str, every: str | None
) -> dict:
    """Load counts from legacy .xls exports as they arrive in a folder."""
    intake.watch_legacy_folder(spark, source, output, every=every).awaitTermination()
    return {"output": output}


def query(
    spark: SparkSession, name: str, source: str, output: str, run_time: datetime
) -> dict:
    """Run a predefined query on landed tables and store its result and any side outputs."""
    query_fn = get_queries()[name]
    options = {"output": f"{output}/job", "run_time": run_time}
    accepted_params = options.keys() & inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark, source, **{key: options[key] for key in accepted_params}
    )
    table = StoredTable(spark, f"{output}/result").replace(result_df)
    return {"rows": table.read().count(), "location": table.location}


def show(spark: SparkSession, table: str, rows: int) -> dict:
    """Show a stored table's first rows and its data location for external readers."""
    stored_table = StoredTable(spark, table)
    preview = _preview(stored_table.read(), rows)
    return {
        "first": preview,
        "location": stored_table.location,
        "encoding": stored_table.encoding,
    }


def repack(spark: SparkSession, table: str) -> dict:
    """Compact the small files that a streaming table accumulates with each micro-batch."""
    stored_table = StoredTable(spark, table)
    return {
        "rows": stored_table.replace(stored_table.read().hint("rebalance"))
        .read()
        .count()
    }


def expose(spark: SparkSession, table: str, view: str) -> dict:
    """Register a Parquet table in the catalog as a view that reflects subsequent runs."""
    create_table_view(StoredTable(spark, table), view)
    return {"view": view}


COMMANDS = (
    list_files,
    unpack,
    ingest,
    consolidate,
    release_counts,
    backfill,
    convert,
    land,
    load_recon,
    refresh_base,
    upsert_base,
    import_history,
    replace_days,
    replay_history,
    version_base,
    base_as_of,
    compact_history,
    expire_history,
    post_adjustments,
    close_months,
    quarantine_counts,
    stream,
    watch_legacy,
    query,
    show,
    repack,
    expose,
)
