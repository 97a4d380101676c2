"""Streaming jobs that ingest and log incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cluster import cached, run_concurrently, temporary_stages
from tallyhouse.formats import xml_spreadsheet
from tallyhouse.operators.headers import detect_headers, promote_headers
from tallyhouse.operators.joins import join_lookup, union_by_name
from tallyhouse.operators.records import parse_count_lines
from tallyhouse.reports.files import daily_upload_stats
from tallyhouse.schemas import COUNT_COLUMNS
from tallyhouse.sinks.tables import StoredTable
from tallyhouse.sources.folders import UPLOAD_COLUMNS, FolderSource
from tallyhouse.sources.workbooks import decode, select_grid_rows, get_file_outcomes
from tallyhouse.streaming.runner import start


def keep_arrivals(
    listing: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain upload statistics per folder and day in ``<output>/arrivals``."""

    def process_batch(daily_stats: DataFrame, _: int) -> None:
        StoredTable(daily_stats.sparkSession, f"{output}/arrivals").replace(daily_stats)

    return start(
        daily_upload_stats(listing), process_batch, output, every, mode="complete"
    )


def load_legacy_exports(
    contents: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Append counts from incoming ``.xls`` exports to ``<output>/counts``.

    Every file is logged in ``<output>/files``. Invalid files are logged without failing the stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode(batch, xml_spreadsheet.read_rows)) as decoded:
            _append_batch(*_build_counts_and_log(decoded), output, batch_id)

    return start(contents, process_batch, output, every)


def watch_legacy_folder(
    spark: SparkSession, path: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Poll a folder and write the same tables as ``load_legacy_exports``, also logging file paths.

    Spark's file source skips empty and hidden files, so each trigger lists the folder on the
    executors. Successfully loaded files are never reread. Other files are retried when their size
    or modification time changes, adding another log row. Decoded cells are staged in
    ``<output>/last_batch`` so that a batch replayed after a restart has the same content, even if
    the folder has changed.
    """

    def process_batch(_: DataFrame, batch_id: int) -> None:
        staging_table, log_table = (
            StoredTable(spark, f"{output}/{name}") for name in ("last_batch", "files")
        )
        if not staging_table.has_batch(batch_id):
            with temporary_stages(spark) as materialize:
                source = FolderSource(spark, path, keep=materialize)
                pending_uploads = materialize(
                    _filter_pending_uploads(source.uploads("xls"), log_table)
                )
                if pending_uploads.isEmpty():
                    return
                decoded = decode(
                    source.contents_of(pending_uploads), xml_spreadsheet.read_rows
                )
                staging_table.rebuild(
                    union_by_name(decoded, pending_uploads), batch_id=batch_id
                )
        uploads = (
            staging_table.read()
            .filter("path IS NOT NULL")
            .select("file_id", *UPLOAD_COLUMNS)
        )
        counts, load_log = _build_counts_and_log(
            staging_table.read().filter("path IS NULL").drop(*UPLOAD_COLUMNS)
        )
        _append_batch(
            counts, join_lookup(load_log, uploads, ["file_id"]), output, batch_id
        )

    trigger_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return start(trigger_stream, process_batch, output, every)


def _filter_pending_uploads(uploads: DataFrame, log_table: StoredTable) -> DataFrame:
    if not log_table.exists():
        return uploads
    previous_attempts = log_table.read().selectExpr(
        "file_id", "status", "size AS tried_size", "modified AS tried_modified"
    )
    skip_condition = (
        "status = 'loaded' OR (size = tried_size AND modified <=> tried_modified)"
    )
    return join_lookup(
        uploads, previous_attempts, ["file_id"], "left_anti", skip_condition
    )


def _build_counts_and_log(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = detect_headers(select_grid_rows(decoded))
    counts = parse_count_lines(
        promote_headers(select_grid_rows(decoded), headers, COUNT_COLUMNS)
    )
    return counts.filter("data_contagem IS NOT NULL"), _build_load_log(
        get_file_outcomes(decoded), headers, counts
    )


def _append_batch(
    counts: DataFrame, load_log: DataFrame, output: str, batch_id: int
) -> None:
    spark = counts.sparkSession
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/counts").append(counts, batch_id),
        lambda: StoredTable(spark, f"{output}/files").append(load_log, batch_id),
    )


def _build_load_log(
    outcomes: DataFrame, headers: DataFrame, counts: DataFrame
) -> DataFrame:
    status_expr = """
        CASE
            WHEN count(error) > 0 THEN 'unreadable'
            WHEN count(header_row) = 0 THEN 'no_header'
            ELSE 'loaded'
        END AS status"""
    return (
        union_by_name(outcomes, headers, counts)
        .groupBy("file_id")
        .agg(
            F.expr(status_expr),
            F.count("row_idx").alias("data_rows"),
            F.count("data_contagem").alias("loaded_rows"),
            F.min("data_contagem").alias("first_count"),
            F.max("data_contagem").alias("last_count"),
            F.max("error").alias("error"),
        )
    )
