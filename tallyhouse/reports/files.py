"""Reports on source files and their upload metadata."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.files import (
    detect_file_format,
    is_legacy_xls,
    has_xlsx_mime_type,
    extract_iso_date,
    short_day,
    store,
)
from tallyhouse.functions.text import row_digest
from tallyhouse.operators.joins import join_lookup, with_group_stats
from tallyhouse.operators.listing import UPLOAD_ORDER
from tallyhouse.schemas import COUNT_COLUMNS

PREVIEW_FILES = 5


def classify(files: DataFrame) -> DataFrame:
    """Classify each file by format to show which readers accept it."""
    return files.select(
        "file_id",
        "folder",
        "file_name",
        detect_file_format().alias("kind"),
        is_legacy_xls().alias("is_legacy"),
        has_xlsx_mime_type().alias("xlsx_typed"),
    )


def earliest_uploads(files: DataFrame, limit: int = PREVIEW_FILES) -> DataFrame:
    """Return the first ``limit`` uploads in each folder."""
    upload_rank = F.row_number().over(
        Window.partitionBy("folder").orderBy(*UPLOAD_ORDER)
    )
    ranked = files.select(
        "folder", upload_rank.alias("place"), "file_id", "file_name", "modified_at"
    )
    return ranked.filter(F.col("place") <= limit)


def batch_bounds(batched_files: DataFrame) -> DataFrame:
    """Return the file count and the first and last upload of each batch."""
    sort_key = F.struct(*UPLOAD_ORDER)
    return batched_files.groupBy("folder", "batch_no").agg(
        F.count("*").alias("files"),
        F.min_by("file_id", sort_key).alias("first_file_id"),
        F.max_by("file_id", sort_key).alias("last_file_id"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )


def parse_file_names(files: DataFrame, run_date: date) -> DataFrame:
    """Parse date and store under both naming schemes, defaulting missing dates to ``run_date``."""
    default_date = F.to_date(F.lit(run_date.isoformat()))
    return files.select(
        "file_id",
        F.coalesce(short_day(), default_date).alias("short_day"),
        F.isnull(short_day()).alias("short_fallback"),
        extract_iso_date(if_absent=default_date).alias("iso_day"),
        store().alias("loja"),
        store(any_case=False).alias("strict_loja"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that contain the same rows as another file, ignoring row order.

    A file's fingerprint is the sum of its 128-bit row digests. Sums are order-independent, reflect
    duplicate rows and support partial aggregation, so file contents are never shuffled or collected.
    """
    fingerprints = (
        lines.select("file_id", *row_digest(COUNT_COLUMNS))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("sum(cast(digest_a AS decimal(28, 0))) AS sum_a"),
            F.expr("sum(cast(digest_b AS decimal(28, 0))) AS sum_b"),
        )
    )
    with_copy_counts = with_group_stats(
        fingerprints,
        ["row_count", "sum_a", "sum_b"],
        F.min("file_id").alias("first_file_id"),
        F.count("*").alias("copies"),
    )
    return with_copy_counts.filter("copies > 1").select(
        "file_id", "first_file_id", "copies", "row_count"
    )


def row_lags(counts: DataFrame, files: DataFrame) -> DataFrame:
    """Compare count and upload dates with the date in each file name, skipping undated files."""
    file_dates = files.select(
        "file_id", short_day().alias("file_day"), "modified_at"
    ).selectExpr(
        "file_id", "file_day", "datediff(date(modified_at), file_day) AS delay"
    )
    daily_row_counts = counts.groupBy("file_id", "count_day").agg(
        F.count("*").alias("n")
    )
    return (
        join_lookup(
            daily_row_counts, file_dates.filter("file_day IS NOT NULL"), ["file_id"]
        )
        .groupBy("file_id", "file_day")
        .agg(
            F.expr("sum(if(count_day = file_day, n, 0)) AS same_day_rows"),
            F.expr("sum(if(count_day < file_day, n, 0)) AS earlier_rows"),
            F.expr("sum(if(count_day > file_day, n, 0)) AS later_rows"),
            F.max(F.datediff("file_day", "count_day")).alias("max_lag_days"),
            F.count("*").alias("distinct_days"),
            F.max("delay").alias("upload_delay_days"),
        )
    )


def daily_upload_stats(listing: DataFrame) -> DataFrame:
    """Count total, trashed, undated and late uploads per folder and day. Supports streaming input."""
    upload_day = F.to_date("modified_at")
    delay_days = F.datediff(upload_day, F.coalesce(extract_iso_date(), short_day()))
    return (
        listing.withColumns(
            {"upload_day": upload_day, "delay": F.when(~F.col("trashed"), delay_days)}
        )
        .groupBy("folder", "upload_day")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if("trashed").alias("trashed_files"),
            F.expr("count_if(NOT trashed AND delay IS NULL) AS undated_files"),
            F.expr("count_if(delay > 1) AS late_files"),
            F.max("delay").alias("max_delay_days"),
        )
    )
