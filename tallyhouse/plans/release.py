"""Export and publish the count base to two fixed paths, then read both back for audit metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import stage, temporary_stages
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.history import filter_recent_months
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.listing import filter_by_files
from tallyhouse.operators.records import parse_valid_counts
from tallyhouse.schemas import COUNT_COLUMNS, RETENTION_MONTHS, ROW_ID
from tallyhouse.sinks.encodings import reader_for
from tallyhouse.sinks.publish import export_and_publish
from tallyhouse.sources.delivery import Delivery

_RELEASE_LOG_SCHEMA = (
    "run_time timestamp_ntz, target string, almox string, count_day date, row_count bigint, "
    "file_count bigint, dif_abs double, last_update string"
)


def release(
    delivery: Delivery,
    export_path: str,
    published_path: str,
    *,
    run_time: datetime,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Export and then publish the counts from online sheets uploaded up to ``run_time``.

    Returns metrics per target, warehouse and day, computed from all data files in each target after
    the write. If there are no counts, the targets are left unchanged and the result is empty.
    """
    spark = delivery.files.sparkSession
    uploaded_files_df = delivery.files.filter("kind = 'gsheet'").filter(
        F.col("modified_at") <= timestamp_literal(run_time)
    )
    with temporary_stages(spark) as materialize:
        counts_df = parse_valid_counts(
            filter_by_files(delivery.lines, uploaded_files_df)
        ).select(*ROW_ID, *COUNT_COLUMNS)
        base_df = filter_recent_months(materialize(counts_df), months)
        if base_df.isEmpty():
            return spark.createDataFrame([], _RELEASE_LOG_SCHEMA)
        export_table, published_table = export_and_publish(
            base_df, export_path, published_path, run_time
        )
    exported_df = reader_for(spark, "csv").load(export_table.location)
    metrics_df = union_by_name(
        _aggregate_release_metrics(
            exported_df.selectExpr("*", "string(null) AS last_update"), "export"
        ),
        _aggregate_release_metrics(
            spark.read.parquet(published_table.location), "published"
        ),
    )
    return stage(metrics_df.select(timestamp_literal(run_time).alias("run_time"), "*"))


def _aggregate_release_metrics(df: DataFrame, target: str) -> DataFrame:
    count_day = F.to_date(F.left("data_contagem", F.lit(10))).alias("count_day")
    return df.groupBy(F.lit(target).alias("target"), "almox", count_day).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_id").alias("file_count"),
        sum_or_zero(F.abs(F.col("qtd_dif").cast("double"))).alias("dif_abs"),
        F.min("last_update").alias("last_update"),
    )
