"""Refresh the twelve-month rolling base with newly delivered reconciliation sheets."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.cluster import run_concurrently, stage, temporary_stages
from tallyhouse.functions.measures import accuracy_columns
from tallyhouse.functions.numbers import comma_number
from tallyhouse.operators.history import is_retained, get_latest_versions, mark_replaced
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.records import NumberParser
from tallyhouse.plans.history import Destination, save_and_publish
from tallyhouse.plans.recon_sheets import (
    check_files,
    check_iso_files,
    load_daily_rows,
    load_iso_rows,
)
from tallyhouse.schemas import BASE_COLUMNS, RETENTION_MONTHS
from tallyhouse.sinks.tables import save
from tallyhouse.sources.delivery import Delivery

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed ``base``, the status of all delivered ``files`` and the run ``summary``."""

    base: DataFrame
    files: DataFrame
    summary: dict


def refresh(
    delivery: Delivery,
    history_df: DataFrame,
    destination: Destination,
    *,
    run_time: datetime,
    months: int = RETENTION_MONTHS,
    number_rule: NumberParser = comma_number,
) -> RefreshResult:
    """Fully overwrite each delivered day in the history, then save and publish the base.

    If no file is accepted, returns an empty base and writes nothing.
    """
    spark = history_df.sparkSession
    run_date = run_time.date()
    files_df = stage(check_files(delivery))
    with temporary_stages(spark) as materialize:
        new_df = materialize(
            load_daily_rows(delivery.grids, files_df, run_time, number_rule)
        )
        if files_df.filter("status = 'accepted'").isEmpty():
            logger.warning("no file was accepted; the history stays as it is")
            summary = (
                refresh_summary(files_df, history_df.limit(0), new_df, run_date, months)
                .first()
                .asDict()
            )
            return RefreshResult(_with_accuracy(history_df.limit(0)), files_df, summary)

        observation = Observation()
        merged_df = merge_by_key(history_df, new_df, run_date, months).observe(
            observation, *_stage_counters()
        )
        base_df, files_df = run_concurrently(
            spark,
            lambda: save_and_publish(
                _with_accuracy(merged_df.filter("is_final")), destination
            ),
            lambda: save(files_df, destination.file_log_path),
        )
    return RefreshResult(
        base_df, files_df, _file_counts(files_df).first().asDict() | observation.get
    )


def upsert(
    delivery: Delivery,
    history_df: DataFrame,
    destination: Destination,
    *,
    run_time: datetime,
    months: int = RETENTION_MONTHS,
) -> RefreshResult:
    """Upsert ISO-dated sheets into the history by key, then save and publish it."""
    unioned_df = union_by_name(history_df, load_iso_rows(delivery, run_time))
    # The date is part of the key, so expired rows can be filtered out before the shuffle.
    merged_df = get_latest_versions(
        unioned_df.filter(is_retained(run_time.date(), months))
    )
    base_df, files_df = run_concurrently(
        history_df.sparkSession,
        lambda: save_and_publish(_with_accuracy(merged_df), destination),
        lambda: save(check_iso_files(delivery, run_time), destination.file_log_path),
    )
    coverage_df = base_df.selectExpr(
        "count(*) AS linhas_finais",
        "min(dt_inventario) AS data_min",
        "max(dt_inventario) AS data_max",
    )
    return RefreshResult(
        base_df, files_df, _with_file_counts(coverage_df, files_df).first().asDict()
    )


def merge_by_key(
    history_df: DataFrame,
    new_df: DataFrame,
    run_date: date,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Merge history and new rows into the latest row per key, with counts and an ``is_final`` flag.

    This is the only shuffle by key in a refresh; both the base and the summary derive from it.
    """
    unioned_df = union_by_name(
        mark_replaced(history_df, new_df),
        new_df.selectExpr("*", "true AS is_new", "false AS replaced"),
    )
    latest_df = get_latest_versions(
        unioned_df,
        F.count("is_new").alias("new_rows"),
        F.count_if("replaced").alias("replaced_rows"),
        F.expr("count_if(NOT replaced) AS versions"),
        only=BASE_COLUMNS,
        preferring=~F.col("replaced"),
    )
    return latest_df.withColumn(
        "is_final", (F.col("versions") > 0) & is_retained(run_date, months)
    )


def refresh_summary(
    files_df: DataFrame,
    history_df: DataFrame,
    new_df: DataFrame,
    run_date: date,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Return a one-row summary counting each input row as replaced, duplicate, expired or final."""
    any_accepted = files_df.selectExpr("count_if(status = 'accepted') > 0").scalar()
    merged_df = merge_by_key(history_df, new_df, run_date, months).filter(any_accepted)
    return _with_file_counts(merged_df.agg(*_stage_counters()), files_df)


def _with_accuracy(df: DataFrame) -> DataFrame:
    return df.select(*BASE_COLUMNS).withColumns(accuracy_columns())


def _stage_counters() -> list[Column]:
    metric_exprs = (
        "coalesce(sum(new_rows), 0) AS new_rows",
        "coalesce(sum(replaced_rows), 0) AS replaced_rows",
        "coalesce(sum(versions), 0) - count_if(versions > 0) AS duplicate_rows",
        "count_if(versions > 0) - count_if(is_final) AS expired_rows",
        "count_if(is_final) AS linhas_finais",
        "min(if(is_final, dt_inventario, null)) AS data_min",
        "max(if(is_final, dt_inventario, null)) AS data_max",
    )
    return list(map(F.expr, metric_exprs))


def _file_counts(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "count(*) AS arquivos_encontrados",
        "count_if(status = 'accepted') AS arquivos_processados",
    )


def _with_file_counts(summary_df: DataFrame, files_df: DataFrame) -> DataFrame:
    file_counts = (
        _file_counts(files_df).select(F.struct("*")).scalar().alias("file_counts")
    )
    return summary_df.select(file_counts, "*").select(
        "file_counts.*", *summary_df.columns
    )
