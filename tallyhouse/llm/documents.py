"""Document keys for joining results back to source rows, even with null or duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
KEY_FIELD = f"key {_KEY_TYPE}"


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def _document_key() -> Column:
    # Match the nullable type of stored keys so that joins can reuse an aggregation's partitioning.
    return F.struct("doc_id", F.xxhash64(_text_or_empty())).cast(_KEY_TYPE).alias("key")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), _text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a composite ``key`` of document id and text hash."""
    return docs.select(_document_key(), _text_or_empty())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(_document_key(), F.struct("*").alias("row"))


def join_results(
    keyed_docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-document ``results`` back to ``keyed_docs`` on ``key``.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    return keyed_docs.join(results.hint("shuffle_hash"), "key", how)


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the original rows of ``docs`` whose ``key`` is not in ``keys``."""
    return join_results(select_keyed_rows(docs), keys, "left_anti").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one original row per ``key`` in ``keys``, breaking ties on the other columns."""
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    deduplicated = select_keyed_rows(docs).groupBy("key").agg(first_row)
    return join_results(deduplicated, keys, "left_semi").select("row.*")


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans within each ``key``."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", prev_max_end < F.col("start"))
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("run")
    )
