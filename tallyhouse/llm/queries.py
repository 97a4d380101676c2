"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.cluster import folder_name, configure_session_for, new_scratch_path
from tallyhouse.llm.decontamination import build_contamination_report
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard_join import find_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.personal_data import UNAMBIGUOUS_PII_TYPES, find_personal_data
from tallyhouse.llm.quality import QualityModel, fit_quality_model, grade_documents
from tallyhouse.llm.substring_dedup import remove_repeated_spans
from tallyhouse.llm.token_files import Vocabulary, read_token_files, write_token_files
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.url_filter import UrlRule, compute_host_reputation, score_urls
from tallyhouse.operators.joins import join_lookup

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table in a session configured for its size."""
    return configure_session_for(
        spark.read.parquet(f"{folder_name(data_dir)}/{name}.parquet")
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for ``exact_copies`` or ``near_duplicate_groups``."""
    return (resources.files("tallyhouse.llm") / "sql" / f"{name}.sql").read_text(
        "utf-8"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document matches the benchmark in at least 11 of 13 words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sample in the training mixture, with its epoch and position."""
    samples = mix_sources(read_table(spark, data_dir, "documents")).draws
    return samples.selectExpr("document.doc_id", "* EXCEPT (document)")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(docs, fold_case=True, keep="largest").drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of at least 400 bytes and summarise the result for each document."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents' labels from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    members = find_near_duplicates(read_table(spark, data_dir, "documents")).members
    return members.drop("key", "set_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the unambiguous PII types."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in UNAMBIGUOUS_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*UNAMBIGUOUS_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's offset and checksum."""
    return tokenise(read_table(spark, data_dir, "documents"), output)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL rules, falling back to host reputation.

    A page's URL ends in its document id. The page counts as bad if that document is labelled as
    low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract("url", r"/([0-9]+)(?:/|\.html)?(?:[?#]|$)", 1).try_cast(
        "bigint"
    )
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    )
    labelled_pages = join_lookup(
        pages.withColumn("doc_id", doc_id), doc_labels, ["doc_id"]
    )
    scored_pages = score_urls(
        pages, compute_host_reputation(pages, labelled_pages), URL_RULES
    )
    return scored_pages.selectExpr("page.page_id", "* EXCEPT (page)")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely above the lowest grade."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(docs, train_quality_model(spark, data_dir)).drop("key")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a three-grade model: 0 is low quality, 1 is well-formed but toxic, and 2 is clean."""
    ratings = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END AS grade"
    )
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), ratings, n_grades=3
    )


def tokenise(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files to ``output`` or a scratch directory and return a per-document index."""
    output_dir = output or new_scratch_path(docs.sparkSession, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2, ignores_spacing=True)
    write_token_files(docs, output_dir, vocabulary)
    tokenised_docs = read_token_files(docs.sparkSession, output_dir, packed=True)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
