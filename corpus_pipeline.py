"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. All stages
except the last return rows of ``docs`` and preserve its schema, regardless of column names. Every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cluster import configure_session_for, temporary_stages
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import train_quality_model, read_table, tokenise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be low quality, including all documents with no words."""
    return drop_low_quality(
        configure_session_for(docs), train_quality_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(configure_session_for(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark; documents with no words are kept."""
    return drop_contaminated(
        configure_session_for(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply temperature sampling across sources; each row may appear zero or more times."""
    return mix_sources(configure_session_for(docs)).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's location and checksum."""
    return tokenise(configure_session_for(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_by_temperature),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet in shared scratch."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_stages(spark) as materialize:
        for _, transform in intermediate_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
