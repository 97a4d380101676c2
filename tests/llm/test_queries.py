"""Tests for the built-in queries and the pipeline on the sample corpus and edge-case tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.cluster import stage
from tallyhouse.llm import queries
from tallyhouse.llm.token_files import Vocabulary
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    values,
)

QUERIES = (
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.temperature_mixture,
    queries.exact_copies,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.token_file_index,
    queries.url_verdicts,
    queries.quality_grades,
)


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    """Yield a function that returns a query's rows on the sample corpus, sorted by ID."""

    def run_query(query):
        df = query(spark, sample_dir)
        return collect_rows(df.orderBy(df.columns[0]))

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    return {row["doc_id"]: row["text"] for row in docs}


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row for row in read_table_rows(sample_dir, "labels")}


@pytest.fixture(scope="module")
def quoting(sample_dir, texts):
    """Return the IDs of documents that contain a complete benchmark item."""
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize("query", [queries.exact_copies, queries.near_duplicate_groups])
def test_query_matches_sql(result, sample_dir, query):
    expected = run_sql(
        sample_dir, queries.get_reference_sql(query.__name__), ["documents"]
    )
    assert_same_rows(result(query), expected)


def test_flags_documents_containing_benchmark_items(result, quoting):
    report = result(queries.benchmark_contamination)
    flagged_ids = {row["doc_id"] for row in report if row["contaminated"]}
    assert quoting and quoting <= flagged_ids and len(flagged_ids) < 1.5 * len(quoting)


def test_mixture_fills_token_budget(result, texts):
    sampled_tokens = sum(row["n_tokens"] for row in result(queries.temperature_mixture))
    assert sampled_tokens == sum(len(text.split()) for text in texts.values())


def test_repeated_passages(result, texts):
    actual = [
        (row["n_spans"], row["n_removed"]) for row in result(queries.repeated_passages)
    ]
    expected = brute_force.repeated_spans(texts.values(), 400)
    assert actual == [
        (len(spans), sum(end - start for start, end in spans)) for spans in expected
    ]


def test_held_out_toxicity(result, labels):
    held_out = [
        (labels[row["doc_id"]]["toxic"], row["predicted"])
        for row in result(queries.toxicity_scores)
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert held_out.count((1, 1)) > 3 * held_out.count((1, 0))
    assert held_out.count((0, 0)) > 50 * held_out.count((0, 1))


def test_personal_data_digests(result, texts):
    for row in result(queries.personal_data_spans):
        spans = brute_force.find_well_formed_pii(texts[row["doc_id"]])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )


def test_token_checksums(result, texts):
    tokenizer = Vocabulary.load("word_bpe_49k.json", 2).tokenizer()
    start = 0
    for row in result(queries.token_file_index):
        ids = [*tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2]
        assert list(row.values())[1:] == [
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        ]
        start += len(ids)


def test_every_page_is_allowed_or_blocked(result, sample_dir):
    verdicts = [row["verdict"] for row in result(queries.url_verdicts)]
    assert len(verdicts) == len(read_table_rows(sample_dir, "pages"))
    assert set(verdicts) == {"allow", "block"}


def test_selection_matches_quality_labels(result, labels):
    labelled_rows = [
        row for row in result(queries.quality_grades) if row["doc_id"] in labels
    ]
    assert (
        np.mean(
            [
                row["selected"] == labels[row["doc_id"]]["quality"]
                for row in labelled_rows
            ]
        )
        > 0.98
    )


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, texts, labels, quoting
):
    docs = queries.read_table(spark, sample_dir, "documents")
    ids_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(values(docs, "doc_id"))
    high_quality_ids, deduplicated_ids, decontaminated_ids, mixed_ids = ids_by_stage
    assert (
        np.mean(
            [(i in high_quality_ids) == label["quality"] for i, label in labels.items()]
        )
        > 0.98
    )
    roots = brute_force.find_connected_components(
        [brute_force.shingles(texts[i]) for i in high_quality_ids]
    )
    assert (
        deduplicated_ids
        == [high_quality_ids[root] for root in sorted(set(roots))]
        != high_quality_ids
    )
    assert set(decontaminated_ids) < set(deduplicated_ids) and quoting.isdisjoint(
        decontaminated_ids
    )
    assert mixed_ids == decontaminated_ids
    assert (
        values(corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir), "doc_id")
        == mixed_ids
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    tables = {
        "documents": make_documents_df(
            spark, rows, [None if i == 3 else str(i) for i in range(len(rows))]
        ),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text("one", 20))], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    output_ids = values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    # Each short text is a small source relative to the very long one, so it is upsampled to the epoch limit.
    assert output_ids == ([-906, 904, 904, 905, 905, None, None] if rows else [])
