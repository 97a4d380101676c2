"""Tests for benchmark overlap detection against a brute-force check of all alignments."""

import random
from itertools import combinations

import pytest

from tallyhouse.llm.decontamination import (
    OverlapRule,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import collect_rows, values

ITEM = generate_text("item", 13)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_overlap_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), (0, 6, 12), (1, 2, 3)]
    docs = make_numbered_documents_df(
        spark, [replace_words(ITEM, *positions) for positions in substitutions]
    )
    report = build_contamination_report(
        docs, make_benchmark_df(spark, [(7, ITEM), (8, ITEM)])
    )
    expected = [
        (i, [7] if len(positions) == 2 else [])
        for i, positions in enumerate(substitutions)
    ]
    assert values(report, "doc_id", "item_ids") == expected


@pytest.mark.parametrize(
    "bounds", [{}, {"seeds_per_pass": 60}, {"contexts_per_seed": 0}], ids=str
)
def test_overlaps_match_brute_force(spark, bounds):
    rng = random.Random(1)
    items = [
        generate_text(i, size) for i, size in enumerate([40, 20, 13, 12, 7, 6])
    ] + ["la " * 15]
    texts = []
    for index in range(60):
        item = rng.choice(items)
        quoted = replace_words(
            item, *rng.sample(range(len(item.split())), rng.randrange(5))
        )
        # Many of the quoted items cross the boundary between two 256-word chunks.
        prefix = generate_text(f"before {index}", rng.choice([0, 3, *range(236, 258)]))
        reformatted = quoted.upper().replace(" ", ", ", 2)
        texts.append(f"{prefix} “{reformatted}” {generate_text(-index, index % 3)}")
    docs = make_numbered_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    overlaps_df = find_overlaps(docs, benchmark_df, **bounds)
    spans_by_doc = [brute_force.overlaps(text, items) for text in texts]
    expected = [
        (doc_id, *span) for doc_id, spans in enumerate(spans_by_doc) for span in spans
    ]
    assert len(expected) > 20
    assert values(overlaps_df, "key.doc_id", "start", "end") == expected


def test_distinguishes_items_sharing_a_template(spark):
    template = generate_text("template", 9)
    items = [f"{template} {generate_text(i, 1 + i % 8)}" for i in range(80)]
    quoted_texts = [replace_words(items[i], i % 9, 9) for i in range(0, 80, 3)] + items[
        :4
    ]
    texts = quoted_texts + [
        f"{template} but not this {generate_text(i, 20)}" for i in range(20)
    ]
    docs = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    columns = "key.doc_id", "start", "end", "item_ids"
    actual = values(find_overlaps(docs, benchmark_df), *columns)
    spans_by_doc = [brute_force.overlaps(text, items) for text in texts]
    assert any(spans_by_doc[: len(quoted_texts)]) and not any(
        spans_by_doc[len(quoted_texts) :]
    )
    expected = [
        (doc_id, *span) for doc_id, spans in enumerate(spans_by_doc) for span in spans
    ]
    assert [row[:3] for row in actual] == expected
    assert actual == values(
        find_overlaps(docs, benchmark_df, contexts_per_seed=1000), *columns
    )


def test_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-13:])
    items = [
        (None, generate_text("no id", 20)),
        (1, generate_text("one", 20)),
        (2, suffix),
        (3, None),
        (4, ""),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    benchmark_df = make_benchmark_df(spark, items * 2)
    report = build_contamination_report(docs, benchmark_df)
    assert report.count() == len(EDGE_CASE_ROWS)
    assert values(
        report.filter("contaminated"), "doc_id", "overlap_words", "item_ids"
    ) == [
        (-906, 13, [2]),
        (905, 20, [1]),
        (None, 20, []),
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.schema == docs.schema
    assert values(clean_df, "doc_id") == [901, 902, 903, 904, 904, 905]


def test_empty_tables(spark):
    assert (
        collect_rows(
            build_contamination_report(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, ITEM)])
            )
        )
        == []
    )
    assert (
        drop_contaminated(
            make_numbered_documents_df(spark, [ITEM]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        OverlapRule(masks=("111111",))
