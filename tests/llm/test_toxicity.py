"""Tests for toxic passage detection. The insults are nonsense words made up for the tests."""

import random
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.toxicity import (
    Lexicon,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import collect_rows, values

INSULTS = [
    "quorch",
    "whax",
    "yolp",
    *(f"jux{suffix}" for suffix in ("qa", "qe", "qi", "qo")),
]
TOXIC_TEXT = "Quorch, whax and juxquist yolp!"


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        words = generate_text(doc_id, 100).split()
        for position in rng.sample(range(100), 4 * (doc_id % 8 == 0)):
            words[position] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    labels = [(i, int(i % 8 == 0)) for i in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (901, 0),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        make_labels_df(spark, labels),
    )


def best_segments(scores, start, stop):
    """Find the positive segment with the maximum sum in a range, then recurse on both sides."""
    ranges = combinations_with_replacement(range(start, stop), 2)
    candidates = (
        (sum(scores[first : last + 1]), first - last, first, last)
        for first, last in ranges
    )
    total, _, first, last = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = best_segments(scores, start, first)
    right = best_segments(scores, last + 1, stop)
    return [*left, (first, last, total), *right]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, -1, 1, 2, 5]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(
        positions, [scores[position] for position in positions], -1
    )
    assert actual == best_segments(scores, 0, len(scores))


def test_finds_every_toxic_passage_in_long_text(spark, model):
    text = f"{TOXIC_TEXT} {LONG_TEXT} {TOXIC_TEXT} {generate_text('end', 9)}"
    (row,) = collect_rows(
        score_toxicity(make_numbered_documents_df(spark, [text]), model)
    )
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        TOXIC_TEXT
    ] * 2
    assert row["score"] > 0.7


def test_repeated_insult_forms_single_passage(spark, model):
    repeated_insult = " ".join(["quorch"] * 40)
    texts = [
        f"{generate_text('start', 300)} {insults} {generate_text('end', 300)}"
        for insults in ("quorch", repeated_insult)
    ]
    single_row, repeated_row = collect_rows(
        score_toxicity(make_numbered_documents_df(spark, texts), model).orderBy(
            "doc_id"
        )
    )
    assert repeated_row["score"] > max(single_row["score"], 0.98)
    assert [
        texts[1][passage["start"] : passage["end"]]
        for passage in repeated_row["passages"]
    ] == [repeated_insult]


def test_only_repeats_of_ambiguous_terms_are_downweighted():
    lexicon = Lexicon(
        pa.array(["whax", "whaxo "]), np.array([3.0, 5.0]), np.array([True, False])
    )
    texts = ["whaxo " * 3, "whax whaxi Whax! whax " + "ba " * 32 + "whax", "whax", ""]
    scores = [hits.scores for hits in lexicon.hits(pa.array(texts))]
    assert scores == [[5, 5, 5], [3, 3, 1.5, 1, 3], [3], []]


def test_ambiguous_insult_still_scores_high_when_repeated(spark):
    insults = [
        "quorch whax yolp" if i % 8 == 0 else "quorch" * (i == 1) for i in range(400)
    ]
    docs = make_numbered_documents_df(
        spark, [f"{generate_text(i, 100)} {suffix}" for i, suffix in enumerate(insults)]
    )
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(i, int(i % 8 == 0)) for i in range(400)])
    )
    is_ambiguous = dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.is_ambiguous)
    )
    assert is_ambiguous["quorch "] and not is_ambiguous["whax "]

    repeated_insult = " ".join(["quorch"] * 40)
    (row,) = collect_rows(
        score_toxicity(
            make_numbered_documents_df(
                spark, [f"{repeated_insult} {generate_text('end', 300)}"]
            ),
            model,
        )
    )
    assert row["score"] > 0.7
    assert [(passage["start"], passage["end"]) for passage in row["passages"]] == [
        (0, len(repeated_insult))
    ]


def test_edge_case_rows_and_clean_texts_score_low(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_text(f"clean {i}", 200)) for i in range(50)),
    ]
    scored_rows = collect_rows(score_toxicity(make_documents_df(spark, rows), model))
    assert len(scored_rows) == len(rows)
    assert all(0 <= row["score"] < 0.2 and not row["passages"] for row in scored_rows)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_toxicity_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert values(
        score_toxicity(make_numbered_documents_df(spark, [TOXIC_TEXT, None]), model),
        "score",
    ) == [0.5, 0.5]
    assert collect_rows(score_toxicity(make_documents_df(spark, []), model)) == []
