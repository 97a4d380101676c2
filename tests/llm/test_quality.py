"""Tests for the ordinal quality model on synthetic texts graded by their uppercase noise rate."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.cluster import stage
from tallyhouse.llm.fitting import sample_labelled_texts
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model, grade_documents
from tallyhouse.llm.queries import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import collect_rows, values


def graded_text(number):
    rng = random.Random(number)
    noise_rate = (0.9, 0.45, 0.15, 0)[number % 4]
    words = generate_text(number, 150).split()
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word for word in words
    )


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [*((i, graded_text(i)) for i in range(400)), *EDGE_CASE_ROWS]
    )
    ratings = [(i, i % 4) for i in range(400)] + [
        (None, 0),
        (1, None),
        (2, 9),
        (3, 0),
        (901, 3),
    ]
    return fit_quality_model(docs, make_ratings_df(spark, ratings), n_grades=4)


def test_predicts_grades_of_held_out_texts(spark, model):
    graded_df = grade_documents(
        make_documents_df(spark, [(i, graded_text(i)) for i in range(400, 600)]),
        model,
        2,
    )
    rows = collect_rows(graded_df)
    assert (
        np.mean([round(row["expected_grade"]) == row["doc_id"] % 4 for row in rows])
        > 0.95
    )
    assert np.mean([row["selected"] == (row["doc_id"] % 4 >= 2) for row in rows]) > 0.97


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_ratings_df = labels.filter("doc_id % 2 = 0").withColumnRenamed(
        "quality", "grade"
    )
    graded_df = grade_documents(
        docs, fit_quality_model(docs, train_ratings_df, n_grades=2)
    )
    held_out = values(
        graded_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "selected", "quality"
    )
    assert np.mean([selected == quality for selected, quality in held_out]) > 0.97


def test_thresholds_increase_and_tail_probabilities_decrease_with_grade(model):
    assert (np.diff(model.thresholds) > 0).all()
    tail_probs = model.tail_probabilities(pa.array(map(graded_text, range(400))))
    assert (np.diff(tail_probs) <= 0).all()
    assert tail_probs.mean(axis=0) == pytest.approx([0.75, 0.5, 0.25], abs=0.02)


def test_edge_case_rows(spark, model):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (905, graded_text(800))])
    graded_df = grade_documents(docs, model)
    assert values(graded_df.filter("expected_grade = 0"), "doc_id") == [901, 902, 903]
    selected_df = drop_low_quality(docs, model)
    assert selected_df.columns == docs.columns
    assert values(selected_df, "doc_id") == [-906, 904, 904, 905, 905, None]


def test_grades_are_equally_likely_without_ratings(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_ratings_df(spark, []), n_grades=3
    )
    (expected_grade,) = values(
        grade_documents(make_numbered_documents_df(spark, ["any"]), model),
        "expected_grade",
    )
    assert expected_grade == pytest.approx(1, abs=0.01)
    assert collect_rows(grade_documents(make_documents_df(spark, []), model)) == []


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_numbered_documents_df(
        spark, ["copy"] * 300 + [generate_text(i, 5) for i in range(300)]
    )
    labels = spark.range(600).selectExpr("id AS doc_id", "1 AS label")
    samples = [
        sample_labelled_texts(df, labels, 50, stage)
        for df in (docs, docs.repartition(5))
    ]
    first, second = (values(sample, "text") for sample in samples)
    assert first == second and len(set(first)) == len(first) == 50
