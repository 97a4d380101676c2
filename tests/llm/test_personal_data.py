"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.personal_data import (
    UNAMBIGUOUS_PII_TYPES,
    estimate_reliabilities,
    find_personal_data,
    redact,
)
from tallyhouse.llm.pii_labelers import find_candidates
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_numbered_documents_df,
)
from tests.support import collect_rows, values

PII_CASES = {
    "Dear Maria Quintrel, welcome": "Dear [name], welcome",
    "write to jo.q [at] example [dot] org now": "write to [spelled_email] now",
    "call (212) 555-0147 today": "call [local_phone] today",
    "her SSN is 123-45-6789.": "her SSN is [national_id].",
    "IBAN GB82 WEST 1234 5698 7654 32": "IBAN [bank_account]",
    "from host 2001:db8::8a2e:7334 at noon": "from host [ipv6] at noon",
    "password=9f86d081884c7d659a": "password=[secret]",
    "é📦 a.b@example.com, 10.1.2.3 and 4111 1111 1111 1111": "é📦 [email], [ip] and [card]",
}
NON_PII_TEXTS = [
    "Apache License, Version 2.0, in New York",
    "see commit 9f86d081884c7d659a2feaa0c55ad015",
    "at 12:30:45 on order 4111111111111112, form 000-00-0000",
]


def test_unambiguous_pii_spans_equal_valid_leftmost_matches(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..-+ _()é",
        "a",
        "b.c",
        "1",
        "0025",
        "256",
        "1.2.",
        "4111 1111",
        "+49 30 ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "@a.b@c.d", "4111-1111-1111-1111", "9" * 5000 + ".1.1.1"]
    spans_by_doc = dict(
        values(
            find_personal_data(make_numbered_documents_df(spark, texts)).spans,
            "doc_id",
            "spans",
        )
    )
    kind_counts = Counter()
    for doc_id, text in enumerate(texts):
        unambiguous_spans = [
            span[:3]
            for span in spans_by_doc[doc_id]
            if span.kind in UNAMBIGUOUS_PII_TYPES
        ]
        assert unambiguous_spans == brute_force.find_well_formed_pii(text)
        kind_counts.update(kind for kind, _, _ in unambiguous_spans)
    assert set(kind_counts) == set(UNAMBIGUOUS_PII_TYPES)


def test_classifier_detects_additional_pii_types_without_false_positives(spark):
    docs = make_numbered_documents_df(spark, [*PII_CASES, *NON_PII_TEXTS])
    redacted = values(redact(docs, find_personal_data(docs)), "doc_id", "text")
    assert redacted == list(enumerate([*PII_CASES.values(), *NON_PII_TEXTS]))


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.6, 0.85, 0.75])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.3, 0.7])
    votes = np.where(
        rng.random((50_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((50_000, 4)) < 0.7
    pattern_counts = [
        ("kind", pattern, n)
        for pattern, n in Counter(map(tuple, votes.tolist())).items()
    ]
    estimated, _ = estimate_reliabilities(pattern_counts)
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


@pytest.mark.parametrize("unit", ["a", "1", "Aa", "a.", "+1", "a-1"])
def test_very_long_word_is_scanned_in_linear_time(unit):
    assert len(list(find_candidates(f"{unit * 200_000} @ [at] : 1"))) <= 200_002


def test_edge_case_rows(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(None, f"{LONG_TEXT} 1.2.3.4@example.com")] * 2]
    )
    result = find_personal_data(docs)
    assert values(result.spans.selectExpr("size(spans) AS n"), "n") == [0] * len(
        EDGE_CASE_ROWS
    ) + [2, 2]
    redacted = redact(docs, result)
    assert redacted.columns == docs.columns
    expected = [*EDGE_CASE_ROWS, *[(None, f"{LONG_TEXT} [ip]")] * 2]
    assert Counter(values(redacted, "doc_id", "text")) == Counter(expected)


def test_empty_table(spark):
    assert collect_rows(find_personal_data(make_documents_df(spark, [])).spans) == []
