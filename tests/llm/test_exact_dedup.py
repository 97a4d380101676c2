"""Tests for exact deduplication and its radix trie against in-memory reference results."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.radix_trie import RadixTrie
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows, values

KEYS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(KEYS, st.none() | st.integers()), min_size=1),
    st.integers(0, 3000),
)
def test_trie_deduplicates_keys_and_keeps_min_id_when_spilling(rows, memory_budget):
    trie = RadixTrie()
    for key, doc_id in rows:
        trie.add(key, doc_id, 1)
    spilled = list(trie.spill(memory_budget))
    in_memory = list(trie.drain())
    assert in_memory and not any(trie.has_spilled(key) for key, _, _ in in_memory)
    assert all(trie.has_spilled(key) for key, _, _ in spilled)
    assert sorted(in_memory + spilled) == [
        (
            key,
            min(
                (i for other_key, i in rows if other_key == key and i is not None),
                default=None,
            ),
            count,
        )
        for key, count in sorted(Counter(key for key, _ in rows).items())
    ]


@pytest.mark.parametrize(
    "options", [{}, {"fold_case": True, "keep": "largest", "trie_bytes": 60_000}]
)
def test_duplicate_groups_match_brute_force(spark, options):
    texts = [f"Same start {generate_text(i % 200, 8)}" for i in range(300)] + [
        "hot"
    ] * 200
    texts += [
        "Ünï A",
        "ÜNï a",
        "ünï a",
        "a\0",
        "a",
        "a ",
        generate_text("twice", 120),
        "nameless",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "nameless"), (-(2**63), "hot")]

    def normalise(text):
        return (text or "").encode().lower() if options else (text or "").encode()

    expected = []
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if normalise(other_text) == normalise(text)
        ]
        keep_id = (max if options else min)(
            (i for i in ids if i is not None), default=None
        )
        digest = hashlib.sha256(normalise(text)).hexdigest()
        expected.append((doc_id, keep_id, len(ids), doc_id == keep_id, digest))
    actual_df = find_exact_duplicates(make_documents_df(spark, rows), **options).drop(
        "key"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [-906, 901, 903, 904, 905, 905, None]


def test_empty_table(spark):
    assert collect_rows(find_exact_duplicates(make_documents_df(spark, []))) == []
