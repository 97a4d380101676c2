"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.prefix_free import (
    TRIGGER_BYTES,
    parse_phrases,
    build_window_suffix_array,
)
from tallyhouse.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
)
from tests.support import collect_rows, values


def make_repetitive_texts(length):
    """Build shared passages just under and over `length`, edited copies, and periodic texts."""
    rng = random.Random(length)
    source = generate_text("source", 3 * length)
    texts = [
        "a" * length,
        "b" * (length + 1),
        "ab " * length,
        "é" * length,
        "\0" * 2 * length,
    ]
    for index in range(120):
        start = rng.randrange(len(source) - 2 * length)
        passage = (
            generate_text(f"passage {index // 2}", length)
            .encode("ascii", "ignore")
            .decode()
        )
        shared = rng.choice(
            [source[start : start + 2 * length], "xy " * rng.randrange(length)]
        )
        shared = passage[: length - 2 + index // 2 % 5] if index < 60 else shared
        texts.append(
            f"{generate_text(index, rng.randrange(40))}{index % 2}{shared}{index % 2}"
        )
    return [*texts, source[:length], source[length : 2 * length] * 2]


def test_phrases_overlap_by_trigger_bytes_and_have_prefix_free_suffixes():
    text = generate_text("phrases", 3000).encode()
    phrases = parse_phrases(text)
    assert len(phrases) > 50
    assert (
        phrases[0] + b"".join(phrase[TRIGGER_BYTES:] for phrase in phrases[1:]) == text
    )
    suffixes = sorted(
        {p[i:] for p in phrases[:-1] for i in range(len(p) - TRIGGER_BYTES)}
    )
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in zip(suffixes, suffixes[1:])
    )


def test_suffix_array_sorts_windows_and_flags_adjacent_duplicates():
    rng = random.Random(3)
    source = generate_text("order", 400).encode()
    texts = []
    while len(texts) < 80:
        text = bytearray(source[rng.randrange(600) :][: rng.randrange(300, 340)])
        text[rng.randrange(len(text))] ^= rng.randrange(2)
        if len(parse_phrases(bytes(text))[0]) - TRIGGER_BYTES > len(text) - 300:
            texts.append(bytes(text))
    text_indices, offsets, equals_next = build_window_suffix_array(texts, 300)
    windows = [
        texts[text_index][offset : offset + 300]
        for text_index, offset in zip(text_indices, offsets)
    ]
    assert windows == sorted(t[i : i + 300] for t in texts for i in range(len(t) - 299))
    assert equals_next.tolist() == [a == b for a, b in zip(windows, windows[1:])]
    assert equals_next.any()


@pytest.mark.parametrize("length, variants_per_task", [(400, 2048), (400, 2), (21, 8)])
def test_repeated_spans_match_brute_force(spark, length, variants_per_task):
    texts = make_repetitive_texts(length)
    spans_df = find_repeated_spans(
        make_numbered_documents_df(spark, texts), length, variants_per_task
    )
    expected = brute_force.repeated_spans(texts, length)
    assert values(spans_df, "key.doc_id", "start", "end") == [
        (doc_id, *span) for doc_id, spans in enumerate(expected) for span in spans
    ]


def test_edge_case_rows(spark):
    # The excerpt crosses the boundary between two parsing chunks of the long text.
    excerpt = LONG_TEXT.encode()[(1 << 18) - 300 : (1 << 18) + 700].decode(
        errors="ignore"
    )
    rows = [*EDGE_CASE_ROWS, (1, excerpt)]
    expected = [
        (
            doc_id,
            len(text),
            b"" if doc_id == 904 else text.replace(excerpt.encode(), b""),
        )
        for doc_id, text in ((doc_id, (text or "").encode()) for doc_id, text in rows)
    ]
    actual = collect_rows(
        remove_repeated_spans(make_documents_df(spark, rows)).drop("spans")
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_empty_table(spark):
    assert collect_rows(remove_repeated_spans(make_documents_df(spark, []))) == []


def test_min_repeat_length_is_measured_in_bytes_not_words(spark):
    short = generate_text("short", 200).encode()
    long = generate_text("long enough", 200).encode()
    passages = (
        short.decode("ascii", "ignore")[:399],
        long.decode("ascii", "ignore")[:400],
    )
    assert all(len(passage.split()) > 50 for passage in passages)
    texts = [
        f"{delimiter}{passage}{delimiter}" for passage in passages for delimiter in "12"
    ]
    deduplicated_df = remove_repeated_spans(make_numbered_documents_df(spark, texts))
    sizes_df = deduplicated_df.selectExpr("doc_id", "n_bytes", "length(kept) AS n_kept")
    assert values(sizes_df, *sizes_df.columns) == [
        (0, 401, 401),
        (1, 401, 401),
        (2, 402, 2),
        (3, 402, 2),
    ]
