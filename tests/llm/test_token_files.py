"""Tests that token files match the tokenizer output when read back with Spark and NumPy."""

import subprocess
import sys
from collections import Counter
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm.token_files import Vocabulary, read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows

EDGE_CASE_TEXT = (
    "It's ΟΔΟΣ İ e\u0301 \u0301x a\xa0b\x0bc\x1cd \u2003 <|endoftext|>42 📦\0"
)


@pytest.mark.parametrize(
    "name, end_id, by_word, dtype",
    [
        ("word_bpe_49k.json", 2, True, "<u2"),
        ("byte_bpe_50k.json", 70_000, False, "<u4"),
    ],
)
def test_token_files_contain_tokenizer_ids_in_order(
    spark, tmp_path, name, end_id, by_word, dtype
):
    rows = [
        *((i * 37 % 101, generate_text(i, i)) for i in range(101)),
        (-1, EDGE_CASE_TEXT),
        *EDGE_CASE_ROWS,
    ]
    rows += [(-2, "one" * 5000)] * 2
    vocabulary = Vocabulary.load(name, end_id, by_word)
    manifest = collect_rows(
        write_token_files(make_documents_df(spark, rows), tmp_path, vocabulary).orderBy(
            "shard"
        )
    )
    actual = collect_rows(read_token_files(spark, tmp_path).orderBy("start"))

    encode = partial(
        Tokenizer.from_str(vocabulary.tokenizer_json).encode, add_special_tokens=False
    )
    expected = Counter(
        (doc_id, *encode(text or "").ids, end_id) for doc_id, text in rows
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in actual) == expected
    assert [row["doc_id"] for row in actual] == [
        *sorted(i for i, _ in rows if i is not None),
        None,
    ]
    offsets = [0, *accumulate(len(row["ids"]) for row in actual)]
    assert [row["start"] for row in actual] == offsets[:-1]

    memmap_ids, memmap_offsets = [], []
    for shard in manifest:
        stem = tmp_path / f"shard-{shard['shard']:06d}"
        memmap_ids += np.memmap(f"{stem}.tokens", dtype, "r").tolist()
        memmap_offsets += (
            np.memmap(f"{stem}.offsets", "<u8", "r")[:-1] + shard["base"]
        ).tolist()
    assert len(manifest) > 1 and memmap_offsets == offsets[:-1]
    assert memmap_ids == [token for row in actual for token in row["ids"]]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_writes_files_that_cannot_be_overwritten(
    spark, tmp_path, rows
):
    vocabulary = Vocabulary.load("word_bpe_49k.json", 2, ignores_spacing=True)
    write_token_files(make_documents_df(spark, rows), tmp_path, vocabulary)
    with pytest.raises(TallyhouseError, match="already"):
        write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS), tmp_path, vocabulary
        )
    actual = collect_rows(read_token_files(spark, tmp_path, packed=True))
    assert [row["ids"] for row in actual] == [b"\2\0\0\0"] * len(rows)


def test_rejects_per_word_encoding_for_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="spacing"):
        Vocabulary.load("byte_bpe_50k.json", 2, ignores_spacing=True).tokenizer()


def test_worker_memory_stays_bounded_across_shards():
    script = """
import resource
import pyarrow as pa
from tokenizers import Tokenizer, models
from tallyhouse.llm.token_files import _word_encoder

texts = pa.array([" ".join(f"{i:020}" for i in range(10_000))])
for shard in range(25):
    tokenizer = Tokenizer(models.BPE({str(i): i for i in range(10)}, []))
    _word_encoder(tokenizer, "<u2")(texts)
    with open("/proc/self/statm") as pages:
        print(int(pages.read().split()[1]) * resource.getpagesize())
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
    )
    rss_bytes = list(map(int, stdout.split()))
    assert rss_bytes[-1] - rss_bytes[4] < 40 << 20
