"""Exact deduplication with Patricia tries.

Each scan task first does a map-side combine in a trie, so a million copies of a text are emitted as
one row. The distinct texts are then partitioned by length and content hash, and each partition
inserts the full byte strings into a trie whose terminal nodes keep the smallest id. A trie that
exceeds its memory limit spills whole subtrees to the shared scratch directory; the next pass
repartitions them with a different hash. Only ids and digests are joined back to the rows.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import stage, temporary_stages
from tallyhouse.llm.batches import Batches, to_utf8_bytes, split_batches
from tallyhouse.llm.documents import (
    KEY_FIELD,
    select_keyed_texts,
    select_one_row_per_key,
)
from tallyhouse.llm.radix_trie import Entry, RadixTrie
from tallyhouse.operators.joins import join_lookup, union_by_name

_ENTRY_SCHEMA = "text binary, owner bigint, group_size bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"text": pa.binary(), "owner": pa.int64(), "group_size": pa.int64()}
)

# Resolved groups have a digest and empty text; spilled groups have text and a null digest.
_RESULT_SCHEMA = f"{_ENTRY_SCHEMA}, text_sha256 string"
_RESULT_ARROW_SCHEMA = _ENTRY_ARROW_SCHEMA.append(pa.field("text_sha256", pa.string()))

_BYTES_PER_BATCH = 4 << 20


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = 64 << 20,
) -> DataFrame:
    """Assign each input row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key``.

    Texts are compared byte for byte, after ASCII lower-casing if ``fold_case`` is set. Null and
    empty texts form one group. ``keep`` selects the id to retain; a null id is retained only if the
    group has no other. Repeated rows count towards ``group_size`` and share the same ``kept`` flag.
    ``trie_bytes`` limits each task's trie size and does not affect the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def apply_keep_order(col_name: str) -> Column:
        return F.col(col_name) if keep == "smallest" else F.bitwise_not(col_name)

    texts = select_keyed_texts(docs)
    combined = texts.select(
        "text", apply_keep_order("key.doc_id").alias("owner")
    ).mapInArrow(
        partial(_combine_map_side, fold_case=fold_case, trie_bytes=trie_bytes),
        _ENTRY_SCHEMA,
    )
    groups = _resolve_duplicate_groups(combined, trie_bytes).withColumn(
        "keep_id", apply_keep_order("owner")
    )
    doc_digests = texts.mapInArrow(
        partial(_compute_digests, fold_case=fold_case),
        f"{KEY_FIELD}, text_sha256 string",
    )
    return (
        join_lookup(doc_digests, groups, ["text_sha256"])
        .withColumn("kept", F.expr("key.doc_id <=> keep_id"))
        .select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "key")
    )


def drop_exact_duplicates(docs: DataFrame, *, fold_case: bool = False) -> DataFrame:
    """Deduplicate by text, keeping exactly one original row with the smallest id per group."""
    retained = find_exact_duplicates(docs, fold_case=fold_case).filter("kept")
    return select_one_row_per_key(docs, retained.select("key"))


def _resolve_duplicate_groups(entries: DataFrame, trie_bytes: int) -> DataFrame:
    """Compute each group's digest, ``owner`` and size, iterating until no entries spill."""
    resolved = []
    with temporary_stages(entries.sparkSession) as stage_temp:
        for pass_idx in count():
            partitioned = entries.repartition(
                F.length("text"), F.xxhash64(F.lit(pass_idx), "text")
            )
            results = stage_temp(
                partitioned.mapInArrow(
                    partial(_merge_partition_entries, trie_bytes=trie_bytes),
                    _RESULT_SCHEMA,
                )
            )
            resolved.append(results.filter("text_sha256 IS NOT NULL").drop("text"))
            entries = results.filter("text_sha256 IS NULL").drop("text_sha256")
            if not entries.count():
                return stage(union_by_name(*resolved))


def _normalize_texts(batch: pa.RecordBatch, fold_case: bool) -> list[bytes]:
    return to_utf8_bytes(pc.ascii_lower(batch["text"]) if fold_case else batch["text"])


def _compute_digests(batches: Batches, fold_case: bool) -> Batches:
    for batch in split_batches(batches):
        digests = [
            hashlib.sha256(text).hexdigest()
            for text in _normalize_texts(batch, fold_case)
        ]
        yield pa.record_batch({"key": batch["key"], "text_sha256": digests})


def _combine_map_side(batches: Batches, fold_case: bool, trie_bytes: int) -> Batches:
    """Pre-aggregate a task's rows by text, flushing the trie whenever it exceeds ``trie_bytes``."""

    def iter_entries() -> Iterator[Entry]:
        trie = RadixTrie()
        for batch in split_batches(batches):
            for text, owner in zip(
                _normalize_texts(batch, fold_case), batch["owner"].to_pylist()
            ):
                trie.add(text, owner, 1)
            if trie.size > trie_bytes:
                yield from trie.drain()
        yield from trie.drain()

    return _to_record_batches(iter_entries(), _ENTRY_ARROW_SCHEMA)


def _merge_partition_entries(batches: Batches, trie_bytes: int) -> Batches:
    """Merge a partition's entries into final groups, spilling subtrees that don't fit in memory."""

    def iter_results() -> Iterator[tuple]:
        trie = RadixTrie()
        for batch in split_batches(batches):
            for text, owner, group_size in zip(*batch.to_pydict().values()):
                if trie.has_spilled(text):
                    yield text, owner, group_size, None
                    continue
                trie.add(text, owner, group_size)
                if trie.size > trie_bytes:
                    yield from (
                        (*entry, None) for entry in trie.spill(trie_bytes * 3 // 4)
                    )
        for text, owner, group_size in trie.drain():
            yield b"", owner, group_size, hashlib.sha256(text).hexdigest()

    return _to_record_batches(iter_results(), _RESULT_ARROW_SCHEMA)


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Pack rows into size-limited Arrow batches. Each row's first field must be its text."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[0]) + 100
        if buffer_bytes >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
