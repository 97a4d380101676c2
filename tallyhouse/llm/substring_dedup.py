"""Exact substring deduplication using suffix arrays over a prefix-free parse.

A *window* is a substring of the minimum match length. Equal windows are adjacent in suffix order,
but most of a corpus is unique and needs no sorting, so suffix arrays are built only where needed:

1. Each text is split into *chunks*: runs of windows that start in the same phrase and share the
   same *core*, a substring two thirds of a window long. Cores are content-defined, so equal
   windows have equal cores. Chunks whose core occurs only once are pruned.
2. In identical chunks, every window is a duplicate. These chunks are counted by digest and reduced
   to one representative, which keeps groups of duplicates out of the later steps.
3. Distinct chunks that share a core (*variants*) lie at the boundaries of repeated spans. Their
   bytes are partitioned by core. Each task sorts the suffixes of its dictionary and its parse,
   combines the two into the corpus suffix order, and compares adjacent windows. Skewed cores with
   too many variants for one task fall back to a distributed count of their windows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import Stage, stage, temporary_stages
from tallyhouse.llm.batches import (
    Batches,
    to_utf8_bytes,
    split_batches,
    rebatch_by_group,
)
from tallyhouse.llm.documents import (
    KEY_FIELD,
    select_keyed_texts,
    merge_spans,
    join_results,
)
from tallyhouse.llm.prefix_free import (
    TRIGGER_BYTES,
    find_anchors,
    build_window_suffix_array,
)
from tallyhouse.operators.joins import join_lookup, union_by_name

_CHUNK_SCHEMA = (
    f"{KEY_FIELD}, start bigint, size int, extent bigint, core bigint, digest bigint"
)
_VARIANT_SCHEMA = (
    f"{KEY_FIELD}, start bigint, core bigint, crowded boolean, text binary"
)
_SPAN_SCHEMA = f"{KEY_FIELD}, start bigint, end bigint"

_MAX_WINDOWS_PER_CHUNK = 128
_WINDOWS_PER_STEP = 1 << 18
_CHUNKS_PER_SORT = 256


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, variants_per_task: int = 2048
) -> DataFrame:
    """Return the row ``key``, ``start`` and ``end`` of each maximal span of repeated bytes.

    A byte is repeated if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in
    another row, in a duplicate of its row, or elsewhere in the same text. Matches never cross row
    boundaries. ``variants_per_task`` bounds memory per task and does not affect the result.
    """
    if min_bytes <= TRIGGER_BYTES:
        raise ValueError(f"min_bytes must exceed {TRIGGER_BYTES}")
    texts = select_keyed_texts(docs).filter(F.octet_length("text") >= min_bytes)
    with temporary_stages(docs.sparkSession) as materialise:
        chunks = _find_chunks_with_shared_cores(texts, min_bytes, materialise)
        distinct_chunks = materialise(
            chunks.groupBy("core", "digest").agg(
                _has_multiple_chunks(),
                F.min(F.struct("key", "start", "size")).alias("first"),
            )
        )
        duplicate_chunks = join_lookup(
            chunks, distinct_chunks.filter("recurs"), ["core", "digest"], "left_semi"
        )
        variants = materialise(
            _find_unresolved_variants(texts, distinct_chunks, variants_per_task)
        )
        suffix_array_spans = (
            variants.filter("NOT crowded")
            .repartition("core")
            .sortWithinPartitions("core")
            .mapInArrow(
                partial(_find_spans_by_suffix_array, length=min_bytes), _SPAN_SCHEMA
            )
        )
        spans = union_by_name(
            duplicate_chunks.selectExpr("key", "start", "start + extent AS end"),
            suffix_array_spans,
            _find_spans_by_counting(variants.filter("crowded"), min_bytes),
        )
        return stage(merge_spans(spans))


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every occurrence of each repeated span.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining bytes as ``kept`` per
    row. Repeats are detected on the original input; see ``find_repeated_spans``. Texts shorter than
    ``min_bytes`` are unchanged. ``kept`` is binary because a span may split a multi-byte character.
    """
    spans = (
        find_repeated_spans(docs, min_bytes)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    texts_with_spans = join_results(
        select_keyed_texts(docs), stage(spans), "left"
    ).selectExpr(
        "key.doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "text",
    )
    return texts_with_spans.mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>,"
        " kept binary",
    )


def _has_multiple_chunks() -> Column:
    """Return an aggregate that is true if a group has several chunks, including collapsed runs."""
    return F.expr("count(*) > 1 OR bool_or(extent > size) AS recurs")


def _find_chunks_with_shared_cores(
    texts: DataFrame, length: int, materialise: Stage
) -> DataFrame:
    with temporary_stages(texts.sparkSession) as materialise_temp:
        chunks = materialise_temp(
            texts.mapInArrow(partial(_split_into_chunks, length=length), _CHUNK_SCHEMA)
        )
        shared_cores = (
            chunks.groupBy("core")
            .agg(_has_multiple_chunks())
            .filter("recurs")
            .select("core")
        )
        return materialise(
            join_lookup(chunks, materialise_temp(shared_cores), ["core"], "left_semi")
        )


def _split_into_chunks(batches: Batches, length: int) -> Batches:
    for batch in split_batches(batches):
        records = (
            (row, *chunk)
            for row, text in enumerate(to_utf8_bytes(batch["text"]))
            for chunk in _collapse_repeated_chunks(_chunk_text(text, length))
        )
        rows, starts, sizes, *other_columns = (
            np.fromiter(records, (np.uint64, 6)).view(np.int64).T
        )
        yield pa.record_batch(
            [batch["key"].take(rows), starts, sizes.astype(np.int32), *other_columns],
            names=["key", "start", "size", "extent", "core", "digest"],
        )


def _collapse_repeated_chunks(
    chunks: Iterator[tuple[int, int, int, int]],
) -> Iterator[tuple[int, ...]]:
    """Collapse each run of identical chunks, as in periodic text, into one with the run's extent."""
    for hashes, run in groupby(chunks, key=lambda chunk: chunk[2:]):
        first = next(run)
        last = max(run, default=first)
        start, size = first[:2]
        yield start, size, last[0] + size - start, *hashes


def _chunk_text(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield each chunk's start, size (to the end of its last window), core hash and digest."""
    stride = min(length // 3, _MAX_WINDOWS_PER_CHUNK)
    core_size = length - stride + 1
    digest = xxhash.xxh3_64_intdigest
    for base in range(0, len(text) - length + 1, _WINDOWS_PER_STEP):
        segment = text[base : base + _WINDOWS_PER_STEP + length - 1]
        window_starts = np.arange(len(segment) - length + 1)
        # Stepping back from the anchor by whole strides gives one offset in the window's first stride.
        core_starts = (
            window_starts + (find_anchors(segment, length) - 1 - window_starts) % stride
        )
        starts = np.flatnonzero(np.diff(core_starts, prepend=-1))
        ends = np.append(starts[1:], len(window_starts)) + length - 1
        for start, end, core_start in zip(
            starts.tolist(), ends.tolist(), core_starts[starts].tolist()
        ):
            core_hash = digest(segment[core_start : core_start + core_size])
            yield base + start, end - start, core_hash, digest(segment[start:end])


def _find_unresolved_variants(
    texts: DataFrame, distinct_chunks: DataFrame, max_variants: int
) -> DataFrame:
    """Fetch all variants' bytes for cores with several variants, at least one of them unduplicated."""
    cores = (
        distinct_chunks.groupBy("core")
        .agg(F.count("*").alias("variants"), F.bool_and("recurs").alias("all_recur"))
        .filter("variants > 1 AND NOT all_recur")
        .select("core", (F.col("variants") > max_variants).alias("crowded"))
    )
    chunks_by_key = (
        join_lookup(distinct_chunks.select("core", "first.*"), cores, ["core"])
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("start", "size", "core", "crowded")).alias("pieces")
        )
    )
    return join_results(texts.dropDuplicates(["key"]), chunks_by_key).mapInArrow(
        _extract_chunk_bytes, _VARIANT_SCHEMA
    )


def _extract_chunk_bytes(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = to_utf8_bytes(batch["text"])
        rows = np.repeat(np.arange(len(texts)), batch["pieces"].value_lengths())
        starts, sizes, cores, is_skewed = batch["pieces"].flatten().flatten()
        byte_ranges = zip(
            rows.tolist(), starts.to_numpy().tolist(), sizes.to_numpy().tolist()
        )
        chunk_bytes = [
            texts[row][start : start + size] for row, start, size in byte_ranges
        ]
        yield pa.record_batch(
            [
                batch["key"].take(rows),
                starts,
                cores,
                is_skewed,
                pa.array(chunk_bytes, pa.binary()),
            ],
            names=["key", "start", "core", "crowded", "text"],
        )


def _find_spans_by_suffix_array(batches: Batches, length: int) -> Batches:
    """Yield each chunk's span from the start of its first repeated window to the end of its last."""
    for chunks in rebatch_by_group(batches, "core", _CHUNKS_PER_SORT):
        chunk_ids, offsets, equals_next = build_window_suffix_array(
            to_utf8_bytes(chunks["text"]), length
        )
        is_repeated = np.append(equals_next, False) | np.append(False, equals_next)
        first = np.full(len(chunks), length)
        last = np.full(len(chunks), -1)
        np.minimum.at(first, chunk_ids[is_repeated], offsets[is_repeated])
        np.maximum.at(last, chunk_ids[is_repeated], offsets[is_repeated])
        starts = chunks["start"].to_numpy()
        spans = {
            "key": chunks["key"],
            "start": starts + first,
            "end": starts + last + length,
        }
        yield pa.record_batch(spans).filter(last >= 0)


def _find_spans_by_counting(variants: DataFrame, length: int) -> DataFrame:
    """Find the same spans as the suffix array method by counting window hashes across all tasks."""
    windows = variants.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("text") - length))
    ).selectExpr(
        "key",
        "start",
        "offset",
        "core",
        f"xxhash64(substr(text, offset + 1, {length})) AS content",
    )
    repeated_windows = windows.groupBy("core", "content").count().filter("count > 1")
    return (
        join_lookup(windows, repeated_windows, ["core", "content"], "left_semi")
        .groupBy("key", "start")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .selectExpr("key", "start + first AS start", f"start + last + {length} AS end")
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        deduplicated_texts = []
        for text, spans in zip(
            to_utf8_bytes(batch["text"]), batch["spans"].to_pylist()
        ):
            gap_starts = [0, *(span["end"] for span in spans)]
            gap_ends = [*(span["start"] for span in spans), len(text)]
            deduplicated_texts.append(
                b"".join(text[start:end] for start, end in zip(gap_starts, gap_ends))
            )
        yield batch.drop_columns("text").append_column(
            "kept", pa.array(deduplicated_texts, pa.binary())
        )
