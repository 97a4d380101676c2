"""Count the segments that are unique to each segment sketch."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.cluster import estimate_scan_bytes
from tallyhouse.llm.batches import Batches, split_ranges_by_size

_PACKED_SCHEMA = "range bigint, keys array<bigint>, values array<bigint>"

_SEGMENTS_PER_SORT = 2_000_000
# Sentinel that replaces the sketch hash when a segment belongs to multiple sketches.
_MULTIPLE_OWNERS = 0


def count_unshared_segments(sketches: DataFrame) -> DataFrame:
    """Count the ``segments`` unique to each ``sketch``, omitting sketches that have none.

    Segments are grouped by value, then those with a single owner are grouped by sketch. These are
    the join's most numerous records, so they are shuffled as one array per batch and key bucket.
    """
    n_ranges = estimate_scan_bytes(sketches) // (8 * _SEGMENTS_PER_SORT) + 1
    return (
        sketches.select("sketch", "segments")
        .mapInArrow(partial(_pack_segments, n_ranges=n_ranges), _PACKED_SCHEMA)
        .groupBy("range")
        .applyInArrow(
            lambda segments: _pack_unique_owners(segments, n_ranges), _PACKED_SCHEMA
        )
        .groupBy("range")
        .applyInArrow(_sum_counts, "sketch bigint, unshared bigint")
    )


def _find_unique_owners(
    segments: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate segments in input order, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    order = np.argsort(segments)
    sorted_segments = segments[order]
    sorted_owners = owners[order]
    starts = np.flatnonzero(np.diff(sorted_segments, prepend=~sorted_segments[:1]))
    is_shared = np.minimum.reduceat(sorted_owners, starts) != np.maximum.reduceat(
        sorted_owners, starts
    )
    owners = owners.copy()
    owners[order[starts[is_shared]]] = _MULTIPLE_OWNERS
    distinct_indices = np.sort(order[starts])
    return segments[distinct_indices], owners[distinct_indices]


def _pack(keys: np.ndarray, values: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    buckets = (keys % n_ranges).astype(np.min_scalar_type(n_ranges))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    offsets = np.cumulative_sum(counts, include_initial=True)
    lists = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in (keys, values)
    )
    return pa.record_batch(
        [bucket_ids.astype(np.int64), *lists], names=["range", "keys", "values"]
    )


def _unpack(packed: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(packed[name]).to_numpy() for name in ("keys", "values")]


def _pack_segments(batches: Batches, n_ranges: int) -> Batches:
    for batch in batches:
        sizes = batch["segments"].value_lengths().to_numpy()
        for start, stop in split_ranges_by_size(sizes, _SEGMENTS_PER_SORT):
            segments = batch["segments"][start:stop].flatten().to_numpy()
            owners = np.repeat(
                batch["sketch"][start:stop].to_numpy(), sizes[start:stop]
            )
            yield _pack(*_find_unique_owners(segments, owners), n_ranges)


def _pack_unique_owners(segments: pa.Table, n_ranges: int) -> pa.Table:
    _, owners = _find_unique_owners(*_unpack(segments))
    sketches, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return pa.Table.from_batches([_pack(sketches, counts, n_ranges)])


def _sum_counts(packed: pa.Table) -> pa.Table:
    owners, counts = _unpack(packed)
    sketches, inverse = np.unique(owners, return_inverse=True)
    return pa.table(
        {"sketch": sketches, "unshared": np.bincount(inverse, counts).astype(np.int64)}
    )
