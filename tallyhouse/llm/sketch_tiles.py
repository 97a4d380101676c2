"""Pairwise comparison of bit sketches within buckets, tiled to bound the work per task.

Each member row has the ``MEMBER_COLUMNS`` and its ``bucket``, plus that bucket's ``size``,
``pivot``, ``largest`` component and ``n_outside``, the number of members in other components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import estimate_num_partitions
from tallyhouse.llm.batches import Batches, split_ranges_by_size, rebatch_by_group
from tallyhouse.llm.parity_sketch import SimilarityConfig

# Number of bucket ids stored per member, used to deduplicate most pairs that share several buckets.
FIRST_BUCKETS = 6
MEMBER_COLUMNS = ("node", "component", "n_shingles", "bits", "first_buckets")

_TILE_SIDE = 1024
_PAIRS_PER_TASK = 1 << 24
_PAIRS_PER_STEP = 1 << 14


def find_pivot_pairs(
    members: DataFrame, similarity: SimilarityConfig, n_comparisons: int
) -> DataFrame:
    """Return each component's ``node`` and pivot ``peer`` with the smallest sketch distance."""
    flagged_members = members.selectExpr("*", "node = pivot AS probes", "1 AS n_probes")
    compare = partial(_match_pivots, percent=similarity.percent)
    pairs = _partition_into_tiles(flagged_members, n_comparisons).mapInArrow(
        compare, "component bigint, node bigint, peer bigint, distance double"
    )
    closest_pair = F.min(F.struct("distance", "node", "peer")).alias("pair")
    return pairs.groupBy("component").agg(closest_pair).select("pair.node", "pair.peer")


def pairs_with_outsiders(
    members: DataFrame, similarity: SimilarityConfig, n_comparisons: int, crowd: float
) -> DataFrame:
    """Return candidate ``(node, peer)`` pairs from the same bucket but different components.

    If a probe has more than ``crowd`` candidates in a tile, only its closest pair is emitted, with
    ``is_deferring`` set to show that the others were deferred.
    """
    flagged_members = members.selectExpr(
        "*", "component != largest AS probes", "n_outside AS n_probes"
    )
    compare = partial(_match_across_components, percent=similarity.percent, crowd=crowd)
    return (
        _partition_into_tiles(flagged_members, n_comparisons)
        .mapInArrow(compare, "node bigint, peer bigint, is_deferring boolean")
        .groupBy("node", "peer")
        .agg(F.max("is_deferring").alias("is_deferring"))
    )


def _partition_into_tiles(members: DataFrame, n_comparisons: int) -> DataFrame:
    """Co-locate a bucket's ``n_probes`` probes (rows where ``probes`` is true) with all its members.

    Each bucket is split into a grid of tiles, and each member is assigned to one tile. Members are
    replicated across that tile's row, and probes also across its column. A bucket that fits in a
    single tile therefore shuffles only one row per member.
    """
    n_rows, n_columns = (
        f"ceil({count_col} / {_TILE_SIDE})" for count_col in ("size", "n_probes")
    )
    row = f"pmod(node, {n_rows})"
    column = f"pmod(xxhash64(node), {n_columns})"
    row_tiles = f"""transform(sequence(0, {n_columns} - 1), i -> struct(
        xxhash64(bucket, {row}, i) AS tile, true AS is_member, probes AND i = {column} AS is_probe))
    """
    column_tiles = f"""transform(array_remove(sequence(0, {n_rows} - 1), {row}), i -> struct(
        xxhash64(bucket, i, {column}) AS tile, false AS is_member, true AS is_probe))
    """
    tile_assignments = f"inline({row_tiles} || if(probes, {column_tiles}, array()))"
    return (
        members.selectExpr(tile_assignments, "bucket", *MEMBER_COLUMNS)
        .repartition(
            estimate_num_partitions(
                members.sparkSession, n_comparisons, _PAIRS_PER_TASK
            ),
            "tile",
        )
        .sortWithinPartitions("tile")
    )


def _match_pivots(batches: Batches, percent: int) -> Batches:
    for batch in rebatch_by_group(batches, "tile", _TILE_SIDE):
        node = batch["node"].to_numpy()
        component = batch["component"].to_numpy()
        for probes, members, distances in _find_candidate_pairs(batch, percent):
            yield pa.record_batch(
                [component[members], node[members], node[probes], distances],
                names=["component", "node", "peer", "distance"],
            )


def _match_across_components(batches: Batches, percent: int, crowd: float) -> Batches:
    for batch in rebatch_by_group(batches, "tile", _TILE_SIDE):
        node = batch["node"].to_numpy()
        bucket = batch["bucket"].to_numpy()
        first_buckets = (
            batch["first_buckets"].flatten().to_numpy().reshape(len(batch), -1)
        )
        for pairs in _find_candidate_pairs(batch, percent):
            probes, members, _ = pairs
            is_shared = (
                first_buckets[probes, :, None] == first_buckets[members, None, :]
            ).any(axis=2)
            in_earlier_bucket = (
                is_shared & (first_buckets[probes] < bucket[probes, None])
            ).any(axis=1)
            probes, members, distances = (
                values[~in_earlier_bucket] for values in pairs
            )

            order = np.lexsort((node[members], distances, probes))
            probes, members = probes[order], members[order]
            is_closest = np.diff(probes, prepend=-1) != 0
            exceeds_limit = np.bincount(probes)[probes] > crowd
            endpoints = node[probes], node[members]
            yield pa.record_batch(
                [np.minimum(*endpoints), np.maximum(*endpoints), exceeds_limit],
                names=["node", "peer", "is_deferring"],
            ).filter(~exceeds_limit | is_closest)


def _find_candidate_pairs(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find cross-component pairs that pass both the size filter and the Hamming distance filter.

    Yields batches of probe row indices, member row indices and distances.
    """
    tile, component, size = (
        batch[name].to_numpy() for name in ("tile", "component", "n_shingles")
    )
    bits = batch["bits"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    probes = np.flatnonzero(batch["is_probe"].to_numpy(zero_copy_only=False))
    members = np.flatnonzero(batch["is_member"].to_numpy(zero_copy_only=False))
    tile_starts = np.searchsorted(tile[members], tile[probes])
    pairs_per_probe = (
        np.searchsorted(tile[members], tile[probes], "right") - tile_starts
    )
    for start, stop in split_ranges_by_size(pairs_per_probe, _PAIRS_PER_STEP):
        counts = pairs_per_probe[start:stop]
        probe_rows = np.repeat(probes[start:stop], counts)
        offsets = np.repeat(
            tile_starts[start:stop] - (np.cumsum(counts) - counts), counts
        )
        member_rows = members[np.arange(len(probe_rows)) + offsets]
        hamming = np.bitwise_count(bits[probe_rows] ^ bits[member_rows]).sum(
            axis=1, dtype=np.int64
        )
        min_differences = np.maximum(
            hamming, np.abs(size[probe_rows] - size[member_rows])
        )
        total_sizes = size[probe_rows] + size[member_rows]
        is_candidate = min_differences * (100 + percent) <= total_sizes * (
            100 - percent
        )
        is_candidate &= component[probe_rows] != component[member_rows]
        yield probe_rows[is_candidate], member_rows[is_candidate], (
            min_differences / total_sizes
        )[is_candidate]
