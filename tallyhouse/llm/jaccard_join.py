"""Exact near-duplicate clustering by n-gram Jaccard similarity, using a parity-sketch join.

The symmetric difference of two matching shingle sets is bounded by ``allowance``, so their sketches
differ in at most that many segments. By the pigeonhole principle, they agree on at least one of any
allowance + 1 segments:

1. Sketch each text in the one or two size bands where it can have matches. Prune sets with more
   unshared segments than their allowance, since they cannot match. This removes most of a corpus.
2. Assign each remaining distinct set to the buckets of its allowance + 1 rarest segments (prefix
   filtering). Matching sets share a bucket, while frequent boilerplate segments are left out.
3. Verify each set against one pivot, the most representative set in its buckets. A cluster of
   near-duplicates therefore costs one comparison per member.
4. Skip buckets whose members now belong to a single connected component. In the others, compare
   members outside the largest component with the rest, in tiles of bounded size: first by the
   Hamming distance of their bit sketches, and then by exact Jaccard similarity.

A pair is skipped only if it provably cannot match or is already connected. The components are
exact, up to 64-bit hash collisions.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import Stage, stage, temporary_stages
from tallyhouse.llm.batches import Batches, split_batches
from tallyhouse.llm.documents import (
    KEY_FIELD,
    select_keyed_texts,
    select_one_row_per_key,
    join_results,
)
from tallyhouse.llm.parity_sketch import (
    SimilarityConfig,
    compute_bit_sketch,
    compute_segment_keys,
    compute_segment_sketch,
    compute_shingle_sets,
)
from tallyhouse.llm.sketch_tiles import (
    FIRST_BUCKETS,
    MEMBER_COLUMNS,
    pairs_with_outsiders,
    find_pivot_pairs,
)
from tallyhouse.llm.unshared_segments import count_unshared_segments
from tallyhouse.operators.components import EDGES_PER_MERGE, connected_components
from tallyhouse.operators.joins import join_lookup, union_by_name

_SKETCH_SCHEMA = (
    f"{KEY_FIELD}, set_id string, n_shingles bigint, band bigint, allowance bigint,"
    " segments array<bigint>"
)
_SHINGLE_SET_SCHEMA = (
    "set_id string, n_shingles bigint, shingles array<bigint>, bits array<bigint>,"
    " bands array<struct<allowance: bigint, segments: array<bigint>>>, oddness double"
)

# Segments per allowed difference. Higher resolution separates texts that share more boilerplate,
# so the full corpus gets coarse sketches and only the remaining candidates get fine ones.
_COARSE_RESOLUTION = 1.25
_FINE_RESOLUTION = 2.0
# Without extra segments, a short text's few segments would often be empty and match by chance.
_EXTRA_SEGMENTS = 8

# Another pivot round only pays off while the remaining comparisons per member exceed this.
_COMPARISONS_PER_ROUND = 1024
# A set outside the largest component with more candidate matches than this in a tile will almost
# certainly merge with them. Verify only its closest pair first, and defer the others to the next
# round, if they are still needed.
_CROWD = 32


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate clusters and the verified edges that connect them.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``component_id``,
    ``component_size``, ``kept``, ``key``, and a ``set_id`` shared by rows with identical shingle
    sets. ``links`` has ``set_id``, ``peer_set_id`` and ``jaccard`` for at least enough edges to
    span every component.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    all_links: bool = False,
) -> NearDuplicates:
    """Cluster rows into the connected components of their text similarity graph.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle length forms a single shingle; a text without words matches nothing. ``component_id`` is
    the cluster's smallest id, or null if all its ids are null. ``kept`` marks the row with that id
    and its exact duplicates. If different texts share that id, the smallest hash breaks the tie.

    With ``all_links``, return every matching pair of distinct sets. The clusters are the same, but
    the number of edges grows quadratically with the size of a near-duplicate cluster.
    """
    with temporary_stages(docs.sparkSession) as stage_temp:
        rows, sets = _find_candidate_sets(docs, similarity, stage_temp)
        pivot_pairs = stage_temp(
            _verify_pairs(_assign_buckets_and_pivots(sets), sets, similarity)
        )
        find_edges = _find_all_edges if all_links else _find_spanning_edges
        edges = stage(find_edges(pivot_pairs, sets, similarity, stage_temp))
    return NearDuplicates(
        _assign_components(rows, stage(_find_component_roots(edges))), edges
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per cluster, keeping the smallest id."""
    members = find_near_duplicates(docs, similarity).members
    return select_one_row_per_key(docs, members.filter("kept").select("key"))


def _compute_band_sketch(
    shingles: np.ndarray, band: int, similarity: SimilarityConfig, resolution: float
) -> tuple[int, np.ndarray]:
    """Return a set's maximum symmetric difference and segment sketch for a size band."""
    n_segments = int(resolution * similarity.allowance(band)) + _EXTRA_SEGMENTS
    return similarity.allowance(min(len(shingles), band)), compute_segment_sketch(
        shingles, n_segments
    )


def _sketch_texts(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Emit one row per text and band, with the join keys of its non-empty coarse segments."""
    for batch in split_batches(batches):
        records = []
        for row_index, shingles in enumerate(
            compute_shingle_sets(batch["text"], similarity.shingle_words)
        ):
            set_id = xxhash.xxh3_128_hexdigest(shingles)
            for band in similarity.bands(len(shingles)):
                allowance, sketch = _compute_band_sketch(
                    shingles, band, similarity, _COARSE_RESOLUTION
                )
                segment_keys = compute_segment_keys(sketch, band)[sketch != 0]
                records.append(
                    (row_index, set_id, len(shingles), band, allowance, segment_keys)
                )
        row_indices, *columns = map(list, zip(*records))
        yield pa.record_batch(
            [batch["key"].take(row_indices), *columns],
            names=["key", "set_id", "n_shingles", "band", "allowance", "segments"],
        )


def _compute_set_features(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Emit one row per text, with its shingles, bit sketch and all fine segment keys."""

    def compute_features(shingles: np.ndarray) -> dict:
        bands = []
        for band in similarity.bands(len(shingles)):
            allowance, sketch = _compute_band_sketch(
                shingles, band, similarity, _FINE_RESOLUTION
            )
            bands.append(
                {"allowance": allowance, "segments": compute_segment_keys(sketch, band)}
            )
        return {
            "set_id": xxhash.xxh3_128_hexdigest(shingles),
            "n_shingles": len(shingles),
            "shingles": shingles.view(np.int64),
            "bits": compute_bit_sketch(shingles),
            "bands": bands,
        }

    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        feature_batch = pa.RecordBatch.from_pylist(
            [compute_features(shingles) for shingles in sets]
        )
        yield feature_batch.append_column("oddness", batch["oddness"])


def _find_candidate_sets(
    docs: DataFrame, similarity: SimilarityConfig, keep: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the distinct candidate sets, each with a ``node`` id.

    ``oddness`` is the ratio of a set's unshared segments to its allowance. A tiny offset derived
    from the node id is added to break ties.
    """
    texts = select_keyed_texts(docs)
    with temporary_stages(docs.sparkSession) as stage_sketches:
        sketches = stage_sketches(
            texts.mapInArrow(
                partial(_sketch_texts, similarity=similarity), _SKETCH_SCHEMA
            )
        ).withColumn("sketch", F.xxhash64("set_id", "band"))
        candidates = keep(
            union_by_name(
                sketches.select("sketch", "key", "allowance"),
                count_unshared_segments(sketches),
            )
            .groupBy("sketch")
            .agg(
                F.min("key").alias("key"),
                F.expr(
                    "try_divide(coalesce(sum(unshared), 0), max(allowance)) AS oddness"
                ),
            )
            .filter("oddness <= 1")
        )
        rows = stage(
            sketches.filter("band >= n_shingles").select("key", "set_id", "n_shingles")
        )
    candidates = candidates.groupBy("key").agg(F.min("oddness").alias("oddness"))
    return rows, keep(
        join_results(texts.dropDuplicates(["key"]), candidates)
        .mapInArrow(
            partial(_compute_set_features, similarity=similarity), _SHINGLE_SET_SCHEMA
        )
        .withColumn("node", F.xxhash64("set_id"))
        .withColumn("oddness", F.col("oddness") + F.col("node") / 2.0**83)
    )


def _assign_buckets_and_pivots(sets: DataFrame) -> DataFrame:
    """Assign each ``node`` its ``buckets`` and a pivot ``peer``, their lowest-``oddness`` set.

    A bucket id is the XOR of the nodes that contain its segment, so segments that occur in exactly
    the same sets collapse into one bucket.
    """
    node_segments = sets.select(
        "node", F.posexplode("bands").alias("band_no", "band")
    ).selectExpr(
        "node",
        "band_no",
        "size(band.segments) - band.allowance AS first_rare_place",
        "explode(band.segments) AS segment",
    )
    shared_segments = (
        sets.select(
            "oddness", "node", F.explode(F.flatten("bands.segments")).alias("segment")
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("holders"),
            F.bit_xor("node").alias("bucket"),
            F.min("oddness").alias("oddness"),
            F.min_by("node", "oddness").alias("pivot"),
        )
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node", "band_no").orderBy(
        F.desc("holders"), "segment"
    )
    first_buckets = (
        F.expr(f"buckets[{i} % size(buckets)]") for i in range(FIRST_BUCKETS)
    )
    return (
        join_lookup(node_segments, shared_segments, ["segment"])
        .repartition("node")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= first_rare_place")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set("bucket")).alias("buckets"),
            F.min_by("pivot", "oddness").alias("peer"),
        )
        .withColumn("first_buckets", F.array(*first_buckets))
    )


def _find_all_edges(
    linked: DataFrame, sets: DataFrame, similarity: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Find every edge by treating each set as a singleton component."""
    members = _explode_bucket_members(linked.withColumn("component", F.col("node")))
    buckets = keep(_find_unresolved_buckets(members, 0))
    (comparisons,) = buckets.selectExpr("coalesce(sum(size * n_outside), 0)").first()
    members = join_lookup(members, buckets, ["bucket"])
    pairs = pairs_with_outsiders(members, similarity, comparisons, crowd=math.inf)
    return _select_verified_edges(_verify_pairs(pairs, sets, similarity))


def _find_spanning_edges(
    linked: DataFrame, sets: DataFrame, similarity: SimilarityConfig, keep: Stage
) -> DataFrame:
    """Return the pivot edges plus further edges that merge components within a bucket.

    Hot buckets, which would need too many comparisons per member, first get separate rounds with
    random pivots. A bucket is never revisited once all members outside its largest component have
    been compared and all their candidate pairs verified.
    """
    edges = _select_verified_edges(linked)
    prev_hot_comparisons = math.inf
    pending_buckets = None
    labeled_nodes = linked.withColumn("component", F.expr("if(is_link, peer, node)"))
    is_hot_bucket = f"n_outside > {_COMPARISONS_PER_ROUND}"
    for iteration in count():
        members = _explode_bucket_members(labeled_nodes)
        buckets = _find_unresolved_buckets(members, iteration)
        if pending_buckets is not None:
            buckets = join_lookup(buckets, pending_buckets, ["bucket"], "left_semi")
        buckets = keep(buckets)
        comparisons, n_hot_members, hot_comparisons = buckets.selectExpr(
            "sum(size * n_outside)",
            f"sum(if({is_hot_bucket}, size, 0))",
            f"sum(if({is_hot_bucket}, size * n_outside, 0))",
        ).first()
        if not comparisons:
            return edges
        use_pivots = 0 < hot_comparisons < prev_hot_comparisons / 2
        if use_pivots:
            members = join_lookup(members, buckets.filter(is_hot_bucket), ["bucket"])
            pairs = find_pivot_pairs(members, similarity, n_hot_members)
        else:
            members = join_lookup(members, buckets, ["bucket"])
            pairs = pairs_with_outsiders(
                members, similarity, comparisons, _CROWD * 4**iteration
            )
        verified_pairs = keep(_verify_pairs(pairs, sets, similarity).drop("bits"))
        edges = union_by_name(edges, _select_verified_edges(verified_pairs))
        if not use_pivots:
            deferred_nodes = verified_pairs.filter("is_deferring").select("node")
            if not deferred_nodes.count():
                return edges
            deferred_nodes = join_lookup(linked, deferred_nodes, ["node"], "left_semi")
            pending_buckets = deferred_nodes.select(
                F.explode("buckets").alias("bucket")
            ).distinct()
        labeled_nodes = join_lookup(
            linked, keep(_find_component_roots(edges)), ["set_id"], "left"
        ).withColumn("component", F.xxhash64(F.coalesce("root", "set_id")))
        prev_hot_comparisons = hot_comparisons


def _explode_bucket_members(labeled_nodes: DataFrame) -> DataFrame:
    return labeled_nodes.select(*MEMBER_COLUMNS, F.explode("buckets").alias("bucket"))


def _find_unresolved_buckets(members: DataFrame, iteration: int) -> DataFrame:
    """Find buckets spanning several components; ``n_outside`` counts members not in the largest."""
    sample_key = F.struct(F.xxhash64(F.lit(iteration), "bucket", "node"), "node")
    return (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"), F.max(sample_key).alias("lot"))
        .groupBy("bucket")
        .agg(
            F.sum("n").alias("size"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.max(F.struct("n", "component"))["component"].alias("largest"),
            F.max("lot")["node"].alias("pivot"),
        )
        .filter("n_outside > 0")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each ``node`` and ``peer`` to its set, compute Jaccard similarity, and flag matches."""
    peer_sets = sets.selectExpr(
        "node AS peer", "set_id AS peer_set_id", "shingles AS peer_shingles"
    )
    intersection_size = F.size(F.array_intersect("shingles", "peer_shingles")).cast(
        "bigint"
    )
    return (
        join_lookup(
            join_lookup(pairs, sets.drop("bands", "oddness"), ["node"]),
            peer_sets,
            ["peer"],
        )
        .withColumn("common", intersection_size)
        .withColumn(
            "either", F.size("shingles") + F.size("peer_shingles") - F.col("common")
        )
        .selectExpr(
            "* EXCEPT (shingles, peer_shingles, common, either)",
            f"100 * common >= {similarity.percent} * either AS is_link",
            "common / either AS jaccard",
        )
    )


def _select_verified_edges(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.filter("is_link AND node != peer").select(
        "set_id", "peer_set_id", "jaccard"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``set_id`` in the edge list to the ``root`` of its connected component."""
    # Coalesce into full partitions so each task merges most of its edges locally, saving passes.
    coalesced_edges = edges.coalesce(edges.count() // EDGES_PER_MERGE + 1)
    graph = coalesced_edges.selectExpr("set_id AS node", "peer_set_id AS peer")
    return connected_components(graph).selectExpr("node AS set_id", "root")


def _assign_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Join the component assignments of the distinct sets back to the input rows."""
    clustered_rows = join_lookup(rows, roots, ["set_id"], "left").withColumn(
        "family", F.expr("if(n_shingles = 0, to_json(key), coalesce(root, set_id))")
    )
    cluster_stats = clustered_rows.groupBy("family").agg(
        F.expr("min(struct(key.doc_id IS NULL, key)).key").alias("first"),
        F.count("*").alias("component_size"),
    )
    return join_lookup(clustered_rows, cluster_stats, ["family"]).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "component_size",
        "key = first AS kept",
        "key",
        "set_id",
    )
