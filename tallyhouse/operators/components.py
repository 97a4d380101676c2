"""Connected components of a graph represented as a ``node``-``peer`` edge list.

Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Each component converges to a star rooted at its minimum node in a number of
iterations logarithmic in its size. Running union-find within each partition between iterations
eliminates most of them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint, stage
from tallyhouse.operators.joins import join_lookup

# Edges buffered per local merge. Bounds task memory without affecting the result.
EDGES_PER_MERGE = 1_000_000


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``node`` with its component's ``root`` (minimum node) and ``size``.

    Node IDs are strings, namespaced by the ``scope`` columns. A node with only a self-loop forms
    a singleton component. All columns must be non-null.
    """
    stars = checkpoint(_merge_within_partitions(edges, scope))
    while not _has_converged(stars, scope):
        stars = stage(
            _merge_within_partitions(
                _small_star(_large_star(stars, scope), scope), scope
            )
        )
    members = stars.withColumnRenamed("peer", "root").distinct()
    sizes = members.groupBy(*scope, "root").agg(F.count("*").alias("size"))
    return join_lookup(members, sizes, [*scope, "root"])


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *scope, "inline(array(struct(node, peer), struct(peer AS node, node AS peer)))"
    )


def _with_min_neighbor(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    min_neighbors = edges.groupBy(*scope, "node").agg(
        F.min(F.least("node", "peer")).alias("smallest")
    )
    return join_lookup(edges, min_neighbors, [*scope, "node"])


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    return (
        _with_min_neighbor(_symmetrize_edges(edges, scope), scope)
        .filter("peer >= node")
        .selectExpr(*scope, "peer AS node", "smallest AS peer")
        .distinct()
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    return _with_min_neighbor(edges, scope).selectExpr(
        *scope, "explode(array(node, peer)) AS node", "smallest AS peer"
    )


def _has_converged(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Check whether every node points to a single root and every root points only to itself."""
    pointers = edges.selectExpr(*scope, "explode(array(node, peer)) AS node", "peer")
    return (
        pointers.distinct()
        .groupBy(*scope, "node")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _merge_within_partitions(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Collapse each partition's edges into stars, preserving connectivity. Roots get self-loops."""
    edges = edges.select(*scope, "node", "peer").distinct()
    if scope:
        edges = edges.hint("rebalance", *scope)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= EDGES_PER_MERGE:
                yield from _union_find(pa.Table.from_batches(buffer)).to_batches()
                buffer, edge_count = [], 0
        if edge_count:
            yield from _union_find(pa.Table.from_batches(buffer)).to_batches()

    return edges.mapInArrow(
        merge_batches, ", ".join(f"{name} string" for name in edges.columns)
    )


def _union_find(edges: pa.Table) -> pa.Table:
    """Run union-find on a chunk of edges, mapping each node to its minimum reachable node."""
    *scope, node, peer = edges.columns
    endpoint_columns = [pa.chunked_array(column.chunks * 2) for column in scope]
    endpoint_columns.append(pa.chunked_array(node.chunks + peer.chunks))

    node_ids = np.zeros(2 * edges.num_rows, dtype=np.int64)
    for column in endpoint_columns:
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, node_ids = np.unique(
            node_ids * (len(node_ids) + 1) + ranks,
            return_index=True,
            return_inverse=True,
        )

    left, right = np.split(node_ids, 2)
    root = np.arange(len(first_indices))
    while (root[left] != root[right]).any():
        root_pairs = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, root_pairs[1], root_pairs[0])
        while (root[root] != root).any():
            root = root[root]
    stars = [
        *(column.take(first_indices) for column in endpoint_columns),
        endpoint_columns[-1].take(first_indices[root]),
    ]
    return pa.table(stars, names=edges.column_names)
