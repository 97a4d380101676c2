"""Cluster items by their count error rates using k-means.

Spark ML's k-means initializes from a sample that depends on the partitioning, so its clusters can
change between runs on the same rows. To stay deterministic, this implementation initializes from a
histogram of the rates and computes means from integer sums.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import checkpoint

logger = logging.getLogger(__name__)

CLUSTERS = 4
MIN_COUNTS = 10
RATES = {
    "short_rate": "qtd_dif < 0",
    "over_rate": "qtd_dif > 0",
    "empty_rate": "qtd_wms = 0",
}

# Rates lie in [0, 1], so the histogram has at most 51^3 bins regardless of the number of items.
_HISTOGRAM_STEPS = 50
_RATE_SCALE = 1_000_000
_NUM_RESTARTS = 8
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.002


def cluster_items(counts: DataFrame, n_clusters: int = CLUSTERS) -> DataFrame:
    """Return the error rates and ``cluster_no`` of each item with at least ``MIN_COUNTS`` counts."""
    items = checkpoint(
        counts.dropna(subset=["item_id", "qtd_dif"])
        .groupBy("item_id")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.expr(f"count_if({condition}) / count(*) AS {rate}")
                for rate, condition in RATES.items()
            ),
        )
        .filter(F.col("row_count") >= MIN_COUNTS)
    )
    bin_key = F.struct(*(F.floor(F.col(rate) * _HISTOGRAM_STEPS) for rate in RATES))
    points, weights = _group_means(items, bin_key)
    if len(points) <= 1:
        return items.withColumn("cluster_no", F.lit(0))

    centroids = _init_centroids(points, weights, min(n_clusters, len(points)))
    for _ in range(_MAX_ITERATIONS):
        previous, (centroids, _) = centroids, _group_means(
            items, _nearest_centroid(centroids)
        )
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE
        ):
            break
    else:
        logger.warning(
            "the clusters were still moving after %d passes", _MAX_ITERATIONS
        )
    return items.withColumn("cluster_no", _nearest_centroid(centroids))


def _group_means(items: DataFrame, group_key: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean rates and size of each group, sorted by group key."""
    sums = (F.expr(f"sum(bigint({rate} * {_RATE_SCALE}))") for rate in RATES)
    groups = sorted(items.groupBy(group_key).agg(F.count("*"), *sums).collect())
    totals = np.array([row[1:] for row in groups], dtype=float).reshape(
        -1, 1 + len(RATES)
    )
    return totals[:, 1:] / totals[:, :1] / _RATE_SCALE, totals[:, 0]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each item."""
    distances = (
        " + ".join(f"pow({rate} - {value}D, 2)" for rate, value in zip(RATES, centroid))
        for centroid in centroids
    )
    candidates = (
        f"struct({dist} AS distance, {i} AS number)" for i, dist in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(n_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            member_weights = weights * (
                squared_distances(centroids).argmin(axis=1) == np.c_[:n_clusters]
            )
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            means = np.divide(
                member_weights @ points,
                cluster_sizes,
                out=centroids.copy(),
                where=cluster_sizes > 0,
            )
            if np.array_equal(means, centroids):
                break
            centroids = means
        return centroids

    runs = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
