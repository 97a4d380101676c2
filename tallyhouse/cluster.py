"""Cluster utilities for session configuration, shared scratch storage and size estimation."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.errors import TallyhouseError
from tallyhouse.sinks.storage import Storage

# Settings that can be changed at runtime.
_QUERY_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Intermediate results are written to files, so shuffle files can be deleted after each step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers hold several copies of each batch outside the Spark-managed heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

SESSION_SETTINGS = _QUERY_SETTINGS | {
    "spark.ui.enabled": "false",
    # With thousands of partitions, Spark otherwise averages block sizes and can't detect skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Stage = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_PER_CORE = 64 << 20

# By default, Spark runs one file-listing task per daily partition, regardless of the core count.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 32

# Sheet text is about eight times larger in a shuffle than in its source files.
_INPUT_BYTES_PER_PARTITION = 32 << 20
_MAX_PARTITIONS = 400_000


def build_session() -> SparkSession:
    """Build the CLI's Spark session, leaving master and resource settings to ``spark-submit``."""
    return (
        SparkSession.builder.appName("tallyhouse")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> None:
    """Apply runtime defaults, such as skew join handling and shuffle cleanup, to a session.

    Settings that are already explicitly configured are preserved.
    """
    n_listing_tasks = max(
        2 * spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM
    )
    for key, value in (
        _QUERY_SETTINGS | {_LISTING_PARALLELISM_KEY: n_listing_tasks}
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the input size, unless the user has set one.

    Subsequent calls can only increase the count. Adaptive query execution coalesces partitions
    for small shuffles.
    """
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    last_tuned_key = "spark.tallyhouse.chosenPartitions"
    current = spark.conf.get(partitions_key, None)
    is_user_configured = current is not None and current != spark.conf.get(
        last_tuned_key, None
    )
    if is_user_configured or spark.conf.get("spark.sql.shuffle.partitions", None):
        return
    n_partitions = max(
        estimate_num_partitions(spark, input_bytes, _INPUT_BYTES_PER_PARTITION),
        int(current or 0),
    )
    spark.conf.set(last_tuned_key, n_partitions)
    spark.conf.set(partitions_key, n_partitions)


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Estimate the partition count for a workload, with at least one partition per core."""
    n_partitions = min(-(-total_size // partition_size), _MAX_PARTITIONS)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def configure_session_for(rows: DataFrame) -> DataFrame:
    """Configure the DataFrame's session, tune its shuffle partitions and return ``rows``."""
    configure_session(rows.sparkSession)
    tune_shuffle_partitions(rows.sparkSession, estimate_scan_bytes(rows))
    return rows


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that limits batch size so a backlog can't overload the cluster."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def folder_name(path: str | os.PathLike) -> str:
    """Return the path without trailing slashes; reject blank paths, which would mean the root."""
    path_str = os.fspath(path)
    if not path_str.strip():
        raise ValueError("a folder's name must not be blank")
    return path_str.rstrip("/")


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise TallyhouseError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return (
        f"{folder_name(get_scratch_root(spark))}/tallyhouse/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared scratch storage so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage.

    This has more overhead than ``checkpoint``, but supports pruning and gives accurate size
    statistics. Use it in iterative jobs: a checkpoint inherits its plan's size estimate, which
    every join multiplies.
    """
    return _materialize_as_parquet(rows, new_scratch_path(rows.sparkSession, "stage"))


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function for intermediate results and delete its files on exit."""
    staging_dir = new_scratch_path(spark, "work")
    try:
        yield lambda rows: _materialize_as_parquet(
            rows, f"{staging_dir}/{uuid.uuid4().hex}"
        )
    finally:
        Storage(spark, staging_dir).remove()


def _materialize_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables, excluding any of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def has_join(rows: DataFrame) -> bool:
    """Return whether the optimized plan for ``rows`` contains a join."""
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return rows._jdf.queryExecution().optimizedPlan().containsPattern(patterns.JOIN())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
