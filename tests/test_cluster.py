"""Tests for scratch directory resolution and shuffle partition tuning."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.cluster import (
    configure_session,
    new_scratch_path,
    get_scratch_root,
    tune_shuffle_partitions,
    stage,
    temporary_stages,
)
from tallyhouse.errors import TallyhouseError


def make_fake_cluster_session(**conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch/"})
    first, second = (new_scratch_path(session, "run") for _ in range(2))
    assert first.startswith("hdfs:///scratch/tallyhouse/")
    assert first != second


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session())


def test_stage_writes_files_under_scratch_root(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        get_scratch_root(spark).removeprefix("file:") in file for file in files
    )


def test_shuffle_partitions_grow_with_input_size_unless_set_explicitly(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    tune_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(conf_key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 1 << 40)
    assert session.conf.get(conf_key) == "32768"
    for input_bytes, expected_partitions in ((1 << 30, "32768"), (1 << 41, "65536")):
        tune_shuffle_partitions(session, input_bytes)
        assert session.conf.get(conf_key) == expected_partitions


def test_configure_session_applies_defaults_only_to_unset_keys(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    configure_session(session)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert session.conf.get("spark.sql.adaptive.enabled") == "false"


def test_partition_discovery_parallelism_scales_with_cores(spark):
    session = spark.newSession()
    configure_session(session)
    n_tasks = int(
        session.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    )
    assert n_tasks == max(2 * spark.sparkContext.defaultParallelism, 32)


def test_temporary_stages_are_deleted_on_exit(spark):
    with temporary_stages(spark) as materialize:
        files = [
            Path.from_uri(file) for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
