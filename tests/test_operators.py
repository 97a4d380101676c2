"""Tests comparing the generic operators with brute-force results on multi-partition data."""

import random
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup, join_as_of
from tallyhouse.operators.listing import with_batch_numbers
from tallyhouse.operators.ordering import with_running_sums
from tallyhouse.reports.mixups import misplaced_pairs
from tests.support import values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_sums_cross_range_partition_boundaries(spark, settings):
    settings(NO_COALESCING)
    rows = [
        (group, position, position % 7)
        for group in ("a", "b", None)
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "group string, place int, amount int")
    result_df = with_running_sums(
        df, ["group"], [F.desc("place")], {"so_far": F.col("amount")}
    )
    expected = list(accumulate(position % 7 for position in reversed(range(300))))[::-1]
    assert values(result_df, "group", "place", "so_far", "so_far_total") == [
        (group, position, expected[position], expected[0])
        for group, position, _ in rows
    ]


def test_batch_numbers_handle_tied_upload_times(spark, settings):
    settings(NO_COALESCING)
    files_df = spark.range(1000).selectExpr(
        "id AS file_id", "'counts' AS folder", "0 AS modified_at"
    )
    assert values(with_batch_numbers(files_df), "file_id", "batch_no") == [
        (file_id, file_id // 450 + 1) for file_id in range(1000)
    ]


def find_components_by_search(edges):
    neighbours = {}
    for scope, node, peer in edges:
        neighbours.setdefault((scope, node), set()).add((scope, peer))
        neighbours.setdefault((scope, peer), set()).add((scope, node))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        unvisited -= component
        rows += [(*member, min(component)[1], len(component)) for member in component]
    return sorted(rows)


@pytest.mark.parametrize("scope", [(), ("scope",)])
def test_connected_components_of_chains_stars_and_isolated_nodes(
    spark, settings, scope
):
    settings(NO_COALESCING)
    rng = random.Random(5)
    chain = [str(number) for number in rng.sample(range(3000), 3000)]
    edges = [("x", *pair) for pair in zip(chain, chain[1:])]
    edges += [("x", f"s{step:04}", f"s{step + 1:04}") for step in range(1000)]
    edges += [("x", "zhub", f"spoke{number}") for number in range(2000)]
    edges += [
        ("x", f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(500)
    ]
    edges += [("x", "loner", "loner"), ("x", "📦", "\N{REPLACEMENT CHARACTER}")]
    if scope:
        edges += [("y", "1", "zhub"), ("y", "2", "2")]
    edges_df = spark.createDataFrame(edges, "scope string, node string, peer string")
    actual = values(
        connected_components(edges_df, scope), *scope, "node", "root", "size"
    )
    assert actual == [row[1 - len(scope) :] for row in find_components_by_search(edges)]


def test_as_of_join_matches_latest_event_within_max_age(spark):
    start = date(1969, 10, 1)
    event_days = [start + timedelta(offset) for offset in (0, 1, 31, 62, 63, 120, 151)]
    row_days = [start + timedelta(offset) for offset in range(-3, 200)]
    result_df = join_as_of(
        spark.createDataFrame([("k", day) for day in row_days], "key string, day date"),
        spark.createDataFrame(
            [("k", day) for day in event_days], "key string, seen date"
        ),
        ["key"],
        row_day="day",
        event_day="seen",
        max_age_days=30,
    )
    assert values(result_df, "day", "seen") == [
        (
            day,
            max(
                (
                    event_day
                    for event_day in event_days
                    if 0 <= (day - event_day).days <= 30
                ),
                default=None,
            ),
        )
        for day in row_days
    ]


def test_skewed_pair_join_is_tiled_without_missing_or_duplicate_pairs(spark):
    counts_df = spark.range(80).selectExpr(
        "'1' AS almox",
        "DATE '2025-01-01' AS count_day",
        "'7' AS item_id",
        "string(id % 70) AS endereco",
        "if(id < 40, -1D, 1D) AS qtd_dif",
    )
    pairs_df = misplaced_pairs(counts_df, pairs_per_tile=100)
    assert values(pairs_df, "short_address", "over_address") == sorted(
        (str(shortage_id), str(overage_id % 70))
        for shortage_id in range(40)
        for overage_id in range(40, 80)
        if shortage_id != overage_id % 70
    )
    assert pairs_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("joined_before", [False, True])
def test_skewed_partition_is_split_when_lookup_is_not_broadcast(
    spark, settings, joined_before
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, null, id % 100) AS key"
    )
    max_id_df = skewed_df.groupBy("key").agg(F.max("id").alias("largest"))
    lookup_df = (
        join_lookup(max_id_df, skewed_df.groupBy("key").count(), ["key"])
        if joined_before
        else max_id_df
    )
    result_df = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.expr("count_if(id <= largest) n"))
    )
    assert dict(result_df.collect())[None] == 20_000
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
    assert "Broadcast" not in plan
