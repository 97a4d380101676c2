"""Reports on misplaced stock and on item codes that refer to the same product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import estimate_num_partitions
from tallyhouse.functions.measures import is_off, sum_or_zero
from tallyhouse.functions.text import as_code, slugify_or_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import with_group_stats
from tallyhouse.reports.counts import filter_located_counts

PAIRS_PER_TILE = 1_000_000

# Differences offset each other if they share this key and have opposite signs.
_MATCH_KEY = ("almox", "count_day", "item_id", "quantity")


def _offsetting_differences(counts: DataFrame) -> DataFrame:
    """Return distinct addresses and signs for match keys with both a shortage and a surplus."""
    differences = (
        filter_located_counts(counts)
        .filter(is_off())
        .selectExpr("*", "abs(qtd_dif) AS quantity", "qtd_dif < 0 AS is_short")
        .select(*_MATCH_KEY, "endereco", "is_short")
        .distinct()
    )
    return with_group_stats(
        differences,
        _MATCH_KEY,
        F.expr("count_if(is_short) AS shortages"),
        F.expr("count_if(NOT is_short) AS surpluses"),
        F.min("endereco").alias("first_address"),
    ).filter("shortages > 0 AND surpluses > 0")


def misplaced_pairs(
    counts: DataFrame, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Pair each shortage with every equal, same-day surplus of the item at another address.

    The output needs every pair, so none can be pruned. Skewed match keys are salted into tiles
    instead: shortages are hashed across the tiles and surpluses are replicated to each one.
    """
    num_tiles_sql = f"least(shortages, ceil(shortages / {pairs_per_tile} * surpluses))"
    # Joining on a double triggers an extra shuffle; its string form is an equally exact join key.
    differences = _offsetting_differences(counts).withColumn(
        "quantity", F.expr("string(quantity)")
    )
    shortages = differences.filter("is_short").selectExpr(
        *_MATCH_KEY,
        "endereco AS short_address",
        f"pmod(xxhash64(endereco), {num_tiles_sql}) AS tile",
    )
    surpluses = differences.filter("NOT is_short").selectExpr(
        *_MATCH_KEY,
        "endereco AS over_address",
        f"explode(sequence(0, {num_tiles_sql} - 1)) AS tile",
    )
    # Tiles have small inputs but large outputs; a fixed partition count prevents AQE coalescing.
    (num_pairs,) = differences.filter("is_short").agg(sum_or_zero("surpluses")).first()
    num_partitions = estimate_num_partitions(
        counts.sparkSession, num_pairs, pairs_per_tile
    )
    join_keys = [*_MATCH_KEY, "tile"]
    return (
        shortages.repartition(num_partitions, *join_keys)
        .join(
            surpluses.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .filter("short_address != over_address")
        .select(
            "almox", "count_day", "item_id", "short_address", "over_address", "quantity"
        )
        .withColumn("quantity", F.expr("double(quantity)"))
    )


def address_groups(counts: DataFrame) -> DataFrame:
    """Group addresses linked by misplaced stock, directly or transitively.

    The pairs for a match key connect all its addresses, so an edge from each address to the first
    gives the same connected components without generating every pair.
    """
    edges = (
        _offsetting_differences(counts)
        .filter("endereco != first_address")
        .selectExpr("almox", "endereco AS node", "first_address AS peer")
    )
    return connected_components(edges, ["almox"]).selectExpr(
        "almox", "node AS endereco", "root AS group_address", "size AS group_size"
    )


def code_groups(lines: DataFrame) -> DataFrame:
    """Group item codes that share a normalized description, directly or transitively."""
    item_descriptions = (
        lines.select(as_code("item_id").alias("node"), "descricao")
        .filter("node IS NOT NULL")
        .distinct()
        .select("node", slugify_or_null("descricao").alias("wording"))
    )
    edges = with_group_stats(
        item_descriptions, ["wording"], F.min("node").alias("first_code")
    ).selectExpr("node", "if(wording IS NULL, node, first_code) AS peer")
    return connected_components(edges).selectExpr(
        "node AS item_id", "root AS group_item", "size AS group_size"
    )
