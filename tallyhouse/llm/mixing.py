"""Temperature-based source mixing: flatten token shares, then sample each source to its budget.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent
of 1 keeps the natural distribution and 0 makes it uniform. Bisection finds the largest exponent
whose weights reach a target entropy, and increases it if small sources would otherwise be
upsampled too heavily.

Each source's documents are hashed into blocks of roughly equal size. Every epoch iterates over the
blocks in a new seeded permutation until the source's token budget is reached. Only block totals are
sorted across a source, so a very large source is spread over as many tasks as it has blocks. All
document-level transformations are Spark SQL expressions.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.cluster import stage, temporary_stages
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_running_sums

_WORD_PATTERN = r"\S+"
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Entropy, size and repetition constraints for a mixture.

    ``entropy`` is a fraction of the entropy of uniform weights. ``size`` is the token budget as a
    multiple of the corpus size. No source is sampled for more than ``max_epochs`` epochs, even if
    that misses the entropy target. At the default size, documents are dropped or repeated only when
    a source's weight differs from its token share.
    """

    entropy: float = 0.98
    size: float = 1.0
    max_epochs: float = 2.0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("the target entropy must lie between 0 and 1")
        if not 0 < self.size <= self.max_epochs:
            raise ValueError("the size must be positive and no larger than max_epochs")


@dataclass(frozen=True)
class Mixture:
    """The chosen ``exponent``, per-source ``tokens``, ``weight`` and ``budget``, and the samples.

    ``draws`` has one row each time a document is sampled: the full input row as the ``document``
    struct, its ``n_tokens``, the zero-based ``epoch``, and ``position``, its token offset within
    the source. ``progress`` is the fraction of the source's budget used before its block, so
    ordering by progress, source and position interleaves blocks in proportion to source weights.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled rows with the input schema; a row sampled twice appears twice."""
        return self.draws.select("document.*")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 0,
) -> Mixture:
    """Sample documents so that each ``source`` meets its token budget to within half a document.

    ``tokens`` is each row's token count and defaults to its whitespace-delimited word count. Rows
    without tokens are never sampled. Rows with a null source form one source, and duplicate rows
    are sampled independently. The result depends on the rows and ``seed``, not on partitioning.
    """
    token_count = (
        F.regexp_count("text", F.lit(_WORD_PATTERN)) if tokens is None else tokens
    ).cast("bigint")
    # Blocks are sized in tokens, so zero-token rows could make a block's row count unbounded.
    has_tokens = (
        F.col("text").rlike(_WORD_PATTERN) if tokens is None else token_count > 0
    )
    docs_with_counts = docs.filter(has_tokens).select(
        "source",
        token_count.alias("n_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"),
        F.struct("*").alias("document"),
    )
    with temporary_stages(docs.sparkSession) as stage_temp:
        token_counts = stage_temp(docs_with_counts.drop("document"))
        source_totals = token_counts.groupBy("source").agg(
            F.sum("n_tokens").alias("tokens")
        )
        # Safe to collect: a corpus of n tokens has fewer than sqrt(2 n) distinct source sizes.
        size_histogram = dict(source_totals.groupBy("tokens").count().collect())
        exponent = choose_exponent(size_histogram, target)
        sources = stage(
            _with_budgets(source_totals, size_histogram, exponent, target).withColumn(
                "n_blocks", F.ceil(F.col("tokens") / block_tokens)
            )
        )
        schedule = stage(
            _build_block_schedule(_assign_blocks(token_counts, sources), sources, seed)
        )
    samples = _sample_documents(_assign_blocks(docs_with_counts, sources), schedule)
    return Mixture(exponent, sources.drop("n_blocks"), samples)


def choose_exponent(size_histogram: Mapping[int, int], target: MixTarget) -> float:
    """Choose the sampling exponent, given a mapping from token count to number of sources."""
    if len(size_histogram) < 2:
        return 1.0
    target_entropy = target.entropy * math.log(sum(size_histogram.values()))
    budget = target.size * _power_sum(size_histogram, 1)

    def is_below_target_entropy(exponent: float) -> bool:
        total = _power_sum(size_histogram, exponent)
        weights = (
            (size**exponent / total, count) for size, count in size_histogram.items()
        )
        return (
            -math.fsum(count * w * math.log(w) for w, count in weights) < target_entropy
        )

    def is_within_max_epochs(exponent: float) -> bool:
        min_size = min(size_histogram)
        weight = min_size**exponent / _power_sum(size_histogram, exponent)
        return weight * budget <= target.max_epochs * min_size

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Find the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _power_sum(size_histogram: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in size_histogram.items())


def _with_budgets(
    source_totals: DataFrame,
    size_histogram: Mapping[int, int],
    exponent: float,
    target: MixTarget,
) -> DataFrame:
    weight = F.try_divide(
        F.pow("tokens", exponent), F.lit(_power_sum(size_histogram, exponent))
    )
    budget = F.round(weight * (target.size * _power_sum(size_histogram, 1))).cast(
        "bigint"
    )
    return source_totals.withColumns({"weight": weight, "budget": budget})


def _assign_blocks(docs: DataFrame, sources: DataFrame) -> DataFrame:
    block = F.struct("source", F.pmod("lot", "n_blocks").alias("number"))
    block_counts = sources.select("source", "n_blocks")
    return join_lookup(docs, block_counts, ["source"]).withColumn("block", block)


def _build_block_schedule(
    token_counts: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return each ``block`` and ``epoch`` whose token offset ``block_start`` is within budget."""
    blocks = token_counts.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_size")
    )
    block_epochs = join_lookup(blocks, sources, ["source"]).withColumn(
        "epoch", F.explode(F.expr("sequence(0, int(budget div tokens))"))
    )
    permutation_key = F.xxhash64(F.lit(seed), "epoch", "block")
    return (
        with_running_sums(
            block_epochs,
            ["source"],
            ["epoch", permutation_key, "block"],
            {"block_end": F.col("block_size")},
        )
        .selectExpr(
            "block",
            "epoch",
            "weight",
            "budget",
            "block_end - block_size AS block_start",
        )
        .filter("block_start < budget")
    )


def _sample_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute token offsets per block and keep documents whose midpoint is within the budget."""
    preceding_rows = (
        Window.partitionBy("block")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        docs.withColumn(
            "offset", F.coalesce(F.sum("n_tokens").over(preceding_rows), F.lit(0))
        )
        .join(schedule, "block")
        .withColumn("position", F.col("block_start") + F.col("offset"))
        .filter("2 * position + n_tokens <= 2 * budget")
        .selectExpr(
            "document",
            "source",
            "weight",
            "n_tokens",
            "epoch",
            "position",
            "block_start / budget AS progress",
        )
    )
