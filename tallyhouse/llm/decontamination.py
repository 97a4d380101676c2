"""Detect benchmark contamination in training documents using spaced-seed hashing.

A document is contaminated if a window of its words matches a window of a benchmark item, allowing
a few word substitutions. A seed hashes the words at the 1 positions of a fixed mask and ignores
those at the 0 positions. The masks are chosen so that, for any placement of substitutions, at least
one seed in the window is unaffected (Kucherov et al., "Multiseed Lossless Filtration", 2005).
Joining on seeds therefore finds every overlap, and comparing contexts removes false positives.

A hot seed (flagged as ``crowded``) appears in many items with different contexts, for example in a
question template. Its hits skip the pairwise comparison. Instead, both sides mask every combination
of substitution positions and are joined on the masked variants, so the cost per hit is independent
of the number of items.

All steps are Spark SQL expressions. The corpus is probed during the scan, and only the few words
around each hit are shuffled.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import stage, temporary_stages
from tallyhouse.llm.documents import select_keyed_texts, merge_spans, exclude_keys
from tallyhouse.operators.joins import join_lookup, union_by_name

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Split texts into overlapping chunks so that no probe row references an entire long text.
_WORDS_PER_CHUNK = 256


def _hashed_positions(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than the shortest
    mask never match, since a match could be coincidental. Masks that could miss an overlap raise
    ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110010111")

    def __post_init__(self) -> None:
        placements = [
            {shift + i for i in _hashed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placements):
                raise ValueError(
                    f"the masks miss overlaps with substitutions at words {changed}"
                )

    @property
    def shortest_mask(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum offset, in words, from the start of an overlap to one of its seeds."""
        return self.window - self.shortest_mask


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    seeds_per_pass: int = 8_000_000,
    contexts_per_seed: int = 32,
) -> DataFrame:
    """Return each contaminated passage's ``key``, word range (``start``, ``end``) and ``item_ids``.

    Words are runs of letters and digits, compared in lower case. ``benchmark`` must have
    ``item_id`` and ``text`` columns. A window shared by several items is attributed to the smallest
    id. Items with a null id still count as contamination but are omitted from ``item_ids``.

    Benchmark seed hashes are broadcast in blocks of about ``seeds_per_pass``, with one corpus scan
    per block. Seeds with more than ``contexts_per_seed`` contexts are treated as hot seeds. Neither
    setting affects the result.
    """
    with temporary_stages(docs.sparkSession) as stage_temp:
        index = stage_temp(_build_benchmark_index(benchmark, rule))
        seeds = stage_temp(
            index.groupBy("seed").agg(
                (F.count("*") > contexts_per_seed).alias("crowded")
            )
        )
        n_seeds, n_hot_seeds = seeds.selectExpr("count(*)", "count_if(crowded)").first()
        n_passes = max(1, -(-n_seeds // seeds_per_pass))
        probes = _generate_seeds(
            select_keyed_texts(docs).select("key", _extract_words()), rule
        )
        seed_blocks = (
            seeds.filter(F.pmod("seed", F.lit(n_passes)) == i) for i in range(n_passes)
        )
        hits = union_by_name(
            *(
                stage_temp(_with_context(probes.join(F.broadcast(block), "seed"), rule))
                for block in seed_blocks
            )
        )
        matches = _match_windows_by_comparison(hits.filter("NOT crowded"), index, rule)
        if n_hot_seeds:
            hot_index = join_lookup(
                index, seeds.filter("crowded"), ["seed"], "left_semi"
            )
            matches = union_by_name(
                matches,
                _match_windows_by_lookup(hits.filter("crowded"), hot_index, rule),
            )
        spans = matches.groupBy("key", "start", "end").agg(
            F.min("item_id").alias("item_id")
        )
        item_ids = F.array_sort(F.collect_set("item_id")).alias("item_ids")
        return stage(merge_spans(spans, item_ids))


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Build a contamination report with one row per input row.

    Columns are ``doc_id``, ``contaminated``, ``overlap_words``, ``item_ids`` and ``passages``.
    Texts and items without words never match. If the benchmark is empty, no rows are flagged.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("overlap_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"),
        )
    )
    return join_lookup(
        select_keyed_texts(docs).select("key"), overlap_stats, ["key"], "left"
    ).selectExpr(
        "key.doc_id",
        "overlap_words IS NOT NULL AS contaminated",
        "coalesce(overlap_words, 0) AS overlap_words",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(passages, array()) AS passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, without deduplicating the remaining rows."""
    return exclude_keys(docs, find_overlaps(docs, benchmark, rule))


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias("words")


def _generate_seeds(texts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode ``words`` into one ``seed`` per mask and word position, keeping the other columns."""
    other_cols = [name for name in texts.columns if name != "words"]
    padding = F.array_repeat(F.lit(None).cast("string"), rule.lead)
    last_seed_pos = F.greatest(F.size("words") - rule.window, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_seed_pos, F.lit(_WORDS_PER_CHUNK)),
        lambda start: F.slice(
            "words", start + 1, _WORDS_PER_CHUNK + rule.lead + rule.window
        ),
    )
    positions = F.sequence(
        F.lit(0), F.least(last_seed_pos, F.lit(_WORDS_PER_CHUNK - 1))
    )
    hashes = [
        F.xxhash64(
            F.lit(mask_idx),
            *(
                F.get("words", F.col("place") + (rule.lead + i))
                for i in _hashed_positions(mask)
            ),
        )
        for mask_idx, mask in enumerate(rule.masks)
    ]
    return (
        texts.withColumn("words", F.concat(padding, "words"))
        .select(*other_cols, F.posexplode(chunks).alias("stretch", "words"))
        .withColumn("place", F.explode(positions))
        .withColumn("seed", F.explode(F.array(*hashes)))
    )


def _with_context(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add each seed's ``context`` (the words its overlaps can span) and ``first_word`` offset."""
    return seeds.withColumns(
        {
            "first_word": F.col("stretch") * _WORDS_PER_CHUNK
            + F.col("place")
            - rule.lead,
            "context": F.slice("words", F.col("place") + 1, rule.lead + rule.window),
        }
    ).drop("stretch", "place", "words")


def _build_benchmark_index(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Index the benchmark by distinct seed, context and required match length (``run_words``)."""
    items = (
        benchmark.select("item_id", _extract_words())
        .filter(F.size("words") >= rule.shortest_mask)
        .withColumn("run_words", F.least(F.size("words"), F.lit(rule.window)))
    )
    return (
        _with_context(_generate_seeds(items, rule), rule)
        .groupBy("seed", F.col("context").alias("item_context"), "run_words")
        .agg(F.min("item_id").alias("item_id"))
    )


def _match_windows_by_comparison(
    hits: DataFrame, index: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Slide a window over each context pair and keep positions within the substitution limit."""
    # Penalize positions outside either text so that windows containing them exceed the limit.
    costs = F.zip_with(
        "context",
        "item_context",
        lambda left, right: F.coalesce((left != right).cast("int"), F.lit(rule.window)),
    )
    window_costs = F.slice("costs", F.col("shift") + 1, F.col("run_words"))
    max_cost = F.when(F.col("run_words") == rule.window, rule.substitutions).otherwise(
        0
    )
    start = F.col("first_word") + F.col("shift")
    return (
        join_lookup(hits, index, ["seed"])
        .select("key", "first_word", "item_id", "run_words", costs.alias("costs"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(rule.lead))))
        .filter(F.size(window_costs) == F.col("run_words"))
        .filter(
            F.aggregate(window_costs, F.lit(0), lambda acc, cost: acc + cost)
            <= max_cost
        )
        .select(
            "key",
            start.alias("start"),
            (start + F.col("run_words")).alias("end"),
            "item_id",
        )
    )


def _match_windows_by_lookup(
    hits: DataFrame, index: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Match distinct windows by joining on masked variants, avoiding pairwise comparison."""
    min_item_id = F.min("item_id").alias("item_id")
    item_windows = _extract_windows(
        index.withColumnRenamed("item_context", "context"), rule
    )
    item_variants = _generate_masked_variants(
        item_windows.groupBy("run").agg(min_item_id), rule
    )
    doc_windows = _extract_windows(
        join_lookup(hits, index.select("seed", "run_words").distinct(), ["seed"]), rule
    )
    doc_variants = _generate_masked_variants(doc_windows.select("run").distinct(), rule)
    matches = join_lookup(
        doc_variants, item_variants.groupBy("form").agg(min_item_id), ["form"]
    )
    return join_lookup(
        doc_windows, matches.groupBy("run").agg(min_item_id), ["run"]
    ).selectExpr(
        "key",
        "first_word + shift AS start",
        "first_word + shift + run_words AS end",
        "item_id",
    )


def _extract_windows(contexts: DataFrame, rule: OverlapRule) -> DataFrame:
    """Extract each full window of ``run_words`` words as a ``run`` string at offset ``shift``."""
    words = F.array_compact(F.slice("context", F.col("shift") + 1, F.col("run_words")))
    return (
        contexts.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(rule.lead))))
        .filter(F.size(words) == F.col("run_words"))
        .withColumn("run", F.array_join(words, " "))
    )


def _generate_masked_variants(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    """Generate a masked variant (``form``) per combination of allowed substitution positions."""
    position_sets = combinations(range(rule.window), rule.substitutions)
    bitmasks = F.lit(
        [sum(1 << pos for pos in positions) for positions in position_sets]
    )
    masked_words = (
        F.when(F.getbit("blanks", F.lit(pos)) == 0, F.get("words", pos)).otherwise("")
        for pos in range(rule.window)
    )
    applicable_masks = F.when(F.size("words") == rule.window, bitmasks).otherwise(
        F.lit([0])
    )
    return (
        windows.withColumn("words", F.split("run", " "))
        .withColumn("blanks", F.explode(applicable_masks))
        .select(*windows.columns, F.concat_ws(" ", *masked_words).alias("form"))
    )
