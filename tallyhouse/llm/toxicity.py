"""Detect toxic passages as maximal-scoring segments of token log-odds.

Words and word stems that are significantly more common in toxic texts get their log-odds under a
Dirichlet prior; every other word gets one small negative score. A linear-time scan then finds all
maximal-scoring segments of a text (Ruzzo and Tompa, 1999). In clean text of ``n`` words, segments
above a score ``s`` occur at the rate ``K n exp(-decay s)`` (Karlin and Altschul, 1990), so each
segment has a p-value adjusted for text length. The evidence of all segments is summed, and
logistic regression converts it to a probability.

Every occurrence of a lexicon word adds evidence. Repeats of a term that also appears in clean texts
are less informative, so its ``k``-th occurrence in a run gets ``1 / k`` of its log-odds.

The extreme-value distribution and the logistic regression are fitted on cross-validated scores,
since a lexicon overfits its training texts.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import temporary_stages
from tallyhouse.llm.batches import (
    Batches,
    TokenizedBatch,
    compute_repeat_distances,
    split_batches,
    split_words,
)
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.fitting import (
    SparseRows,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…–—"
_STEM_LENGTHS = (4, 5, 6, 7)
_NUM_FOLDS = 4

# The prior's pseudo-counts for each term, split between the classes in proportion to their sizes.
_PRIOR_COUNTS = 2.0
# Lexicon inclusion thresholds. The likelihood ratio tests against the term being neutral.
_MIN_LOG_ODDS = 2.0
_MIN_LOG_LIKELIHOOD_RATIO = 8.0
# Maximum distance, in words, between consecutive occurrences of a word in the same run.
_RUN_GAP = 32

_SCORE_SCHEMA = (
    "doc_id bigint, score double,"
    " passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
)
_PASSAGE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)


class Segment(NamedTuple):
    """A span of words from ``first`` to ``last`` inclusive, and the sum of their scores."""

    first: int
    last: int
    score: float


class LexiconHits(NamedTuple):
    """A text's word count, and the positions and scores of its lexicon matches."""

    n_words: int
    places: list[int]
    scores: list[float]


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``terms`` with their ``log_odds``; a whole word ends in a space, a stem does not.

    ``is_ambiguous`` marks the terms that were also seen in clean texts.
    """

    terms: pa.Array
    log_odds: np.ndarray
    is_ambiguous: np.ndarray

    def hits(self, texts: pa.Array) -> list[LexiconHits]:
        """Return the lexicon matches in each text, scoring each word by its highest-scoring term."""
        words = _extract_tokens(texts)
        forms = [
            pc.utf8_slice_codeunits(words.vocabulary, 0, size) for size in _STEM_LENGTHS
        ]
        forms.append(pc.binary_join_element_wise(words.vocabulary, "", " "))
        matches = (
            pc.index_in(pa.concat_arrays(forms), self.terms).fill_null(-1).to_numpy()
        )
        matches = matches.reshape(len(forms), -1)
        best_terms = np.choose(
            np.append(self.log_odds, 0)[matches].argmax(axis=0), matches
        )

        hit_indices = np.flatnonzero((best_terms >= 0)[words.codes])
        term_ids = best_terms[words.codes[hit_indices]]
        damping = np.where(
            self.is_ambiguous[term_ids], _rank_within_runs(words, hit_indices), 1
        )
        positions = (hit_indices - words.bounds[words.rows[hit_indices]]).tolist()
        hit_scores = (self.log_odds[term_ids] / damping).tolist()
        ranges = pairwise(np.searchsorted(hit_indices, words.bounds).tolist())
        return [
            LexiconHits(n_words, positions[start:stop], hit_scores[start:stop])
            for n_words, (start, stop) in zip(np.diff(words.bounds).tolist(), ranges)
        ]


@dataclass(frozen=True)
class NullDistribution:
    """The per-word segment rate in clean text, and the exponential decay of segment scores."""

    rate: float
    decay: float

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log-probability that a clean text has a segment reaching ``score``."""
        log_expected = math.log(self.rate * n_words) - self.decay * (
            score - _MIN_LOG_ODDS
        )
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(min(log_expected, 30))))

    def evidence(self, segments: Sequence[Segment], n_words: int) -> float:
        """Sum the negative log p-values of a text's segments."""
        return sum(self.surprise(segment.score, n_words) for segment in segments)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the score for out-of-lexicon words, and the calibration parameters."""

    lexicon: Lexicon
    other_word_score: float
    chance: NullDistribution
    intercept: float
    slope: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """Convert each text's evidence to a calibrated toxicity probability."""
        return sigmoid(self.intercept + self.slope * np.sqrt(evidence))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit on at most ``max_examples`` distinct labelled texts, keeping up to ``max_terms`` terms.

    ``labels`` has ``doc_id`` and ``toxic``, which is 0 or 1. Nulls are ignored, and a text with
    conflicting labels counts as toxic. Without any labels, every text scores 0.5.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    with temporary_stages(docs.sparkSession) as materialize:
        sample = materialize(
            sample_labelled_texts(docs, labels, max_examples, materialize)
        ).withColumn("fold", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)))
        counts_schema = ", ".join(f"{name} bigint" for name in _count_column_names())
        word_counts = sample.mapInArrow(_count_words, f"word string, {counts_schema}")
        *fold_lexicons, lexicon = _build_lexicons(
            materialize(_sum_counts(word_counts, "word")), max_terms
        )
        examples = sample.mapInArrow(
            partial(_find_held_out_hits, lexicons=fold_lexicons),
            "label int, n_words bigint, places array<bigint>, scores array<double>",
        ).collect()
    examples.sort()
    is_toxic = np.array([label for label, *_ in examples], bool)
    return _calibrate(lexicon, [LexiconHits(*hits) for _, *hits in examples], is_toxic)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and toxic ``passages``.

    A passage is a maximal segment whose p-value is at most ``significance``; ``start`` and ``end``
    are character offsets. A text without words has no passages and gets the baseline score for
    zero evidence.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            evidence, passages = [], []
            for text, hits in zip(batch["text"], model.lexicon.hits(batch["text"])):
                segments = find_maximal_segments(
                    hits.places, hits.scores, model.other_word_score
                )
                evidence.append(model.chance.evidence(segments, hits.n_words))
                passages.append(
                    _find_significant_passages(
                        text, segments, hits.n_words, model.chance, significance
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probability(np.array(evidence, float)),
                    "passages": pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE)),
                }
            )

    return select_texts(docs).mapInArrow(score_batches, _SCORE_SCHEMA)


class _CandidateSegment(NamedTuple):
    """A segment, its prefix sums, and the index of the last candidate with a lower ``before``."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    positions: Sequence[int], scores: Sequence[float], default_score: float
) -> list[Segment]:
    """Find all maximal-scoring segments (Ruzzo-Tompa) in time linear in ``len(scores)``.

    The positive ``scores`` are at the ascending ``positions``; every other position has the
    negative ``default_score``.
    """
    stack: list[_CandidateSegment] = []
    hit_score_sum = 0.0
    for n_hits, (position, score) in enumerate(zip(positions, scores)):
        sum_before = hit_score_sum + (position - n_hits) * default_score
        first = position
        sum_after = sum_before + score
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= sum_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= sum_after:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            first = merged.first
            sum_before = merged.before
            lower_idx = merged.lower
        stack.append(
            _CandidateSegment(first, position, sum_before, sum_after, lower_idx)
        )
        hit_score_sum += score
    return [
        Segment(entry.first, entry.last, entry.after - entry.before) for entry in stack
    ]


def _extract_tokens(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase words and strip leading and trailing punctuation."""
    words = split_words(texts)
    tokens = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    codes = tokens.indices.to_numpy().astype(np.int64)[words.codes]
    return words._replace(vocabulary=tokens.dictionary, codes=codes)


def _rank_within_runs(words: TokenizedBatch, hit_indices: np.ndarray) -> np.ndarray:
    """Return each hit's 1-based rank in its run of repeats. ``hit_indices`` must be ascending."""
    order = np.argsort(words.codes[hit_indices], kind="stable")
    previous = hit_indices[order[:-1]]
    current = hit_indices[order[1:]]
    is_run_start = np.ones(len(hit_indices), bool)
    is_run_start[1:] = (
        (words.codes[previous] != words.codes[current])
        | (words.rows[previous] != words.rows[current])
        | (current - previous > _RUN_GAP)
    )
    indices = np.arange(len(hit_indices))
    ranks = np.empty_like(hit_indices)
    ranks[order] = indices - np.maximum.accumulate(indices * is_run_start) + 1
    return ranks


def _count_column_names() -> list[str]:
    """Return the names of the count columns, one per fold and class."""
    return [
        f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
    ]


def _count_words(batches: Batches) -> Batches:
    """Compute each word's document frequency by fold and class within each batch."""
    for batch in split_batches(batches):
        words = _extract_tokens(batch["text"])
        is_first = compute_repeat_distances(words.codes, words.rows) == 0
        column_idx = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        counts = np.zeros((2 * _NUM_FOLDS, len(words.vocabulary)), np.int64)
        np.add.at(counts, (column_idx[words.rows[is_first]], words.codes[is_first]), 1)
        yield pa.record_batch(
            [words.vocabulary, *counts], names=["word", *_count_column_names()]
        )


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _count_column_names()
    )
    return counts.groupBy(*keys).agg(*sums)


def _build_lexicons(word_counts: DataFrame, max_terms: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    totals = _sum_counts(word_counts).first()
    stems = (
        F.when(F.length("word") >= n, F.left("word", F.lit(n))) for n in _STEM_LENGTHS
    )
    terms = F.array_compact(F.array(F.concat("word", F.lit(" ")), *stems))
    term_counts = _sum_counts(word_counts.withColumn("term", F.explode(terms)), "term")

    lexicon_cols, evidence_cols = [], []
    for held_out_fold in range(_NUM_FOLDS + 1):
        toxic_cols, clean_cols = (
            [f"{label}_{fold}" for fold in range(_NUM_FOLDS) if fold != held_out_fold]
            for label in ("toxic", "clean")
        )
        n_toxic, n_clean = (
            sum(totals[name] for name in cols) + 1 for cols in (toxic_cols, clean_cols)
        )
        toxic_count, clean_count = (
            sum(map(F.col, cols)) for cols in (toxic_cols, clean_cols)
        )
        term_log_odds, llr = _compute_term_statistics(
            toxic_count, clean_count, n_toxic / (n_toxic + n_clean)
        )
        meets_thresholds = (term_log_odds >= _MIN_LOG_ODDS) & (
            llr >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        lexicon_cols.append(
            F.when(meets_thresholds, term_log_odds).alias(f"without_{held_out_fold}")
        )
        lexicon_cols.append(
            (clean_count > 0).alias(f"ambiguous_without_{held_out_fold}")
        )
        evidence_cols.append(F.when(meets_thresholds, llr))
    top_terms = (
        term_counts.select(
            "term", F.greatest(*evidence_cols).alias("evidence"), *lexicon_cols
        )
        .filter("evidence IS NOT NULL")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    tables = (
        top_terms.select(["term", *names])
        for names in batched(top_terms.column_names[2:], 2)
    )
    return [
        Lexicon(terms.combine_chunks(), log_odds.to_numpy(), is_ambiguous.to_numpy())
        for terms, log_odds, is_ambiguous in (
            table.drop_null().columns for table in tables
        )
    ]


def _compute_term_statistics(
    toxic_count: Column, clean_count: Column, toxic_share: float
) -> tuple[Column, Column]:
    """Return a term's posterior log-odds and its log-likelihood ratio against a neutral term."""
    classes = ((toxic_count, toxic_share), (clean_count, 1 - toxic_share))
    toxic_rate, clean_rate = (count / share + _PRIOR_COUNTS for count, share in classes)
    llr = sum(
        F.when(
            count > 0, count * F.log(count / (share * (toxic_count + clean_count)))
        ).otherwise(0.0)
        for count, share in classes
    )
    return F.log(toxic_rate / clean_rate), llr


def _find_held_out_hits(batches: Batches, lexicons: Sequence[Lexicon]) -> Batches:
    """Yield each text's label and its hits under the lexicon trained without its fold."""
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    for batch in split_batches(batches):
        for fold in pc.unique(batch["fold"]).to_pylist():
            texts = batch.filter(pc.equal(batch["fold"], fold))
            columns = map(pa.array, zip(*lexicons[fold].hits(texts["text"])), types)
            yield pa.record_batch(
                [texts["label"], *columns], names=["label", *LexiconHits._fields]
            )


def _calibrate(
    lexicon: Lexicon, examples: Sequence[LexiconHits], is_toxic: np.ndarray
) -> ToxicityModel:
    """Calibrate a model on cross-validated hits, using add-one smoothing for the estimates."""
    n_words = np.array([hits.n_words for hits in examples], int)
    n_unmatched = n_words - [len(hits.places) for hits in examples]
    toxic_share, clean_share = (
        (n_unmatched[mask].sum() + 1) / (n_words[mask].sum() + 1)
        for mask in (is_toxic, ~is_toxic)
    )
    other_word_score = min(math.log(toxic_share / clean_share), -1e-3)

    segments = [
        find_maximal_segments(hits.places, hits.scores, other_word_score)
        for hits in examples
    ]
    clean_scores = (
        segment.score for i in np.flatnonzero(~is_toxic) for segment in segments[i]
    )
    # Fit the null distribution on scores of at least _MIN_LOG_ODDS; damped repeats can score lower.
    null_scores = [score for score in clean_scores if score >= _MIN_LOG_ODDS]
    null_dist = NullDistribution(
        rate=(len(null_scores) + 1) / (n_words[~is_toxic].sum() + 1),
        decay=(len(null_scores) + 1)
        / (sum(score - _MIN_LOG_ODDS for score in null_scores) + 1),
    )

    evidence = np.array(list(map(null_dist.evidence, segments, n_words)), float)
    inputs = np.column_stack([np.ones(len(examples)), np.sqrt(evidence)])
    features = SparseRows(*np.nonzero(inputs), inputs[inputs != 0], len(examples))
    intercept, slope = fit_logistic(features, is_toxic, width=2, penalty=0.01)
    return ToxicityModel(lexicon, other_word_score, null_dist, intercept, max(slope, 0))


def _find_significant_passages(
    text: pa.Scalar,
    segments: Sequence[Segment],
    n_words: int,
    null_dist: NullDistribution,
    significance: float,
) -> list[tuple[int, int, float, float]]:
    """Return the significant segments as character ranges, with their scores and p-values."""
    with_p_values = (
        (segment, math.exp(-null_dist.surprise(segment.score, n_words)))
        for segment in segments
    )
    significant = [
        (segment, p_value)
        for segment, p_value in with_p_values
        if p_value <= significance
    ]
    word_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text.as_py())]
        if significant
        else []
    )
    return [
        (
            word_spans[segment.first][0],
            word_spans[segment.last][1],
            segment.score,
            p_value,
        )
        for segment, p_value in significant
    ]
