"""PII detection by weak supervision, without hand-labeled data.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
vote patterns, and expectation-maximization estimates each labeler's reliability from those counts
(Dawid and Skene, 1979). The resulting probabilistic labels train a span classifier whose features
include the span's shape and neighboring words as well as the votes (Ratner et al., "Data
Programming", 2016). Texts are scanned once; all later steps read only the candidates.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.cluster import stage, temporary_stages
from tallyhouse.llm.batches import Batches, to_utf8_bytes, split_batches
from tallyhouse.llm.documents import (
    KEY_FIELD,
    select_keyed_rows,
    select_keyed_texts,
    join_results,
)
from tallyhouse.llm.fitting import SparseRows, fit_logistic, sigmoid
from tallyhouse.llm.pii_labelers import (
    PII_TYPES,
    LABELERS,
    Candidate,
    by_format,
    find_candidates,
)
from tallyhouse.operators.joins import join_lookup

UNAMBIGUOUS_PII_TYPES = tuple(
    pii_type.name for pii_type in PII_TYPES if pii_type.certain
)

_NUM_FEATURES = 1 << 16
_RIDGE_PENALTY = 0.3

# Pseudo-counts: a labeler is correct in 8 of 10 votes, and 3 of 10 candidates of a type are PII.
_RELIABILITY_PRIOR = (8, 10)
_PREVALENCE_PRIOR = (3, 10)
# Clip a type's prevalence so it cannot outweigh two labelers, however many candidates agree.
_PREVALENCE_RANGE = (0.1, 0.9)
_RELIABILITY_RANGE = (0.5, 0.99)

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct(
        _SPAN_FIELDS
        | {
            "malformed": pa.bool_(),
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int32()),
        }
    )
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"probability": pa.float64()}))


@dataclass(frozen=True)
class PersonalData:
    """The PII ``spans`` detected in each row, and the estimated reliability of each labeler.

    ``spans`` has ``doc_id``, the row's ``key``, and ``spans``: a list of ``kind``, ``start``,
    ``end`` and the classifier's ``probability``, in ``PII_TYPES`` order and then by start. Offsets
    are in characters.
    """

    spans: DataFrame
    reliabilities: dict[str, float]


def find_personal_data(
    docs: DataFrame, min_probability: float = 0.5, examples_per_pattern: int = 500
) -> PersonalData:
    """Detect PII spans in every row; a null or empty text has none.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are
    always returned, and malformed candidates never are. Other spans are returned if they score at
    least ``min_probability`` and do not overlap an accepted span of a type earlier in
    ``PII_TYPES``. Reliabilities are estimated from all candidates. The classifier is trained on at
    most ``examples_per_pattern`` candidates per combination of PII type and vote pattern, of which
    there are fewer than a thousand.
    """
    with temporary_stages(docs.sparkSession) as stage_temp:
        scanned_docs = stage_temp(
            select_keyed_texts(docs).mapInArrow(
                _scan, _build_keyed_schema("candidates", _CANDIDATES_ARROW_TYPE)
            )
        )
        candidates = scanned_docs.select("key", F.inline("candidates"))
        vote_patterns = stage_temp(candidates.groupBy("kind", "votes").count())
        pattern_counts = sorted(vote_patterns.collect())
        reliabilities, posteriors = estimate_reliabilities(pattern_counts)
        examples = _sample_training_examples(
            candidates, vote_patterns, examples_per_pattern
        )
        posterior_by_pattern = {
            (pii_type, *votes): posterior
            for (pii_type, votes, _), posterior in zip(pattern_counts, posteriors)
        }
        features = pa.array([row.features for row in examples], pa.list_(pa.int32()))
        targets = np.array(
            [posterior_by_pattern[row.kind, *row.votes] for row in examples]
        )
        weights = fit_logistic(
            SparseRows.from_lists(features), targets, _NUM_FEATURES, _RIDGE_PENALTY
        )
        classify = partial(_decide, weights=weights, min_probability=min_probability)
        spans = stage(
            scanned_docs.mapInArrow(
                classify, _build_keyed_schema("spans", _SPANS_ARROW_TYPE)
            )
        )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return PersonalData(
        spans.select("key.doc_id", "*"),
        dict(zip(labeler_names, reliabilities.tolist())),
    )


def redact(docs: DataFrame, detections: PersonalData) -> DataFrame:
    """Replace each detected span in ``docs`` with its PII type in brackets, preserving nulls."""
    spans = (
        detections.spans.where("size(spans) > 0")
        .select("key", "spans")
        .dropDuplicates(["key"])
    )
    masked_text = F.coalesce(_mask_spans(F.col("row.text"), F.col("spans")), "row.text")
    return (
        join_results(select_keyed_rows(docs), spans, "left")
        .select(F.col("row").withField("text", masked_text).alias("row"))
        .select("row.*")
    )


def estimate_reliabilities(
    pattern_counts: Sequence[tuple[str, Sequence[int], int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the label model to the candidate counts per PII type and vote pattern.

    Return each labeler's accuracy when it does not abstain, and for each pattern the posterior
    probability that its candidates are PII.
    """
    _, type_indices = np.unique(
        [pii_type for pii_type, _, _ in pattern_counts], return_inverse=True
    )
    votes = np.array([votes for _, votes, _ in pattern_counts], float).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([count for _, _, count in pattern_counts], float)

    def estimate_rate(
        successes, trials, prior: tuple[int, int], bounds: tuple[float, float]
    ) -> np.ndarray:
        return np.clip((successes + prior[0]) / (trials + prior[1]), *bounds)

    posteriors = sigmoid(votes.sum(axis=1))
    while True:
        expected_positives = counts * posteriors
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        reliability = estimate_rate(
            expected_correct,
            counts @ (votes != 0),
            _RELIABILITY_PRIOR,
            _RELIABILITY_RANGE,
        )
        counts_by_type = np.bincount(type_indices, expected_positives), np.bincount(
            type_indices, counts
        )
        prevalence = estimate_rate(
            *counts_by_type, _PREVALENCE_PRIOR, _PREVALENCE_RANGE
        )
        new_posteriors = sigmoid(
            _logit(prevalence)[type_indices] + votes @ _logit(reliability)
        )
        if np.allclose(new_posteriors, posteriors, rtol=0, atol=1e-5):
            return reliability, new_posteriors
        posteriors = new_posteriors


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _build_keyed_schema(name: str, data_type: pa.DataType) -> str:
    return f"{KEY_FIELD}, {from_arrow_schema(pa.schema({name: data_type})).toDDL()}"


def _scan(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        texts = (text.decode(errors="replace") for text in to_utf8_bytes(batch["text"]))
        candidates = [
            [_featurize_candidate(candidate) for candidate in find_candidates(text)]
            for text in texts
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "candidates": pa.array(candidates, _CANDIDATES_ARROW_TYPE),
            }
        )


def _featurize_candidate(candidate: Candidate) -> tuple:
    """Return a candidate's type, offsets, malformed flag, votes and hashed classifier features."""
    pii_type = candidate.kind.name
    votes = [labeler(candidate) for labeler in LABELERS]
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "0", candidate.value))
    features = [
        pii_type,
        f"{pii_type} shape {shape}",
        f"{pii_type} length {len(candidate.value).bit_length()}",
        f"{pii_type} after {candidate.words_before()[-1:]}",
        f"{pii_type} before {candidate.words_after()[:1]}",
        *(
            f"vote {labeler_index} {vote}"
            for labeler_index, vote in enumerate(votes)
            if vote
        ),
    ]
    feature_indices = [
        zlib.crc32(feature.encode()) % _NUM_FEATURES for feature in features
    ]
    return (
        pii_type,
        candidate.start,
        candidate.end,
        votes[LABELERS.index(by_format)] < 0,
        votes,
        feature_indices,
    )


def _sample_training_examples(
    candidates: DataFrame, vote_patterns: DataFrame, max_per_pattern: int
) -> list:
    """Sample up to ``max_per_pattern`` distinct candidates per pattern, to cover rare ones too."""
    sample_key = F.pmod(F.xxhash64("key", "start"), F.col("count"))
    keyed_candidates = join_lookup(
        candidates, vote_patterns, ["kind", "votes"]
    ).withColumn("lot", sample_key)
    return sorted(
        keyed_candidates.where(F.col("lot") < max_per_pattern)
        .groupBy("kind", "votes", "lot")
        .agg(F.min("features").alias("features"))
        .collect()
    )


def _decide(batches: Batches, weights: np.ndarray, min_probability: float) -> Batches:
    for batch in batches:
        accepted_spans = [
            _select_accepted_spans(row.as_py(), weights, min_probability)
            for row in batch["candidates"]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "spans": pa.array(accepted_spans, _SPANS_ARROW_TYPE)}
        )


def _select_accepted_spans(
    candidates: list[dict], weights: np.ndarray, min_probability: float
) -> list[tuple]:
    """Score one text's candidates and return the spans accepted as PII."""
    spans = []
    covered = np.zeros(
        max((candidate["end"] for candidate in candidates), default=0), bool
    )
    for candidate in candidates:
        pii_type, start, end, malformed, _, features = candidate.values()
        probability = sigmoid(weights[features].sum())
        is_eligible = probability >= min_probability and not covered[start:end].any()
        if not malformed and (pii_type in UNAMBIGUOUS_PII_TYPES or is_eligible):
            spans.append((pii_type, start, end, probability))
            covered[start:end] = True
    return spans


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with type placeholders, merging overlaps under the first span's type."""
    sorted_spans = F.array_sort(
        F.transform(spans, lambda s: F.struct(s.start, s.end, s.kind))
    )

    def append_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc.end + 1, span.start - acc.end)
        mask = F.when(
            span.start >= acc.end, F.concat(gap, F.lit("["), span.kind, F.lit("]"))
        )
        return F.struct(
            F.concat_ws("", acc.text, mask).alias("text"),
            F.greatest(acc.end, span.end).alias("end"),
        )

    return F.aggregate(
        sorted_spans.cast("array<struct<start: int, end: int, kind: string>>"),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        append_span,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )
