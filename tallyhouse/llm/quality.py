"""Document quality classification using ordinal regression with a cumulative logit link.

A single weight vector over hashed text features scores each document, and ordered thresholds map
the score to grades: ``P(grade >= k) = sigmoid(score - threshold[k])`` (McCullagh, "Regression
Models for Ordinal Data", 1980). The features are words, word shapes and the distances between
repeated words. The model is fitted on a bounded sample, and inference takes a single scan.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import temporary_stages
from tallyhouse.llm.batches import (
    Batches,
    to_utf8_bytes,
    hash_texts,
    compute_repeat_distances,
    split_batches,
    split_words,
)
from tallyhouse.llm.documents import KEY_FIELD, select_keyed_texts
from tallyhouse.llm.fitting import SparseRows, sample_labelled_texts, minimise, sigmoid

_WORD_FEATURES = 1 << 16
_SHAPE_FEATURES = 8191
_DISTANCE_FEATURES = 33
_NUM_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES + _DISTANCE_FEATURES

_RIDGE_PENALTY = 0.1

# Word shapes map lowercase letters and non-ASCII bytes to "a", uppercase to "A" and digits to "0".
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with shared ``weights`` and an ascending threshold per grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= k)`` for each text and ``k >= 1``, or zero for texts without words."""
        features = _extract_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        scores = np.where(has_words, features.times(self.weights), -np.inf)
        return sigmoid(scores[:, None] - self.thresholds)


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, n_grades: int, max_examples: int = 10_000
) -> QualityModel:
    """Fit the model on up to ``max_examples`` distinct rated texts, with features in driver memory.

    ``ratings`` has ``doc_id`` and a ``grade`` from 0 to ``n_grades - 1``. Null and out-of-range
    grades are ignored, and a text with several grades gets the highest. One featureless example is
    added per grade for smoothing, so all grades are equally likely when there are no ratings.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    labels = ratings.select("doc_id", F.col("grade").cast("int").alias("label"))
    labels = labels.filter(F.col("label").between(0, n_grades - 1))
    with temporary_stages(docs.sparkSession) as materialise:
        examples = (
            sample_labelled_texts(docs, labels, max_examples, materialise)
            .withColumn("order", F.xxhash64("text"))
            .mapInArrow(
                _featurize_examples,
                "order long, label int, columns array<int>, values array<float>",
            )
            .toArrow()
            .sort_by("order")
        )
    features = SparseRows.from_lists(examples["columns"], examples["values"])
    features = features._replace(height=features.height + n_grades)
    grades = np.concatenate([examples["label"].to_numpy(), np.arange(n_grades)])
    parameters = minimise(
        partial(_ordinal_loss, features, grades), np.zeros(_NUM_FEATURES + n_grades - 1)
    )
    return QualityModel(
        parameters[:_NUM_FEATURES], _decode_thresholds(parameters[_NUM_FEATURES:])
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each document with the quality model.

    Returns ``doc_id``, ``expected_grade``, ``tail_probability``, ``selected`` and ``key`` per row.
    The tail probability is ``P(grade >= min_grade)``, and a row is selected if that is at least
    ``min_probability``. Texts without words get the lowest grade with probability 1.
    """
    _validate_min_grade(model, min_grade)

    def grade_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            tail_probs = model.tail_probabilities(batch["text"])
            yield pa.record_batch(
                [
                    batch["key"],
                    tail_probs.sum(axis=1),
                    tail_probs[:, min_grade - 1].copy(),
                ],
                names=["key", "expected_grade", "tail_probability"],
            )

    return (
        select_keyed_texts(docs)
        .mapInArrow(
            grade_batches,
            f"{KEY_FIELD}, expected_grade double, tail_probability double",
        )
        .withColumn("selected", F.col("tail_probability") >= min_probability)
        .select("key.doc_id", "expected_grade", "tail_probability", "selected", "key")
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows ``grade_documents`` selects, preserving duplicates, without a shuffle."""
    _validate_min_grade(model, min_grade)

    @F.arrow_udf("boolean")
    def is_selected(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        tail_probs = np.concatenate(
            [model.tail_probabilities(batch["text"]) for batch in batches]
        )
        return pa.array(tail_probs[:, min_grade - 1] >= min_probability)

    return docs.filter(is_selected(F.coalesce("text", F.lit(""))))


def _validate_min_grade(model: QualityModel, min_grade: int) -> None:
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return each text's square-root relative frequencies of words, shapes and repeat distances."""
    words = split_words(texts)
    word_columns = (
        hash_texts(pc.utf8_lower(words.vocabulary)) % _WORD_FEATURES
    ).astype(np.int64)
    shape_columns = (
        _WORD_FEATURES + _encode_word_shapes(words.vocabulary) % _SHAPE_FEATURES
    )
    _, distance_bits = np.frexp(compute_repeat_distances(words.codes, words.rows))
    distance_columns = _WORD_FEATURES + _SHAPE_FEATURES + distance_bits
    columns = np.stack(
        [word_columns[words.codes], shape_columns[words.codes], distance_columns]
    )
    flat_indices, counts = np.unique(
        words.rows * _NUM_FEATURES + columns, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, _NUM_FEATURES)
    return SparseRows(
        rows, columns, np.sqrt(counts / np.diff(words.bounds)[rows]), len(texts)
    )


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Pack the character classes of each word's first two and last two bytes into one integer."""
    classes = np.frombuffer(
        b"".join(to_utf8_bytes(words)).translate(_CHARACTER_CLASSES), np.uint8
    )
    sizes = pc.binary_length(words).to_numpy()
    last = np.cumsum(sizes, dtype=np.int64) - 1
    first = last - sizes + 1
    positions = [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
    return classes[np.stack(positions, axis=1)].view("<u4").ravel().astype(np.int64)


def _featurize_examples(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        features = _extract_features(batch["text"])
        row_offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
        columns = pa.ListArray.from_arrays(
            row_offsets, features.columns.astype(np.int32)
        )
        values = pa.ListArray.from_arrays(
            row_offsets, features.values.astype(np.float32)
        )
        yield pa.record_batch(
            {
                "order": batch["order"],
                "label": batch["label"],
                "columns": columns,
                "values": values,
            }
        ).filter(np.diff(row_offsets) > 0)


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first threshold and log gaps, which guarantees ascending order."""
    return np.cumsum([parameters[0], *np.exp(parameters[1:])])


def _ordinal_loss(
    features: SparseRows, grades: np.ndarray, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood of the grades and its gradient."""
    weights = parameters[:_NUM_FEATURES]
    threshold_params = parameters[_NUM_FEATURES:]
    cutpoints = np.array([-np.inf, *_decode_thresholds(threshold_params), np.inf])
    scores = features.times(weights)
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    losses = (
        np.logaddexp(0, lower)
        + np.logaddexp(0, -upper)
        - np.log(-np.expm1(lower - upper))
    )

    gap_term = 1 / np.expm1(upper - lower)
    grad_lower = sigmoid(lower) + gap_term
    grad_upper = -sigmoid(-upper) - gap_term
    grad_cutpoints = np.bincount(grades, grad_lower, len(cutpoints)) + np.bincount(
        grades + 1, grad_upper
    )
    grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * [
        1,
        *np.exp(threshold_params[1:]),
    ]
    grad_weights = (
        features.transposed_times(-grad_lower - grad_upper, _NUM_FEATURES)
        + _RIDGE_PENALTY * weights
    )
    return losses.sum() + _RIDGE_PENALTY * weights @ weights / 2, np.append(
        grad_weights, grad_threshold_params
    )
