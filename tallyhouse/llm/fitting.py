"""Shared classifier training utilities: bounded sampling, sparse features and an optimizer."""

import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cluster import Stage
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.operators.joins import join_lookup

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-5


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, size: int, stage: Stage
) -> DataFrame:
    """Sample up to ``size`` distinct texts with their ``label``, deterministically by text hash.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with nulls are ignored. Duplicate texts
    count once, so they can't dominate the sample, and take the maximum of their labels.
    """
    texts = select_keyed_texts(docs)
    labels_by_id = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = stage(
        join_lookup(texts.select("key.*"), labels_by_id, ["doc_id"])
        .groupBy("text_hash")
        .agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))
    )
    # Pre-filter to about twice the sample size to avoid sorting the whole table.
    sampled = (
        labelled.filter(F.pmod("text_hash", F.lit(max(labelled.count(), 1))) < 2 * size)
        .orderBy("text_hash")
        .limit(size)
        .select(F.struct("doc_id", "text_hash").alias("key"), "label")
    )
    return texts.join(F.broadcast(sampled), "key").select("text", "label").distinct()


class SparseRows(NamedTuple):
    """A sparse matrix in COO format with ``height`` rows; duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def from_lists(cls, columns: pa.Array, values: pa.Array | None = None) -> Self:
        """Build a matrix with one row per list of column indices; ``values`` default to 1."""
        col_indices = pc.list_flatten(columns).to_numpy().astype(np.intp)
        data = (
            np.ones(len(col_indices))
            if values is None
            else pc.list_flatten(values).to_numpy()
        )
        row_indices = np.repeat(
            np.arange(len(columns)), pc.list_value_length(columns).to_numpy()
        )
        return cls(row_indices, col_indices, data, len(columns))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        products = self.values * weights[self.columns]
        return np.bincount(self.rows, products, self.height).astype(float)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], width).astype(
            float
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, width: int, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights; ``targets`` may be probabilities."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty * weights @ weights / 2
        )
        grad = features.transposed_times(sigmoid(logits) - targets, width)
        return loss, grad + penalty * weights

    return minimise(objective, np.zeros(width))


def minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS starting from ``params``; ``objective`` returns the loss and its gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        new_loss, new_grad = objective(params + step)
        while (
            not new_loss <= loss + 1e-4 * (grad @ step) and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_loss, new_grad = objective(params + step)
        if loss - new_loss <= _CONVERGENCE_TOLERANCE * max(loss, 1) * bool(history):
            return params + step
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    warnings.warn(
        f"the fit was still improving after {_MAX_ITERATIONS} steps", stacklevel=2
    )
    return params


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over past steps and their gradient differences."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
