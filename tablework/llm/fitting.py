"""Utilities for training small models on a bounded sample: document sampling, sparse logistic loss and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import logistic
from tablework.llm.arrays import flatten_lists, row_sums
from tablework.llm.frames import text_or_empty
from tablework.operators.ordering import first_per_key
from tablework.operators.sampling import sample_rows

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    seed: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, full ``text`` and ``label`` for a seeded sample of up to ``max_rows`` ids labelled 0 or 1.

    Conflicting labels resolve to 1, and ids with multiple texts are deduplicated to one row.
    The sample is small enough to broadcast, so the corpus is scanned but not shuffled.
    """
    cast_df = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    valid_df = cast_df.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    sample_df = sample_rows(
        valid_df.groupBy("id").agg(F.max("label").alias("label")),
        ["id"],
        max_rows,
        seed,
    )
    texts_df = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    return first_per_key(texts_df.join(F.broadcast(sample_df), "id"), ["id"], ["text"])


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``r`` is stored in ``columns`` and ``values`` from ``offsets[r]`` to ``offsets[r + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "SparseRows":
        """Build a matrix from the Arrow list columns ``columns`` and ``values``."""
        columns, offsets = flatten_lists(table["columns"])
        return cls(
            offsets, columns.to_numpy(), flatten_lists(table["values"])[0].to_numpy()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        terms = weights.take(self.columns)
        terms *= self.values
        return row_sums(terms, self.offsets, np.float64)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        terms = np.repeat(row_weights, np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, num_columns)


def log_loss(
    logits: np.ndarray, targets: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise binary cross-entropy and its gradient with respect to the logits."""
    return np.logaddexp(0, logits) - targets * logits, logistic(logits) - targets


def minimise(
    objective: Objective,
    x0: np.ndarray,
    max_iterations: int = 300,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise ``objective``, which returns ``(loss, gradient)``, using L-BFGS with a backtracking line search."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(50):
            next_loss, next_gradient = objective(x + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if loss - next_loss <= tolerance * max(abs(loss), 1):
            break
        grad_delta = next_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        x = x + step
        loss = next_loss
        gradient = next_gradient
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
