"""Per-row feature attributions from LIME-style local linear surrogate models."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.operators.blocks import as_matrix

_ROWS_PER_BATCH = 128


def fit_local_surrogates(
    df: DataFrame,
    key_col: str,
    features: Sequence[str],
    predict: Callable[[np.ndarray], np.ndarray],
    seed: int,
    num_samples: int = 5000,
) -> DataFrame:
    """Return the surrogate ``weight`` and its rank by magnitude (``place``) per key and standardised ``feature``.

    Each surrogate is a weighted linear fit to the model's output on standard normal samples. The kernel is
    ``exp(-d² / (2 w²))``, with distance ``d`` from the row and width ``w = 0.75 * sqrt(len(features))``.
    The samples do not depend on the row, so every task generates and scores the same set once and builds the
    normal equations for many rows in one matrix product. The samples are never shuffled.
    """
    num_params = len(features) + 1
    bandwidth = 2 * 0.75**2 * len(features)
    name_ranks = np.argsort(np.argsort(features))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = np.random.default_rng(seed).standard_normal(
            (num_samples, len(features))
        )
        design = np.column_stack([np.ones(num_samples), samples, predict(samples)])
        products = (design[:, :num_params, None] * design[:, None, :]).reshape(
            num_samples, -1
        )
        squared_norms = (samples * samples).sum(axis=1)

        def fit_coefficients(centres: np.ndarray) -> np.ndarray:
            # The fit is invariant to the scale of a row's kernel weights, so rescale them to avoid underflow.
            log_kernel = (2 * centres @ samples.T - squared_norms) / bandwidth
            sums = (
                np.exp(log_kernel - log_kernel.max(axis=1, keepdims=True)) @ products
            ).reshape(-1, num_params, num_params + 1)
            return np.linalg.solve(
                sums[..., :num_params] + 1e-12 * np.eye(num_params),
                sums[..., num_params:],
            )[:, 1:, 0]

        for batch in batches:
            centres = as_matrix(batch, features)
            chunks = np.split(
                centres, range(_ROWS_PER_BATCH, len(centres), _ROWS_PER_BATCH)
            )
            weights = np.concatenate([fit_coefficients(chunk) for chunk in chunks])
            magnitude_order = np.lexsort(
                (np.broadcast_to(name_ranks, weights.shape), -np.abs(weights))
            )
            row_indices, feature_indices = np.indices(weights.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    key_col: batch.column(key_col).take(row_indices),
                    "feature": pa.array(features).take(feature_indices),
                    "weight": weights.ravel(),
                    "place": (magnitude_order.argsort() + 1).astype(np.int32).ravel(),
                }
            )

    schema = (
        f"{df.select(key_col).schema.toDDL()}, feature string, weight double, place int"
    )
    return df.select(key_col, *features).mapInArrow(explain, schema)
