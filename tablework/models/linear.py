"""Single-pass least-squares regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import weighted_sum
from tablework.operators.blocks import sum_over_rows

# Eigenvalues below this fraction of the largest are treated as exact collinearity among the features.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str], label_col: str) -> Self:
        """Solve the normal equations for standardised features.

        Constant or collinear features yield the minimum-norm solution,
        which Spark ML's solver does not guarantee.
        """
        gram = sum_over_rows(
            train_df, [F.lit(1), *features, label_col], lambda block: block.T @ block
        )
        if not gram.any():
            raise ValueError("There are no rows to fit a model to.")
        if not np.isfinite(gram).all():
            raise ValueError("A feature or the label has missing values.")
        count, sums = gram[0, 0], gram[0, 1:]
        means = sums / count
        scatter = gram[1:, 1:] - np.outer(sums, means)
        weights = (
            np.linalg.pinv(scatter[:-1, :-1], _RANK_TOLERANCE, hermitian=True)
            @ scatter[:-1, -1]
        )
        return cls(
            float(means[-1] - means[:-1] @ weights),
            dict(zip(features, weights.tolist())),
        )

    def prediction(self) -> Column:
        """Return the prediction column, computed from the feature columns."""
        return weighted_sum(
            self.coefficients, self.coefficients.values(), self.intercept
        )
