"""Proportional-odds ordinal regression, with logistic regression as the two-level case.

The cumulative probability of level ``k`` is ``sigmoid(cut[k] - weights · features)``. The log-likelihood is
concave, so Newton's method converges in about ten passes. Any number of variants, such as the folds and
hyperparameters of a grid search, share the same passes over the data.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_columns, logistic, sigmoid, weighted_sum
from tablework.operators.blocks import numeric_blocks
from tablework.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_MAX_PASSES = 100
# A fit has converged when a Newton step's predicted log-likelihood gain per row is below this value.
_TOLERANCE = 1e-13
# Indices of the level and fold columns, which follow the features in a block.
_LEVEL, _FOLD = -2, -1


@dataclass(frozen=True)
class ModelVariant:
    """Configuration of one model to fit.

    Rows in ``held_out_fold`` are excluded. The L2 ``penalty`` multiplies half the sum of squared weights. ``bounds``
    are the offsets of the two outer cutpoints below the first and above the last threshold.
    """

    held_out_fold: int | None = None
    penalty: float = 0.0
    bounds: tuple[float, float] = (math.inf, math.inf)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by feature column, and the ascending cutpoints that bound the levels."""

    weights: dict[str, float]
    cuts: list[float]

    def chances(self) -> Column:
        """Return an array column of level probabilities, lowest level first."""
        return _level_probabilities(
            weighted_sum(self.weights, self.weights.values()), self.cuts
        )

    def chances_at(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the level probabilities for each row of a feature matrix."""
        scores = feature_matrix @ np.array(list(self.weights.values()))
        return np.diff(logistic(np.array(self.cuts) - scores[:, None]))


def fit_ordinal_models(
    df: DataFrame,
    features: Sequence[str],
    level: Column,
    level_count: int,
    fold: Column,
    variants: Sequence[ModelVariant],
) -> list[OrdinalModel]:
    """Fit every variant by maximum likelihood. ``level`` is zero-based; standardised features are recommended."""
    with numeric_blocks(df, [*features, level, fold], row_cost=len(variants)) as blocks:
        counts = blocks.sum(partial(_count_levels, variants, level_count))
        solvers = [
            _NewtonSolver(variant, len(features), count)
            for variant, count in zip(variants, counts)
        ]
        for _ in range(_MAX_PASSES):
            active_solvers = [solver for solver in solvers if not solver.finished]
            if not active_solvers:
                break
            for solver, sums in zip(
                active_solvers,
                blocks.sum(partial(_compute_all_derivatives, active_solvers)),
            ):
                solver.advance(sums)
        else:
            log.warning(
                "Some fits have not converged in %d passes; their best points are used.",
                _MAX_PASSES,
            )
    return [solver.model(features) for solver in solvers]


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    level: Column,
    level_count: int,
    fold: Column,
    variants: Sequence[ModelVariant],
) -> DataFrame:
    """Fit the variants and return each ``variant``'s held-out rows with out-of-fold probabilities in ``chances``."""
    models = fit_ordinal_models(df, features, level, level_count, fold, variants)
    models_df = create_local_dataframe(
        df.sparkSession,
        [
            (index, variant.held_out_fold, list(model.weights.values()), model.cuts)
            for index, (variant, model) in enumerate(zip(variants, models))
        ],
        "variant int, held_out int, weights array<double>, cuts array<double>",
    )
    score = sum_columns(
        F.col(name) * F.col("weights")[index] for index, name in enumerate(features)
    )
    cutpoints = [F.col("cuts")[index] for index in range(level_count + 1)]
    return (
        df.join(F.broadcast(models_df), fold == F.col("held_out"))
        .withColumn("score", score)
        .select(
            *df.columns,
            "variant",
            _level_probabilities(F.col("score"), cutpoints).alias("chances")
        )
    )


def _level_probabilities(score: Column, cutpoints: Sequence[Column | float]) -> Column:
    return F.array(
        *[
            sigmoid(upper - score) - sigmoid(lower - score)
            for lower, upper in pairwise(cutpoints)
        ]
    )


class _NewtonSolver:
    """Newton's method with step halving for one variant.

    The parameters are the weights and one threshold per pair of adjacent observed levels. An unobserved level
    gets probability 0: its two cutpoints are the same threshold, or both infinite.
    """

    def __init__(
        self, variant: ModelVariant, feature_count: int, level_counts: np.ndarray
    ):
        self.variant = variant
        self.row_count = level_counts.sum()
        cum_counts = np.concatenate([[0], level_counts.cumsum()])
        thresholds = np.unique(cum_counts)[1:-1]
        # Cutpoint j is threshold_of_cut[j] · thresholds + cut_offsets[j].
        self.threshold_of_cut = (cum_counts[:, None] == thresholds).astype(float)
        self.cut_offsets = np.select(
            [cum_counts == 0, cum_counts == self.row_count], [-np.inf, np.inf]
        )
        for outer, inner, bound in (
            (0, 1, -variant.bounds[0]),
            (-1, -2, variant.bounds[1]),
        ):
            self.threshold_of_cut[outer] = self.threshold_of_cut[inner]
            self.cut_offsets[outer] = (
                bound
                if self.threshold_of_cut[inner].any()
                else math.copysign(math.inf, bound)
            )
        self.feature_count = feature_count
        log_odds = np.log(thresholds / (self.row_count - thresholds))
        self.best = self.trial = np.append(np.zeros(feature_count), log_odds)
        self.best_loss = math.inf
        self.finished = len(thresholds) == 0

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, thresholds = np.split(parameters, [self.feature_count])
        return weights, self.threshold_of_cut @ thresholds + self.cut_offsets

    def model(self, features: Sequence[str]) -> OrdinalModel:
        weights, cutpoints = self.unpack(self.best)
        return OrdinalModel(dict(zip(features, weights.tolist())), cutpoints.tolist())

    def advance(self, sums: np.ndarray) -> None:
        """Choose the next trial point from the summed :func:`_compute_derivatives` output at the current one."""
        p = self.feature_count
        jacobian = np.zeros((len(sums) - 1, len(self.trial)))
        jacobian[:p, :p], jacobian[p:, p:] = np.eye(p), self.threshold_of_cut
        penalty = self.variant.penalty * (np.arange(len(self.trial)) < p)
        loss = sums[0, 0] + penalty @ self.trial**2 / 2
        if not loss <= self.best_loss:
            self.trial = (self.trial + self.best) / 2
            self.finished = np.allclose(self.trial, self.best, rtol=1e-6)
            return
        gradient = sums[0, 1:] @ jacobian + penalty * self.trial
        hessian = jacobian.T @ sums[1:, 1:] @ jacobian + np.diag(penalty)
        step = np.linalg.pinv(hessian, 1e-13, hermitian=True) @ gradient
        self.best, self.best_loss, self.trial = self.trial, loss, self.trial - step
        self.finished = gradient @ step < _TOLERANCE * self.row_count


def _select_training_rows(variant: ModelVariant, block: np.ndarray) -> np.ndarray:
    return (
        block
        if variant.held_out_fold is None
        else block[block[:, _FOLD] != variant.held_out_fold]
    )


def _count_levels(
    variants: Sequence[ModelVariant], level_count: int, block: np.ndarray
) -> np.ndarray:
    levels = [
        _select_training_rows(variant, block)[:, _LEVEL].astype(int)
        for variant in variants
    ]
    return np.array([np.bincount(level, minlength=level_count) for level in levels])


def _compute_all_derivatives(
    searches: Sequence[_NewtonSolver], block: np.ndarray
) -> np.ndarray:
    """Compute each solver's derivatives. Unordered cutpoints yield NaN, so :meth:`_NewtonSolver.advance` backtracks."""
    with np.errstate(all="ignore"):
        sums = [
            _compute_derivatives(
                *solver.unpack(solver.trial),
                _select_training_rows(solver.variant, block)
            )
            for solver in searches
        ]
    return np.array(sums)


def _compute_derivatives(
    weights: np.ndarray, cutpoints: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood and its derivatives w.r.t. weights and cutpoints as ``[[loss, g], [g, H]]``.

    A row whose level lies between the cutpoints ``lower`` and ``upper`` has probability
    ``sigmoid(upper - score) · sigmoid(score - lower) · (1 - exp(lower - upper))``. Its logarithm decomposes into
    two logistic terms and a gap term, all of which are numerically stable in the tails.
    """
    p = len(weights)
    sums = np.zeros((1 + p + len(cutpoints),) * 2)
    gradient, hessian = sums[0, 1:], sums[1:, 1:]
    for level in np.unique(block[:, _LEVEL]).astype(int):
        x = block[block[:, _LEVEL] == level, :p]
        scores = x @ weights
        for cut_index, sign in ((level, -1), (level + 1, 1)):
            if math.isinf(cutpoints[cut_index]):
                continue
            margin = sign * (cutpoints[cut_index] - scores)
            tail_prob = logistic(-margin)
            curvature = tail_prob * (1 - tail_prob)
            sums[0, 0] += (
                np.log1p(np.exp(-np.abs(margin))) - np.minimum(margin, 0)
            ).sum()
            gradient[:p] += sign * (tail_prob @ x)
            gradient[p + cut_index] -= sign * tail_prob.sum()
            hessian[:p, :p] += (x.T * curvature) @ x
            hessian[p + cut_index, :p] -= curvature @ x
            hessian[p + cut_index, p + cut_index] += curvature.sum()
        gap = cutpoints[level + 1] - cutpoints[level]
        gap_grad = 1 / np.expm1(gap)
        cut_slice = slice(p + level, p + level + 2)
        sums[0, 0] -= len(x) * np.log(-np.expm1(-gap))
        gradient[cut_slice] += len(x) * gap_grad * np.array([1, -1])
        hessian[cut_slice, cut_slice] += (
            len(x) * gap_grad * (1 + gap_grad) * np.array([[1, -1], [-1, 1]])
        )
    hessian[:p, p:] = hessian[p:, :p].T
    sums[1:, 0] = gradient
    return sums
