"""Histogram-based gradient-boosted trees, with histograms aggregated by Spark over all training rows.

Unlike Spark ML's boosting, the model is initialised from the label mean, weights all trees equally, and uses
Newton steps for classification leaf values. Trees grow one level per pass over a cached sample of the binned
rows, and only the histograms leave the executors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import logistic
from tablework.operators.blocks import Blocks, numeric_blocks
from tablework.operators.distributions import compute_distribution
from tablework.operators.reshaping import unpivot_finite_values

_NUM_BINS = 64
_TRACE_INTERVAL = 10
# Approximate compression ratio of a binned row relative to a row of doubles.
_PACKING = 3
# Minimum Hessian sum on each side of a split; about one row under squared error.
_MIN_CHILD_WEIGHT = 0.999

# Bin indices per feature, and each row's label, current raw score and hashed key.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# One tree's sample: bin indices of the sampled features, labels and predictions; plus the squared error over all rows.
_Sample = tuple[np.ndarray, np.ndarray, np.ndarray, float]


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree samples ``row_share`` of the rows and ``feature_share`` of the features.

    ``leaf_penalty`` is the L2 regularisation on leaf values. With ``classify``, labels are 0 or 1 and the
    objective is log loss; otherwise it is squared error.
    """

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    leaf_penalty: float = 0.0
    classify: bool = False
    seed: int = 42


class Tree(NamedTuple):
    """A complete binary tree stored in level order. A row goes right if its feature exceeds the threshold."""

    features: list[int]
    thresholds: list[float]
    values: list[float]

    def leaf_of(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index; ``columns`` holds one array per feature."""
        return _leaf_indices(self.features, self.thresholds, columns).astype(int)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return np.take(self.values, self.leaf_of(columns))


@dataclass(frozen=True)
class BoostedTrees:
    """A base score plus a tree ensemble. ``trace`` is the training history of tree count, MSE and R²."""

    features: list[str]
    classify: bool
    start: float
    trees: list[Tree]
    importances: dict[str, float]
    trace: list[tuple[int, float, float | None]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        label_col: str,
        keys: Sequence[str],
        how: BoostingParams,
    ) -> Self:
        """Fit the trees sequentially. Rows are sampled by hashing ``keys``, independently of partitioning."""
        edges = _bin_edges(train, features)
        count, mean, variance = train.agg(
            F.count("*"), F.avg(label_col), F.var_pop(label_col)
        ).first()
        base_score = (
            math.log((mean + 1e-9) / (1 - mean + 1e-9))
            if how.classify and count
            else mean
        )

        def to_block(matrix: np.ndarray) -> _Block:
            *columns, labels, row_keys = matrix.T.copy()
            bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
            if np.isin(labels, (0, 1)).all():
                labels = labels.astype(np.uint8)
            return (
                bins,
                labels,
                np.full(len(labels), base_score),
                row_keys.astype(np.uint32),
            )

        row_key = F.shiftrightunsigned(F.xxhash64(F.lit(how.seed), *keys), 32)
        gains = np.zeros(len(features))
        trees = []
        mse = {}
        with numeric_blocks(
            train, [*features, label_col, row_key], to_block, packing=_PACKING
        ) as blocks:
            for iteration, (tree, split_gains, squared_error) in enumerate(
                _grow_trees(blocks, how, len(features))
            ):
                np.add.at(gains, tree.features, split_gains)
                trees.append(
                    tree._replace(
                        thresholds=edges[tree.features, tree.thresholds].tolist()
                    )
                )
                mse[iteration] = squared_error / count
            mse[how.trees] = (
                float(blocks.sum(partial(_squared_error, how.classify))) / count
            )
        trace_iterations = [
            i for i in range(1, how.trees + 1) if i == 1 or i % _TRACE_INTERVAL == 0
        ]
        trace = [
            (i, mse[i], 1 - mse[i] / variance if variance else None)
            for i in trace_iterations
        ]
        importances = dict(zip(features, (gains / (gains.sum() or 1)).tolist()))
        return cls(list(features), how.classify, base_score, trees, importances, trace)

    def prediction(self) -> Column:
        """Return the prediction column; for a classifier, this is the probability of label 1."""
        base_score = self.start
        classify = self.classify
        trees = [Tree(*tree) for tree in self.trees]

        @F.arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            columns = np.array(features, float)
            scores = base_score + sum(tree.predict(columns) for tree in trees)
            return pa.array(logistic(scores) if classify else scores)

        return predict(*self.features)


def _bin_edges(train: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return the upper edges of each feature's equal-frequency bins, padded with the maximum float."""
    distribution_df = compute_distribution(
        unpivot_finite_values(train, features), ["column_name"]
    )
    cum_count = F.col("count_so_far")
    total = F.col("count_total")
    current_bin, previous_bin = (
        F.ceil(n * (_NUM_BINS - 1) / total)
        for n in (cum_count, cum_count - F.col("count"))
    )
    edge_rows = (
        distribution_df.filter((current_bin > previous_bin) & (cum_count < total))
        .select("column_name", "value")
        .collect()
    )
    edges = np.full((len(features), _NUM_BINS), np.finfo(float).max)
    for feature_edges, name in zip(edges, features):
        values = sorted(value for column, value in edge_rows if column == name)
        feature_edges[: len(values)] = values
    return edges


def _grow_trees(
    blocks: Blocks, how: BoostingParams, num_features: int
) -> Iterator[tuple[Tree, list[float], float]]:
    """Yield each tree (with bin indices as thresholds), its split gains, and the squared error before adding it."""
    rng = np.random.default_rng(how.seed)
    for _ in range(how.trees):
        sampled_features = np.sort(
            rng.permutation(num_features)[
                : max(1, int(how.feature_share * num_features))
            ]
        )
        # A random odd multiplier permutes the hashed row keys, giving each tree a new sample.
        sampling = rng.integers(2**32, dtype=np.uint32) | 1, how.row_share
        features = []
        thresholds = []
        gains = []
        histograms = None
        reusable = np.zeros(1, bool)
        # Pass plain values to tasks; a class would be pickled again on every pass.
        with blocks.derived(
            partial(_sample_block, sampled_features, sampling, how.classify)
        ) as samples:
            for _ in range(how.depth):
                if reusable.all():
                    left = histograms
                else:
                    sums = samples.sum(
                        partial(
                            _left_histograms,
                            features,
                            thresholds,
                            reusable,
                            how.classify,
                        )
                    )
                    left = sums[1:].reshape(2, -1, len(sampled_features), _NUM_BINS)
                    if reusable.any():
                        left[:, reusable] = histograms[:, reusable]
                # Histogram subtraction: the right child is the parent minus the left child.
                children = (
                    left
                    if histograms is None
                    else np.stack([left, histograms - left], axis=2)
                )
                histograms = children.reshape(2, -1, len(sampled_features), _NUM_BINS)
                split_features, split_bins, level_gains, leaf_values = (
                    _find_best_splits(histograms, how.leaf_penalty)
                )
                features, thresholds = (
                    features + split_features.tolist(),
                    thresholds + split_bins.tolist(),
                )
                gains += level_gains.tolist()
                # A left child reuses its parent's histograms if the parent is empty, or directly aggregated and unsplit.
                is_unsplit_left = (split_bins == _NUM_BINS - 1) & (
                    np.arange(len(split_features)) % 2 == 0
                )
                reusable = is_unsplit_left | ~histograms.any(axis=(0, 2, 3))
        tree = Tree(
            sampled_features[features].tolist(),
            thresholds,
            (how.learning_rate * leaf_values).tolist(),
        )
        blocks.update(partial(_with_tree, *tree))
        yield tree, gains, float(sums[0])


def _find_best_splits(
    histograms: np.ndarray, leaf_penalty: float
) -> tuple[np.ndarray, ...]:
    """Return the feature, threshold bin and gain of each node's best split, and the children's leaf values."""
    left = histograms.cumsum(axis=-1)
    parent = np.broadcast_to(left[..., -1:], left.shape)
    hessians, residuals = np.stack([left, parent - left, parent], axis=1)
    leaf_values = residuals / np.maximum(hessians + leaf_penalty, _MIN_CHILD_WEIGHT)
    left_score, right_score, parent_score = leaf_values * residuals
    gain = np.where(
        hessians.min(axis=0) >= _MIN_CHILD_WEIGHT,
        left_score + right_score - parent_score,
        -1,
    )
    # A threshold at the last bin sends all rows left. This no-op split is always allowed.
    gain[:, 0, -1] = 0
    nodes = np.arange(len(gain))
    feature, split_bin = np.divmod(
        gain.reshape(len(nodes), -1).argmax(axis=1), _NUM_BINS
    )
    child_values = leaf_values[:2, nodes, feature, split_bin].T.ravel()
    return feature, split_bin, gain[nodes, feature, split_bin], child_values


def _leaf_indices(
    features: list[int], thresholds: list[float], columns: np.ndarray
) -> np.ndarray:
    node = np.zeros(columns.shape[1], np.min_scalar_type(len(features)))
    splits = zip(features, thresholds)
    max_value = columns.max(initial=0)
    for level in range(len(features).bit_length()):
        goes_right = np.zeros(len(node), bool)
        for position, (feature, threshold) in enumerate(islice(splits, 2**level)):
            if threshold >= max_value:
                continue
            goes_right |= (node == position) & (columns[feature] > threshold)
        node += node + goes_right
    return node


def _sample_block(
    offered: np.ndarray, sampling: tuple, classify: bool, block: _Block
) -> _Sample:
    bins, labels, scores, row_keys = block
    (multiplier, fraction), predictions = sampling, (
        logistic(scores) if classify else scores
    )
    indices = np.flatnonzero(row_keys * multiplier < fraction * 2**32)
    return (
        bins[offered].take(indices, axis=1),
        labels[indices],
        predictions[indices],
        np.square(labels - predictions).sum(),
    )


def _left_histograms(
    features: list[int],
    thresholds: list[int],
    known: np.ndarray,
    classify: bool,
    sample: _Sample,
) -> np.ndarray:
    """Return the squared error of all rows, then the sample's Hessian and residual sums by left leaf, feature and bin.

    Left leaves flagged in ``known`` already have histograms, so their sums are left at zero.
    """
    bins, labels, predictions, squared_error = sample
    leaves = _leaf_indices(features, thresholds, bins)
    row_mask = leaves & 1 == 0
    for parent in np.flatnonzero(known).tolist():
        row_mask &= leaves != 2 * parent
    indices = np.flatnonzero(row_mask)
    predictions = predictions.take(indices)
    offsets = leaves.take(indices).astype(np.intp) * (_NUM_BINS // 2)
    # Pack the Hessian and residual into a complex number to accumulate both in one pass.
    row_stats = np.empty(len(indices), complex)
    row_stats.real, row_stats.imag = (
        predictions * (1 - predictions) if classify else 1
    ), labels.take(indices) - predictions
    sums = np.zeros((len(bins), len(features) // 2 + 1, _NUM_BINS), complex)
    for histogram, column in zip(sums, bins):
        np.add.at(histogram.reshape(-1), offsets + column.take(indices), row_stats)
    return np.append(squared_error, np.stack([sums.real, sums.imag]).swapaxes(1, 2))


def _with_tree(
    features: list[int], thresholds: list[int], values: list[float], block: _Block
) -> _Block:
    bins, labels, scores, row_keys = block
    return (
        bins,
        labels,
        scores + np.take(values, _leaf_indices(features, thresholds, bins)),
        row_keys,
    )


def _squared_error(classify: bool, block: _Block) -> np.ndarray:
    _, labels, scores, _ = block
    return np.square(labels - (logistic(scores) if classify else scores)).sum()
