"""Learned space partitioning (Dong et al., 2020): partition a sample's k-NN graph, then fit a classifier to the labels."""

import math
from typing import NamedTuple

import numpy as np

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_REFINEMENT_STEPS = 20
_SMOOTHING_STEPS = 30
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class Router(NamedTuple):
    """Softmax classifier that maps unit vectors to partitions, with one hidden layer and a skip connection."""

    centre: np.ndarray
    scale: float
    hidden: np.ndarray
    output: np.ndarray

    @property
    def partitions(self) -> int:
        return self.output.shape[1]

    def features(self, unit_vectors: np.ndarray) -> np.ndarray:
        inputs = np.column_stack(
            [(unit_vectors - self.centre) * self.scale, np.ones(len(unit_vectors))]
        )
        return np.column_stack([inputs, np.maximum(inputs @ self.hidden, 0)])

    def logits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return self.features(unit_vectors) @ self.output

    def rankings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self.logits(unit_vectors), axis=1, kind="stable")


def train_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Train a router to predict the partitions of each sampled unit vector and its neighbours."""
    rng = np.random.default_rng(seed)
    graph = build_knn_graph(sample)
    labels = balanced_partition(graph, num_partitions, rng)
    return _train(sample, np.column_stack([labels, labels[graph]]), num_partitions, rng)


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbours, excluding itself."""
    degree = min(_GRAPH_DEGREE, len(unit_vectors) - 1)
    unit_vectors = unit_vectors.astype(np.float32)
    graph = np.empty((len(unit_vectors), degree), np.intp)
    for start in range(0, len(unit_vectors), _BATCH_ROWS):
        distances = -unit_vectors[start : start + _BATCH_ROWS] @ unit_vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + _BATCH_ROWS] = np.argpartition(distances, degree, axis=1)[
            :, :degree
        ]
    return graph


def balanced_partition(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition label, keeping partition sizes balanced and the edge cut small.

    Recursive spectral bisection produces equal-sized partitions. Nodes then move to the partition containing most of
    their neighbours, subject to the balance constraint.
    """
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    targets = graph.ravel()
    edges = np.concatenate([[sources, targets], [targets, sources]], axis=1)
    labels = _bisect(len(graph), edges, num_partitions, rng)
    max_size = math.ceil(_MAX_IMBALANCE * len(graph) / num_partitions)
    min_size = int(len(graph) / num_partitions / _MAX_IMBALANCE)
    sizes = np.bincount(labels, minlength=num_partitions)
    for _ in range(_REFINEMENT_STEPS):
        flat_idx = edges[0] * num_partitions + labels[edges[1]]
        votes = np.bincount(flat_idx, minlength=len(graph) * num_partitions).reshape(
            len(graph), num_partitions
        )
        best_labels = votes.argmax(axis=1)
        gains = votes.max(axis=1) - votes[np.arange(len(graph)), labels]
        # Only a random half of the nodes may move per step, so that neighbours do not keep swapping partitions.
        move_candidates = np.flatnonzero((gains > 0) & (rng.random(len(graph)) < 0.5))
        for node in move_candidates[np.argsort(-gains[move_candidates], kind="stable")]:
            if sizes[best_labels[node]] < max_size and sizes[labels[node]] > min_size:
                sizes[labels[node]] -= 1
                sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _bisect(
    num_nodes: int, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively split the graph at a quantile of its Fiedler vector, approximated by smoothing noise along edges."""
    labels = np.zeros(num_nodes, np.intp)
    if num_partitions == 1:
        return labels
    signal = rng.standard_normal(num_nodes)
    degrees = np.bincount(edges[0], minlength=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        signal = (signal + np.bincount(edges[0], signal[edges[1]], num_nodes)) / (
            degrees + 1
        )
    left_partitions = num_partitions // 2
    is_left = np.zeros(num_nodes, bool)
    is_left[np.argsort(signal)[: num_nodes * left_partitions // num_partitions]] = True
    for mask, count, offset in (
        (is_left, left_partitions, 0),
        (~is_left, num_partitions - left_partitions, left_partitions),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = offset + _bisect(mask.sum(), subgraph_edges, count, rng)
    return labels


def _train(
    sample: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> Router:
    """Minimise cross-entropy against multiple labels per row, using Adam with linear learning rate decay."""
    centre = sample.mean(axis=0)
    input_dim = sample.shape[1] + 1
    hidden = rng.standard_normal((input_dim, _HIDDEN_UNITS)) / math.sqrt(input_dim)
    output = np.zeros((input_dim + _HIDDEN_UNITS, num_partitions))
    router = Router(centre, 1 / max((sample - centre).std(), 1e-6), hidden, output)
    layers = router.hidden, router.output
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in layers] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(sample), size=_BATCH_ROWS)
        features = router.features(sample[batch_idx])
        logits = features @ router.output
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(_BATCH_ROWS)[:, None], labels[batch_idx]),
            1 / labels.shape[1],
        )
        hidden_errors = (
            errors @ router.output[input_dim:].T * (features[:, input_dim:] > 0)
        )
        gradients = features[:, :input_dim].T @ hidden_errors, features.T @ errors

        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for layer, gradient_sum, first_moment, second_moment in zip(
            layers, gradients, first_moments, second_moments
        ):
            gradient = gradient_sum / _BATCH_ROWS + _WEIGHT_DECAY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return router
