"""Tree-structured conditional random field (CRF) that labels each node as content (1) or non-content (0).

All factors are pairwise between a node and its parent; roots have a virtual parent fixed to non-content. The
log-potential is 0 when neither node is content. Otherwise it is the sum of the child's feature weights, with a
separate weight for each of the other three state pairs.
"""

from typing import NamedTuple

import numpy as np

from tablework.llm.fitting import minimise


class Trees(NamedTuple):
    """A batch of trees: parent indices (-1 for roots), nodes grouped by depth, and active feature indices per node."""

    parent: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray


def sum_product(trees: Trees, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals, indexed ``[node, parent state, node state]``, and the log partition function."""
    log_potentials = np.zeros((len(trees.parent), 4))
    log_potentials[:, 1:] = sum(weights[col] for col in trees.features.T)
    beliefs = log_potentials.reshape(-1, 2, 2)

    # The extra last row represents the virtual parent of all roots.
    child_messages = np.zeros((len(trees.parent) + 1, 2))
    for level in reversed(trees.levels):
        log_joint = beliefs[level] + child_messages[level, None, :]
        upward_messages = np.logaddexp(log_joint[:, :, 0], log_joint[:, :, 1])
        beliefs[level] = np.exp(log_joint - upward_messages[:, :, None])
        for state in range(2):
            np.add.at(
                child_messages[:, state], trees.parent[level], upward_messages[:, state]
            )

    marginals = np.zeros_like(child_messages)
    marginals[-1, 0] = 1
    for level in trees.levels:
        pairwise = beliefs[level] * marginals[trees.parent[level], :, None]
        beliefs[level], marginals[level] = pairwise, pairwise[:, 0] + pairwise[:, 1]
    return beliefs, child_messages[-1, 0]


def content_marginals(trees: Trees, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is content."""
    return sum_product(trees, weights)[0][:, :, 1].sum(axis=1)


def fit_weights(
    trees: Trees, labels: np.ndarray, feature_count: int, l2_penalty: float
) -> np.ndarray:
    """Fit the weights to the labelled trees by maximum likelihood with L2 regularisation."""

    def count_features(probs: np.ndarray) -> np.ndarray:
        counts = [
            sum(np.bincount(col, prob, feature_count) for col in trees.features.T)
            for prob in probs.T[1:]
        ]
        return np.column_stack(counts).ravel()

    observed_counts = count_features(
        np.eye(4)[2 * np.append(labels, 0)[trees.parent] + labels]
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        beliefs, log_partition = sum_product(trees, weights.reshape(-1, 3))
        loss = (
            log_partition
            - observed_counts @ weights
            + l2_penalty / 2 * (weights @ weights)
        )
        return (
            loss,
            count_features(beliefs.reshape(-1, 4))
            - observed_counts
            + l2_penalty * weights,
        )

    return minimise(objective, np.zeros(3 * feature_count), tolerance=1e-3).reshape(
        -1, 3
    )
