from types import SimpleNamespace

import numpy as np
import pytest

from tablework.models.network import (
    ExampleBatch,
    Network,
    TrainingConfig,
    compute_loss_and_gradient,
    train_epoch,
)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_gradient_matches_finite_differences(dropout):
    rng = np.random.default_rng(11)
    network = Network.untrained(
        6, np.full(3, 0.2), TrainingConfig(hidden_layers=2, hidden_width=5), seed=1
    )
    parameters = network.state[0] + rng.normal(0, 0.1, network.state.shape[1])
    batch = ExampleBatch(
        np.arange(9), rng.integers(256, size=(9, 6)), rng.integers(2, size=(9, 3))
    )

    def evaluate(weights: np.ndarray):
        return compute_loss_and_gradient(
            weights, network.sizes, batch, dropout, epoch=1
        )

    deltas = np.eye(len(parameters)) * 1e-6
    numerical_gradient = [
        (evaluate(parameters + delta)[0] - evaluate(parameters - delta)[0]) / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(evaluate(parameters)[1], numerical_gradient, atol=1e-8)


def test_serialization_round_trip_preserves_predictions():
    network = Network.untrained(4, np.full(2, 0.2), TrainingConfig(), seed=1)
    inputs = np.arange(8).reshape(2, 4) ** 2
    assert np.array_equal(
        Network.from_bytes(network.to_bytes()).predictor()(inputs),
        network.predictor()(inputs),
    )


def test_large_batch_accumulates_micro_batch_gradients_into_one_step():
    rng = np.random.default_rng(12)
    config = TrainingConfig(batches=1)
    batch = ExampleBatch(
        np.arange(3000),
        rng.integers(256, size=(3000, 1024)),
        rng.integers(2, size=(3000, 3)),
    )
    network = Network.untrained(1024, np.full(3, 0.2), config, seed=1)
    micro_batch_sizes = []

    def preprocess(micro_batch: ExampleBatch) -> np.ndarray:
        micro_batch_sizes.append(len(micro_batch.keys))
        return micro_batch.inputs

    single_block = SimpleNamespace(sum=lambda statistic: statistic([batch]))
    trained, mean_loss = train_epoch(
        single_block, preprocess, network, config, 0.01, epoch=1
    )
    loss, gradient = compute_loss_and_gradient(
        network.state[0], network.sizes, batch, 0.0, epoch=1
    )
    assert sum(micro_batch_sizes) == 3000 and max(micro_batch_sizes) <= 256
    assert mean_loss == pytest.approx(loss / 3000, rel=1e-12)
    np.testing.assert_allclose(
        trained.state, network.stepped(gradient / 3000, config, 0.01).state, atol=1e-10
    )
