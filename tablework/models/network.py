"""A multi-label neural network, trained with synchronous data parallelism.

In each step, every partition computes the gradient for its part of the mini-batch, Spark sums the gradients, and one
Adam update is applied. Batch assignment and dropout are seeded by row key, so training is independent of partitioning.
"""

import io
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tablework.functions.numbers import keyed_uniforms, logistic
from tablework.operators.blocks import Blocks

_ADAM_DECAYS = (0.9, 0.999)
_BATCH_DRAWS, _DROPOUT_DRAWS = 1, 2
# Sized so that a chunk of floating-point inputs fits in the CPU cache.
_VALUES_PER_CHUNK = 2**16
_MIN_ROWS_PER_CHUNK = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``batches`` is the number of mini-batches per epoch.

    ``optimizer`` is adam or adamw, and ``scheduler`` is none, cosine or plateau.
    """

    learning_rate: float = 0.03
    weight_decay: float = 1e-5
    batches: int = 8
    dropout: float = 0.0
    optimizer: str = "adam"
    scheduler: str = "none"
    hidden_layers: int = 1
    hidden_width: int = 32


class ExampleBatch(NamedTuple):
    """A batch of examples: hashed row keys, raw inputs and binary labels."""

    keys: np.ndarray
    inputs: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class Network:
    """A fully connected tanh network. The rows of ``state`` are the parameters and Adam's two moments."""

    sizes: Sequence[int]
    state: np.ndarray
    steps: int = 0

    @classmethod
    def untrained(
        cls, input_size: int, prevalences: np.ndarray, config: TrainingConfig, seed: int
    ) -> Self:
        """Initialise random weights, with output biases set to the log-odds of each label's prevalence."""
        sizes = [
            input_size,
            *[config.hidden_width] * config.hidden_layers,
            len(prevalences),
        ]
        state = np.zeros(
            (3, sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)))
        )
        rng = np.random.default_rng(seed)
        layers = _unflatten_parameters(state[0], sizes)
        for layer in layers:
            layer[:-1] = rng.normal(0, len(layer) ** -0.5, layer[:-1].shape)
        layers[-1][-1] = np.log(prevalences / (1 - prevalences))
        return cls(sizes, state)

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        archive = np.load(io.BytesIO(content))
        return cls(archive["sizes"].tolist(), archive["state"], int(archive["steps"]))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, sizes=self.sizes, state=self.state, steps=self.steps)
        return buffer.getvalue()

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function from inputs to probabilities that captures the parameters but not the optimiser state."""
        layers = _unflatten_parameters(self.state[0], self.sizes)
        return lambda inputs: logistic(
            _forward_pass(layers, inputs, [None] * (len(layers) - 1))[-1]
        )

    def stepped(
        self, gradient: np.ndarray, config: TrainingConfig, learning_rate: float
    ) -> Self:
        """Return a new network with one Adam update applied."""
        state, steps = self.state.copy(), self.steps + 1
        parameters, *moments = state
        if config.optimizer == "adamw":
            parameters *= 1 - learning_rate * config.weight_decay
        else:
            gradient = gradient + config.weight_decay * parameters
        for moment, decay, value in zip(moments, _ADAM_DECAYS, (gradient, gradient**2)):
            moment += (1 - decay) * (value - moment)
        m_hat, v_hat = (
            moment / (1 - decay**steps) for moment, decay in zip(moments, _ADAM_DECAYS)
        )
        parameters -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
        return Network(self.sizes, state, steps)


def train_epoch(
    blocks: Blocks,
    prepare: Callable[[ExampleBatch], np.ndarray],
    network: Network,
    config: TrainingConfig,
    learning_rate: float,
    epoch: int,
) -> tuple[Network, float]:
    """Train for one epoch on inputs preprocessed by ``prepare``; return the updated network and the mean loss.

    Each block is a sequence of :class:`ExampleBatch` objects, whose raw inputs may differ in shape.
    """
    rows_seen, loss_sum = 0, 0.0
    for batch_index in range(config.batches):
        batch_spec = epoch, batch_index, config.batches
        total = blocks.sum(
            partial(
                _compute_batch_sums,
                network.state[0],
                network.sizes,
                prepare,
                batch_spec,
                config.dropout,
            )
        )
        if batch_size := total[0]:
            network = network.stepped(total[2:] / batch_size, config, learning_rate)
            rows_seen = rows_seen + batch_size
            loss_sum = loss_sum + total[1]
    return network, float(loss_sum / rows_seen)


def compute_loss_and_gradient(
    parameters: np.ndarray,
    sizes: Sequence[int],
    batch: ExampleBatch,
    dropout: float,
    epoch: int,
) -> tuple[float, np.ndarray]:
    """Return the per-row mean cross-entropy summed over a batch, and its gradient from backpropagation."""
    layers = _unflatten_parameters(parameters, sizes)
    gradient = np.zeros_like(parameters)
    uniforms = [
        keyed_uniforms(batch.keys, width, _DROPOUT_DRAWS, epoch, depth)
        for depth, width in enumerate(sizes[1:-1])
    ]
    masks = [(uniform >= dropout) / (1 - dropout) for uniform in uniforms]
    *activations, logits = _forward_pass(layers, batch.inputs, masks)
    delta = (logistic(logits) - batch.labels) / sizes[-1]
    for depth, (layer_grad, mask) in reversed(
        list(enumerate(zip(_unflatten_parameters(gradient, sizes), [None, *masks])))
    ):
        layer_grad[:-1], layer_grad[-1] = _apply_dropout_mask(
            activations[depth], mask
        ).T @ delta, delta.sum(axis=0)
        if depth:
            delta = delta @ layers[depth][:-1].T * mask * (1 - activations[depth] ** 2)
    return (np.logaddexp(0, logits) - logits * batch.labels).sum() / sizes[-1], gradient


def _unflatten_parameters(
    parameters: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Split a flat vector into one matrix view per layer, with the bias in the last row."""
    end_offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)]
    )
    return [
        part.reshape(-1, width)
        for part, width in zip(np.split(parameters, end_offsets[:-1]), sizes[1:])
    ]


def _forward_pass(
    layers: list[np.ndarray], inputs: np.ndarray, masks: list
) -> list[np.ndarray]:
    """Return each layer's pre-dropout activations. Rows are normalised first for invariance to exposure and size."""
    centred = inputs - inputs.mean(axis=1, keepdims=True)
    centred *= 1 / (np.sqrt(np.vecdot(centred, centred))[:, None] + 1)
    activations = [centred]
    for layer, mask in zip(layers, [None, *masks]):
        pre_activation = (
            _apply_dropout_mask(activations[-1], mask) @ layer[:-1] + layer[-1]
        )
        activations.append(
            pre_activation if layer is layers[-1] else np.tanh(pre_activation)
        )
    return activations


def _apply_dropout_mask(activation: np.ndarray, mask: np.ndarray | None) -> np.ndarray:
    return activation if mask is None else activation * mask


def _compute_batch_sums(
    parameters: np.ndarray,
    sizes: Sequence[int],
    prepare: Callable,
    choice: tuple,
    dropout: float,
    block: Sequence[ExampleBatch],
) -> np.ndarray:
    """Accumulate the row count, loss and gradient of a block's rows in one mini-batch, chunk by chunk."""
    epoch, batch_index, num_batches = choice
    sums = np.zeros(2 + len(parameters))
    for examples in block:
        indices = np.flatnonzero(
            np.floor(
                keyed_uniforms(examples.keys, 1, _BATCH_DRAWS, epoch)[:, 0]
                * num_batches
            )
            == batch_index
        )
        chunk_size = max(
            _VALUES_PER_CHUNK // examples.inputs[0].size, _MIN_ROWS_PER_CHUNK
        )
        for start in range(0, len(indices), chunk_size):
            chunk = ExampleBatch(
                *[field[indices[start : start + chunk_size]] for field in examples]
            )
            loss, gradient = compute_loss_and_gradient(
                parameters, sizes, chunk._replace(inputs=prepare(chunk)), dropout, epoch
            )
            sums[:2] += len(chunk.keys), loss
            sums[2:] += gradient
    return sums
