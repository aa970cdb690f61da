"""Image preprocessing: per-channel normalization and random per-epoch augmentation for training."""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablework.functions.numbers import keyed_uniforms
from tablework.functions.resampling import rotate

# Standard ImageNet RGB means and standard deviations for normalization.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)
# Luma weights for converting RGB to greyscale.
GREY_WEIGHTS = (0.299, 0.587, 0.114)

MAX_ROTATION_DEGREES = 10
MAX_COLOUR_JITTER = 0.1

_VALUES_PER_CHUNK = 2**18
_AUGMENTATION_SCHEMA = "flipped boolean, angle double, brightness double, contrast double, brightness_first boolean"


class AugmentationParams(NamedTuple):
    """Augmentation parameters for each image in a batch."""

    flipped: np.ndarray
    angle: np.ndarray
    brightness: np.ndarray
    contrast: np.ndarray
    brightness_first: np.ndarray

    @classmethod
    def draw(cls, keys: np.ndarray, epoch: int) -> Self:
        """Sample parameters uniformly, seeded only by each image's hashed key and the epoch."""
        flip, rotation, brightness, contrast, order = (
            2 * keyed_uniforms(keys, len(cls._fields), 0, epoch).T - 1
        )
        return cls(
            flip < 0,
            MAX_ROTATION_DEGREES * rotation,
            1 + MAX_COLOUR_JITTER * brightness,
            1 + MAX_COLOUR_JITTER * contrast,
            order < 0,
        )

    def apply(self, images: np.ndarray) -> np.ndarray:
        """Apply the horizontal flip and rotation, then brightness and contrast jitter in the sampled order."""
        flipped, _, brightness, contrast, brightness_first = (
            param[:, None, None, None] for param in self
        )
        rotated = rotate(np.where(flipped, images[:, :, ::-1], images), self.angle)
        values = rotated.astype(float)
        values *= np.where(brightness_first, brightness, 1)
        values.clip(0, 255, out=values)
        channel_means = np.einsum("nyxc->nc", values) / images.shape[1] ** 2
        mean_luma = (channel_means * GREY_WEIGHTS).sum(axis=1)[:, None, None, None]
        values *= contrast
        values += mean_luma * (1 - contrast)
        values.clip(0, 255, out=values)
        values *= np.where(brightness_first, 1, brightness)
        return values.clip(0, 255, out=values)


def normalize_images(images: np.ndarray) -> np.ndarray:
    """Normalize each image and flatten it to a channel-first row. Single-channel images are broadcast to RGB."""
    channels = images.reshape(len(images), -1, images.shape[-1]).transpose(0, 2, 1)
    means, stds = np.array([CHANNEL_MEANS, CHANNEL_STDS])[:, :, None]
    values = np.ascontiguousarray(channels, float) * (1 / (255 * stds))
    values -= means / stds
    return values.reshape(len(images), -1)


def stack_images(pixels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the raw bytes of square RGB images of equal size into a single array."""
    values = np.frombuffer(b"".join(pixels.to_pylist()), np.uint8)
    size = math.isqrt(len(values) // len(pixels) // 3)
    return values.reshape(len(pixels), size, size, 3)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks small enough to process their ``pixels`` in floating point."""
    for batch in batches:
        chunk_size = max(_VALUES_PER_CHUNK * len(batch) // batch["pixels"].nbytes, 1)
        yield from (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        )


def augment(examples: DataFrame, epoch: int) -> DataFrame:
    """Map ``image_index``, ``key`` and ``pixels`` rows to the epoch's augmentation parameters and model inputs."""

    def augment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            params = AugmentationParams.draw(batch["key"].to_numpy(), epoch)
            inputs = normalize_images(
                params.apply(stack_images(batch["pixels"]))
            ).astype(np.float32)
            offsets = np.arange(len(inputs) + 1, dtype=np.int32) * inputs.shape[1]
            pixels = pa.ListArray.from_arrays(offsets, inputs.ravel())
            yield pa.record_batch(
                {
                    "image_index": batch["image_index"],
                    **params._asdict(),
                    "pixels": pixels,
                }
            )

    return examples.mapInArrow(
        augment_batches,
        f"image_index string, {_AUGMENTATION_SCHEMA}, pixels array<float>",
    )
