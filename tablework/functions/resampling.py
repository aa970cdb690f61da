"""Resizing and rotation for image arrays."""

from collections.abc import Callable

import numpy as np

Filter = Callable[[np.ndarray], np.ndarray]

_LOBES = 3


def lanczos(offsets: np.ndarray) -> np.ndarray:
    """Evaluate the three-lobe Lanczos filter at the given offsets."""
    in_support = np.abs(offsets) < _LOBES
    weights = np.zeros_like(offsets)
    weights[in_support] = np.sinc(offsets[in_support]) * np.sinc(
        offsets[in_support] / _LOBES
    )
    return weights


def bilinear(offsets: np.ndarray) -> np.ndarray:
    """Evaluate the triangle filter at the given offsets."""
    return np.maximum(1 - np.abs(offsets), 0)


def resize(pixels: np.ndarray, size: int, weigh: Filter = lanczos) -> np.ndarray:
    """Resize a ``(height, width, channels)`` image to ``size`` by ``size`` using the resampling filter ``weigh``."""
    height, width, _ = pixels.shape
    row_weights = _resampling_weights(height, size, weigh)
    col_weights = _resampling_weights(width, size, weigh)
    planes = row_weights @ pixels.transpose(2, 0, 1).astype(float, "C") @ col_weights.T
    return np.rint(planes.clip(0, 255)).astype(np.uint8).transpose(1, 2, 0)


def rotate(images: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Rotate each square image counterclockwise about its center, using nearest-neighbor sampling and black fill."""
    batch_size, size, _, channels = images.shape
    x = np.arange(size) - (size - 1) / 2
    y = x[:, None]
    cosine, sine = (
        function(np.radians(degrees))[:, None, None] for function in (np.cos, np.sin)
    )
    rows = cosine * y + sine * x
    columns = cosine * x - sine * y
    for offsets in (rows, columns):
        offsets += size / 2
        np.floor(offsets, out=offsets)
    # The zero padding is wide enough to keep the corners in bounds at any angle.
    padding = size // 4 + 1
    padded_size = size + 2 * padding
    padded = np.zeros((batch_size, padded_size, padded_size, channels), images.dtype)
    padded[:, padding:-padding, padding:-padding] = images
    source_indices = rows * padded_size
    source_indices += columns
    source_indices += (
        np.arange(batch_size) * padded_size**2 + padding * (padded_size + 1.0)
    )[:, None, None]
    return padded.reshape(-1, channels).take(source_indices.astype(np.intp), axis=0)


def _resampling_weights(
    source_size: int, target_size: int, weigh: Filter
) -> np.ndarray:
    """Return one row of weights per target pixel, normalized to sum to 1. Downsampling widens the filter."""
    scale = source_size / target_size
    weights = weigh(
        (np.arange(0.5, source_size) - np.arange(0.5, target_size)[:, None] * scale)
        / max(scale, 1)
    )
    return weights / weights.sum(axis=1, keepdims=True)
