import math
import struct
import zlib

import numpy as np
import pytest

from tablework.functions import png
from tablework.functions.png import SIGNATURE, decode_png, encode_png
from tablework.functions.resampling import resize

INTERLACE_PATTERN = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def filter_scanline(
    line: bytes, prev_line: bytes, filter_type: int, pixel_bytes: int
) -> bytes:
    filtered = [filter_type]
    for i, value in enumerate(line):
        left, up, upper_left = (
            (line[i - pixel_bytes], prev_line[i], prev_line[i - pixel_bytes])
            if i >= pixel_bytes
            else (0, prev_line[i], 0)
        )
        paeth = min(
            (left, up, upper_left),
            key=lambda candidate: abs(left + up - upper_left - candidate),
        )
        filtered.append(
            (value - [0, left, up, (left + up) // 2, paeth][filter_type]) % 256
        )
    return bytes(filtered)


def encode_reference_png(
    samples: np.ndarray,
    colour: int,
    depth=8,
    filter_types=(0,),
    interlaced=False,
    palette=b"",
) -> bytes:
    """Encode a PNG sample by sample, independently of the encoder under test."""
    height, width, channels = samples.shape
    raw = b""
    for interlace_pass in "1234567" if interlaced else [None]:
        prev_line = None
        for y in range(height):
            row = [
                samples[y, x]
                for x in range(width)
                if interlace_pass in (None, INTERLACE_PATTERN[y % 8][x % 8])
            ]
            if bits := "".join(
                f"{sample:0{depth}b}" for pixel in row for sample in pixel
            ):
                line = bytes(
                    int(bits[i : i + 8].ljust(8, "0"), 2)
                    for i in range(0, len(bits), 8)
                )
                raw += filter_scanline(
                    line,
                    prev_line or bytes(len(line)),
                    filter_types[y % len(filter_types)],
                    max(1, channels * depth // 8),
                )
                prev_line = line
    data = zlib.compress(raw)
    header = b"IHDR" + struct.pack(
        ">IIBBBBB", width, height, depth, colour, 0, 0, interlaced
    )
    chunks = [
        header,
        *([b"PLTE" + palette] if palette else []),
        b"IDAT" + data[:5],
        b"IDAT" + data[5:],
        b"IEND",
    ]
    return SIGNATURE + b"".join(
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("kinds", [(2, 1, 0, 2, 2), (4, 3, 2, 1, 0)])
@pytest.mark.parametrize(
    "colour, channels, depth",
    [(0, 1, 8), (0, 1, 2), (2, 3, 8), (2, 3, 16), (4, 2, 8), (6, 4, 8)],
)
def test_png_variants_decode_to_rgb(colour, channels, depth, kinds, interlaced):
    samples = np.random.default_rng(0).integers(2**depth, size=(11, 13, channels))
    samples_8bit = samples >> 8 if depth == 16 else samples * (255 // (2**depth - 1))
    expected = (
        samples_8bit[..., :3]
        if channels >= 3
        else samples_8bit[..., :1].repeat(3, axis=2)
    )
    assert np.array_equal(
        decode_png(encode_reference_png(samples, colour, depth, kinds, interlaced)),
        expected,
    )


def test_palette_indices_decode_to_rgb():
    png_bytes = encode_reference_png(
        np.array([[[1], [0]]]), colour=3, depth=4, palette=bytes([1, 2, 3, 4, 5, 6])
    )
    assert decode_png(png_bytes).tolist() == [[[4, 5, 6], [1, 2, 3]]]


def test_png_round_trip_preserves_pixels():
    pixels = np.random.default_rng(1).integers(256, size=(5, 9, 3), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(pixels)), pixels)


def test_truncated_or_corrupt_png_decodes_to_none():
    encoded = encode_png(np.zeros((4, 4, 3), np.uint8))
    # Simulate corruption by truncating at every length and flipping one bit in each byte in turn.
    assert all(decode_png(encoded[:length]) is None for length in range(len(encoded)))
    assert all(
        decode_png(encoded[:i] + bytes([encoded[i] ^ 1]) + encoded[i + 1 :]) is None
        for i in range(len(encoded))
    )


@pytest.mark.parametrize(
    "height, width, size", [(20, 31, 6), (3, 5, 8), (1, 1, 2), (4, 4, 4)]
)
def test_resize_matches_lanczos_reference(height, width, size):
    def compute_weights(length: int, output_index: int) -> np.ndarray:
        scale = length / size
        offsets = [
            math.pi * (i + 0.5 - (output_index + 0.5) * scale) / max(scale, 1)
            for i in range(length)
        ]
        kernel = [
            (
                3 * math.sin(x) * math.sin(x / 3) / x**2 * (abs(x) < 3 * math.pi)
                if x
                else 1
            )
            for x in offsets
        ]
        return np.array(kernel) / sum(kernel)

    pixels = np.random.default_rng(2).integers(
        256, size=(height, width, 3), dtype=np.uint8
    )
    expected = [
        [
            np.einsum(
                "y,x,yxc", compute_weights(height, y), compute_weights(width, x), pixels
            )
            for x in range(size)
        ]
        for y in range(size)
    ]
    assert np.abs(resize(pixels, size) - np.clip(expected, 0, 255)).max() <= 0.5 + 1e-9


@pytest.mark.parametrize("pixel_bytes", [1, 3, 8])
def test_small_images_use_bytewise_unfilter_and_match_diagonal_unfilter(
    pixel_bytes, monkeypatch
):
    scanlines = np.random.default_rng(17).integers(
        256, size=(20, 1 + 9 * pixel_bytes), dtype=np.uint8
    )
    scanlines[:, 0] = np.arange(4, 24) % 5
    with monkeypatch.context() as patch:
        patch.setattr(np, "choose", None)
        bytewise_result = png._unfilter(scanlines, pixel_bytes)
    with pytest.raises(ValueError):
        png._unfilter(np.full_like(scanlines, 5), pixel_bytes)
    monkeypatch.setattr(png, "_FEWEST_DIAGONAL_BYTES", 0)
    assert np.array_equal(bytewise_result, png._unfilter(scanlines, pixel_bytes))
