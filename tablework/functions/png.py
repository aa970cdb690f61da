"""PNG encoding and decoding for RGB arrays."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel by color type: grayscale, RGB, palette, grayscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOR_TYPE = 3
# First row, first column, row step and column step for each of the seven Adam7 interlacing passes.
_ADAM7 = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
# Below this many bytes per diagonal, vectorized operations are slower than a plain loop.
_FEWEST_DIAGONAL_BYTES = 128

# Guards against decompression bombs: a small file can decode to an image that exhausts memory. Callers can override it.
MAX_PIXELS = 2**28


class ImageTooLargeError(Exception):
    """Raised when an otherwise intact image exceeds the pixel limit."""


def decode_png(data: bytes, most_pixels: int = MAX_PIXELS) -> np.ndarray | None:
    """Decode to a ``(height, width, 3)`` array, expanding grayscale and dropping alpha; None if truncated or invalid."""
    try:
        return (
            _decode(_read_chunks(data), most_pixels)
            if data.startswith(SIGNATURE)
            else None
        )
    except (ValueError, LookupError, struct.error, zlib.error):
        return None


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a ``(height, width, 3)`` array as an 8-bit RGB PNG."""
    height, width, _ = pixels.shape
    row_deltas = np.diff(pixels.reshape(height, -1), axis=0, prepend=np.uint8(0))
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(np.insert(row_deltas, 0, _UP, axis=1).tobytes()),
        b"IEND",
    )
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return SIGNATURE + b"".join(framed)


def _read_chunks(data: bytes) -> dict[bytes, bytearray]:
    chunks, offset = {}, len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", data, end)[0] != zlib.crc32(data[offset + 4 : end]):
            raise ValueError("A chunk is damaged.")
        chunks.setdefault(chunk_type, bytearray()).extend(data[offset + 8 : end])
        offset = end + 4
    return chunks


def _decode(chunks: dict[bytes, bytearray], most_pixels: int) -> np.ndarray:
    width, height, depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if not width * height or depth not in (1, 2, 4, 8, 16):
        raise ValueError("The header describes no picture.")
    if width * height > most_pixels:
        raise ImageTooLargeError(f"The picture has {width} by {height} pixels.")
    channels = _CHANNELS[color_type]
    samples = np.empty((height, width, channels), np.uint8)
    stream = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    for top, left, row_step, col_step in _ADAM7 if interlaced else ((0, 0, 1, 1),):
        subimage = samples[top::row_step, left::col_step]
        if subimage.size:
            line_bytes = 1 + (subimage.shape[1] * channels * depth + 7) // 8
            raw = stream.decompress(compressed, len(subimage) * line_bytes)
            compressed = stream.unconsumed_tail
            scanlines = np.frombuffer(raw, np.uint8).reshape(len(subimage), line_bytes)
            values = _samples(
                _unfilter(scanlines, max(1, channels * depth // 8)), depth
            )
            subimage[:] = values[:, : subimage.shape[1] * channels].reshape(
                subimage.shape
            )
    if color_type == _PALETTE_COLOR_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    samples *= 255 // (2 ** min(depth, 8) - 1)
    return samples[..., [0, 1, 2] if channels >= 3 else [0, 0, 0]]


def _samples(scanlines: np.ndarray, depth: int) -> np.ndarray:
    """Unpack scanlines to one value per sample, keeping only the high byte of 16-bit samples."""
    if depth >= 8:
        return scanlines[:, :: depth // 8]
    return np.unpackbits(scanlines, axis=1).reshape(len(scanlines), -1, depth) @ (
        1 << np.arange(depth)[::-1]
    )


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    filters = scanlines[:, 0]
    data = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel)
    height, width, _ = data.shape
    if filters.max() <= _UP:
        data = np.where(
            (filters == _SUB)[:, None, None], data.cumsum(axis=1, dtype=np.uint8), data
        )
        for row in np.flatnonzero(filters[1:] == _UP):
            data[row + 1] += data[row]
        return data.reshape(height, -1)
    if data.size < _FEWEST_DIAGONAL_BYTES * (height + width - 1):
        return _unfilter_bytewise(scanlines, bytes_per_pixel)
    # A pixel depends only on those to its left and above, so each antidiagonal can be decoded in one vectorized step.
    decoded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, up_left = neighbors = np.stack(
            [decoded[y + 1, x], decoded[y, x + 1], decoded[y, x]]
        )
        paeth = np.choose(
            np.abs(neighbors - (left + up - up_left)).argmin(axis=0), neighbors
        )
        decoded[y + 1, x + 1] = (
            data[y, x]
            + np.choose(filters[y, None], [0, left, up, (left + up) // 2, paeth])
        ) % 256
    return decoded[1:, 1:].astype(np.uint8).reshape(height, -1)


def _unfilter_bytewise(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    decoded = bytearray()
    prev_line = [0] * (bytes_per_pixel + scanlines.shape[1] - 1)
    for filter_type, *values in scanlines.tolist():
        # Left-pad with a zero pixel. zip reads the line as it grows, one pixel behind, yielding the left neighbor.
        line = [0] * bytes_per_pixel
        neighborhoods = zip(values, line, prev_line[bytes_per_pixel:], prev_line)
        if filter_type == _PAETH:
            for value, left, up, up_left in neighborhoods:
                d_left = abs(up - up_left)
                d_up = abs(left - up_left)
                d_up_left = abs(left + up - 2 * up_left)
                predictor = (
                    left
                    if d_left <= d_up and d_left <= d_up_left
                    else up if d_up <= d_up_left else up_left
                )
                line.append(value + predictor & 255)
        elif filter_type == _AVERAGE:
            for value, left, up, _ in neighborhoods:
                line.append(value + (left + up) // 2 & 255)
        elif filter_type <= _UP:
            for value, left, up, _ in neighborhoods:
                line.append(value + (0, left, up)[filter_type] & 255)
        else:
            raise ValueError("A line has an unknown filter.")
        decoded.extend(line[bytes_per_pixel:])
        prev_line = line
    return np.frombuffer(decoded, np.uint8).reshape(len(scanlines), -1)
