"""High-quality baseline JPEG encoder for RGB arrays. Decoding is handled by Spark's image data source."""

import struct

import numpy as np

START, END = b"\xff\xd8", b"\xff\xd9"

_QUANTIZATION_STEP = 3
# RGB to YCbCr (luma and two chroma components), as defined by JFIF.
_RGB_TO_YCBCR = np.array(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)
_DCT_MATRIX = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / np.sqrt(
    [[8]] + [[4]] * 7
)
_ZIGZAG = sorted(
    range(64), key=lambda i: (i // 8 + i % 8, i if (i // 8 + i % 8) % 2 else -i)
)
# Declare fixed-length Huffman codes (4 bits for the 12 DC symbols, 8 bits for the 251 AC symbols) so that
# each symbol's code equals its value.
_HUFFMAN_TABLES = ((0x00, 4, 12), (0x10, 8, 251))
# Codes for 0 to 3 runs of sixteen zeros (ZRL). The end-of-block (EOB) code is eight zero bits.
_ZERO_RUN_CODES = np.array([0, 0xF0, 0xF0F0, 0xF0F0F0])


def encode_jpeg(pixels: np.ndarray) -> bytes:
    """Encode a ``(height, width, 3)`` RGB array as JPEG."""
    height, width, _ = pixels.shape
    planes = np.pad(
        pixels, ((0, -height % 8), (0, -width % 8), (0, 0)), "edge"
    ) @ _RGB_TO_YCBCR.T - [128, 0, 0]
    blocks = planes.reshape(len(planes) // 8, 8, -1, 8, 3).transpose(0, 2, 4, 1, 3)
    coeffs = (
        np.rint(_DCT_MATRIX @ blocks @ _DCT_MATRIX.T / _QUANTIZATION_STEP)
        .astype(int)
        .reshape(-1, 3, 64)[..., _ZIGZAG]
    )
    coeffs[..., 0] = np.diff(coeffs[..., 0], axis=0, prepend=0)
    scan = _entropy_encode(coeffs.ravel()).replace(b"\xff", b"\xff\x00")

    segments = [
        (0xE0, b"JFIF\0" + struct.pack(">BBBHHBB", 1, 1, 0, 1, 1, 0, 0)),
        (0xDB, bytes([0] + [_QUANTIZATION_STEP] * 64)),
        (
            0xC0,
            struct.pack(">BHHB", 8, height, width, 3)
            + bytes([1, 0x11, 0, 2, 0x11, 0, 3, 0x11, 0]),
        ),
    ]
    for table_id, length, n_symbols in _HUFFMAN_TABLES:
        segments.append(
            (
                0xC4,
                bytes(
                    [
                        table_id,
                        *(n_symbols * (n == length) for n in range(1, 17)),
                        *range(n_symbols),
                    ]
                ),
            )
        )
    segments.append((0xDA, bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0])))
    header = b"".join(
        struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body
        for marker, body in segments
    )
    return START + header + scan + END


def is_complete_jpeg(data: bytes) -> bool:
    """Check for a start marker and an end marker after the last scan. Decoders silently pad truncated images."""
    return data.startswith(START) and data.rfind(END) > data.rfind(b"\xff\xda") > 0


def _entropy_encode(coeffs: np.ndarray) -> bytes:
    """Encode each DC and non-zero AC coefficient as its preceding zero run, size and value, plus EOB where needed."""
    positions = np.flatnonzero((coeffs != 0) | (np.arange(len(coeffs)) % 64 == 0))
    values = coeffs[positions]
    is_dc = positions % 64 == 0
    sizes = np.frexp(values)[1].astype(np.int64)
    runs, zeros = np.divmod(np.where(is_dc, 0, np.diff(positions, prepend=0) - 1), 16)
    eob_bits = 8 * (np.roll(is_dc, -1) & (positions % 64 < 63))
    codes = (
        (_ZERO_RUN_CODES[runs] << 8 | zeros << 4 | sizes) << sizes
        | (values - (values < 0)) % 2**sizes
    ) << eob_bits
    lengths = 8 * runs + np.where(is_dc, 4, 8) + sizes + eob_bits
    bits = (
        np.repeat(codes, lengths)
        >> np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum()) - 1
        & 1
    )
    return np.packbits(np.pad(bits, (0, -len(bits) % 8), constant_values=1)).tobytes()
