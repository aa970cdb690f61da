"""Split batches of texts into words, and compute 64-bit hashes of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablework.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    row_indices,
    concat_ranges,
)

# Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers for two independent Rabin-Karp hashes modulo 2**64.
HASH_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and word index ``first[t]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first[:-1], counts), counts


def split_words(texts: pa.Array, word_byte_mask: np.ndarray | None = None) -> Words:
    """Split texts into words matching :data:`WORD_PATTERN`, or into runs of the bytes allowed by ``word_byte_mask``."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = (
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        if word_byte_mask is None
        else word_byte_mask[data]
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values in which each input bit affects all output bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_block_counts)
    byte_offsets = 8 * concat_ranges(1, extra_block_counts)
    blocks = (
        uint64_view[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    block_hashes = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        block_hashes, counts_to_offsets(extra_block_counts)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def rolling_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    width: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute the Rabin-Karp hash of the ``width`` tokens at each start index, in time independent of ``width``."""

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(tokens) + 1, factor, np.uint64))

    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * compute_powers(base)[:-1], out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * compute_powers(
        pow(base, -1, 2**64)
    )[starts]


def salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index, so that equal hashes match only within the same text."""
    return hashes + mix64(np.arange(len(counts)))[row_indices(counts)]
