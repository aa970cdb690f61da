"""Order MinHash (Marçais et al., 2019): two texts share a sketch only if they share k-mers in the same order."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablework.llm import arrays
from tablework.llm.words import (
    HASH_BASES,
    rolling_hashes,
    mix64,
    split_words,
    salt_hashes_by_text,
)

_POSITION_MASK = np.uint64(2**32 - 1)
_UINT64_MAX = np.uint64(2**64 - 1)


class OrderMinHash(NamedTuple):
    """Sketcher that selects a text's ``minima`` lowest-ranked k-mers under each of ``sketches`` random permutations.

    A k-mer has ``kmer_words`` words. Texts whose k-mers have Jaccard similarity J and appear in the same order share a
    given sketch with probability about J ** minima. With the defaults, the false negative rate at J = 0.8 is 1e-28.
    Under random word substitution, recall is 99.999% for pairs that differ in 10% of their words and 92% at 20%.
    """

    kmer_words: int = 5
    minima: int = 2
    sketches: int = 64
    seed: int = 0

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's word count and sketches. A text shorter than a k-mer is treated as a single k-mer."""
        words = split_words(texts)
        counts = np.maximum(words.counts - self.kmer_words + 1, 1)
        widths = np.repeat(np.minimum(words.counts, self.kmer_words), counts)
        raw_hashes = rolling_hashes(
            words.hashes(), arrays.concat_ranges(words.first[:-1], counts), widths
        )
        kmers = mix64(
            mix64(raw_hashes)
            + _occurrence_indices(salt_hashes_by_text(raw_hashes, counts))
        )

        # Ranks pack a hash in the high bits and the position in the low bits, so the minimum also locates its k-mer.
        high_bits = kmers & ~_POSITION_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        text_starts = arrays.counts_to_offsets(counts)[:-1]
        ranks = np.empty_like(kmers)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**64, size=self.sketches, dtype=np.uint64
            )
            | 1
        )
        min_positions = np.empty((len(texts), self.sketches, self.minima), np.intp)
        for sketch_idx, multiplier in enumerate(multipliers):
            np.multiply(high_bits, multiplier, out=ranks)
            ranks |= positions
            for minimum_idx in range(self.minima):
                position = np.minimum.reduceat(ranks, text_starts) & _POSITION_MASK
                min_positions[:, sketch_idx, minimum_idx] = position
                ranks[position] = _UINT64_MAX - _POSITION_MASK | position

        sketches = np.tile(multipliers, (len(texts), 1))
        for kmer_positions in np.moveaxis(np.sort(min_positions), 2, 0):
            sketches = sketches * HASH_BASES[0] + kmers[kmer_positions]
        offsets = np.arange(len(texts) + 1) * self.sketches
        return words.counts, arrays.list_array(sketches.ravel().view(np.int64), offsets)


def _occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    duplicate_idx = np.flatnonzero(arrays.is_duplicated(values))
    order = duplicate_idx[np.argsort(values[duplicate_idx], kind="stable")]
    run_lengths = np.diff(
        np.flatnonzero(arrays.is_run_start(values[order])), append=len(order)
    )
    occurrences = np.zeros(len(values), np.uint64)
    occurrences[order] = arrays.concat_ranges(0, run_lengths)
    return occurrences
