"""Verify near-duplicate pairs by word-level edit distance, rejecting matches caused only by shared padding."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.words import rolling_hashes, split_words, salt_hashes_by_text

# A phrase is a shingle of PHRASE_WORDS words. Near duplicates must share at least one in every
# MAX_PHRASES_PER_SHARED_PHRASE distinct shingles. Editing 20% of the words leaves more overlap than that, unless the
# shared content is just repeated filler.
PHRASE_WORDS = 3
MAX_PHRASES_PER_SHARED_PHRASE = 3

_UNREACHED = -(2**40)
_CELLS_PER_STEP = 2**20
# For bands at least this wide, it is cheaper to prefilter by common word count, which rejects most unrelated pairs.
_WIDE_BAND_THRESHOLD = 200


def max_edit_distance(max_word_count: Column, similarity: float) -> Column:
    """Return the largest edit count for which ``1 - edits / max_word_count`` is at least ``similarity``."""
    max_edit_ratio = 1 - Fraction(str(similarity))
    return F.call_function(
        "div",
        max_word_count * max_edit_ratio.numerator,
        F.lit(max_edit_ratio.denominator),
    )


def are_near_duplicates(
    left: pa.Array, right: pa.Array, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair passes :func:`within_edit_distance` and shares enough distinct shingles."""

    def get_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.filter(is_match))
        starts, counts = words.windows(PHRASE_WORDS)
        shingles = salt_hashes_by_text(
            rolling_hashes(words.hashes(), starts, PHRASE_WORDS), counts
        )
        order = np.argsort(shingles)
        unique_indices = order[arrays.is_run_start(shingles[order])]
        return shingles[unique_indices], arrays.row_indices(counts)[unique_indices]

    is_match = within_edit_distance(left, right, max_edits)
    (left_shingles, left_pairs), (right_shingles, right_pairs) = get_shingles(
        left
    ), get_shingles(right)
    is_common = arrays.is_duplicated(np.append(left_shingles, right_shingles))[
        : len(left_shingles)
    ]
    count_by = partial(np.bincount, minlength=is_match.sum())
    max_shingles = np.maximum(count_by(left_pairs), count_by(right_pairs))
    is_match[np.flatnonzero(is_match)] = (
        MAX_PHRASES_PER_SHARED_PHRASE * count_by(left_pairs[is_common]) >= max_shingles
    )
    return is_match


def within_edit_distance(
    left: pa.Array, right: pa.Array, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's word-level Levenshtein distance is at most its ``max_edits``.

    Uses Ukkonen's banded alignment, vectorised over all pairs. After ``e`` edits the band has ``2e + 1`` diagonals,
    each tracking the furthest row reached. Memory is linear in the band width and time is quadratic in the true
    edit distance.
    """
    lhs, rhs = split_words(left), split_words(right)
    left_tokens = lhs.hashes()
    right_tokens = rhs.hashes()
    is_candidate = np.abs(lhs.counts - rhs.counts) <= max_edits
    for i in np.flatnonzero(is_candidate & (max_edits >= _WIDE_BAND_THRESHOLD)):
        left_seq = left_tokens[lhs.first[i] : lhs.first[i + 1]]
        right_seq = right_tokens[rhs.first[i] : rhs.first[i + 1]]
        is_candidate[i] = (
            max(len(left_seq), len(right_seq))
            - _count_common_words(left_seq, right_seq)
            <= max_edits[i]
        )

    is_aligned = np.zeros(len(max_edits), bool)
    pairs = np.flatnonzero(is_candidate)
    frontier = np.zeros((len(pairs), 1), np.int64)
    edits = 0
    while len(pairs):
        n_rows = lhs.counts[pairs, None]
        n_columns = rhs.counts[pairs, None]
        diagonals = np.arange(-edits, edits + 1)
        last_rows = np.minimum(n_rows, n_columns - diagonals)
        frontier = np.minimum(frontier, last_rows)
        left_starts = lhs.first[pairs, None] + frontier
        right_starts = rhs.first[pairs, None] + frontier + diagonals
        frontier += _common_prefix_lengths(
            left_tokens, right_tokens, left_starts, right_starts, last_rows - frontier
        )

        is_aligned[pairs] = (
            (frontier == n_rows) & (diagonals == n_columns - n_rows)
        ).any(axis=1)
        is_active = ~is_aligned[pairs] & (edits < max_edits[pairs])
        pairs, edits = pairs[is_active], edits + 1
        padded = np.full((len(pairs), 2 * edits + 3), _UNREACHED)
        padded[:, 2:-2] = frontier[is_active]
        frontier = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
    return is_aligned


def _count_common_words(left: np.ndarray, right: np.ndarray) -> int:
    (left_words, left_counts), (right_words, right_counts) = np.unique_counts(
        left
    ), np.unique_counts(right)
    _, left_indices, right_indices = np.intersect1d(
        left_words, right_words, assume_unique=True, return_indices=True
    )
    return np.minimum(left_counts[left_indices], right_counts[right_indices]).sum()


def _common_prefix_lengths(
    left: np.ndarray,
    right: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of start positions, capped at ``max_lengths``.

    Long matches are compared in progressively larger chunks.
    """
    left_starts = left_starts.ravel()
    right_starts = right_starts.ravel()
    limits = max_lengths.ravel()
    lengths = np.zeros(max_lengths.size, np.int64)
    active = np.flatnonzero(limits > 0)
    active = active[left[left_starts[active]] == right[right_starts[active]]]
    chunk_size = 4
    while len(active):
        chunk_size = min(8 * chunk_size, max(_CELLS_PER_STEP // len(active), 1))
        offsets = lengths[active, None] + np.arange(chunk_size)
        stop_mask = offsets >= limits[active, None]
        stop_mask |= left.take(
            left_starts[active, None] + offsets, mode="clip"
        ) != right.take(right_starts[active, None] + offsets, mode="clip")
        is_done = stop_mask.any(axis=1)
        lengths[active] += np.where(is_done, stop_mask.argmax(axis=1), chunk_size)
        active = active[~is_done]
    return lengths.reshape(max_lengths.shape)
