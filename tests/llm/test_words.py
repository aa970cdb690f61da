"""Tests for batched word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablework.llm.arrays import size_bounded_slices
from tablework.llm.words import rolling_hashes, split_words
from tests.llm.corpus import WORD_PATTERN


@settings(database=None, deadline=None)
@given(st.lists(st.text("aaab é\0\t\n\x0b\x1c\xa0😀", max_size=40), max_size=6))
def test_hashes_match_iff_words_and_windows_match(texts):
    words = split_words(pa.array(["sliced away", *texts])[1:])
    expected = [word for text in texts for word in WORD_PATTERN.findall(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(WORD_PATTERN.findall(text)) for text in texts]
    for width in (1, 2):
        starts, _ = words.windows(width)
        windows = [tuple(expected[start : start + width]) for start in starts]
        hashes = rolling_hashes(words.hashes(), starts, width).tolist()
        assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(np.unique(split_words(pa.array(variants)).hashes())) == 100


def test_slices_respect_size_limit_without_splitting_texts():
    texts = pa.array(["aaaa", "bb", "", "c" * 20, "d"])
    assert list(size_bounded_slices(texts, 6)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
