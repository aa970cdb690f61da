"""Tests for repeated passage removal (exact substring deduplication)."""

import random
from collections import Counter

import pytest

from tablework.llm import queries, sql
from tablework.llm.substrings import remove_repeated_passages
from tests.llm.corpus import DOCUMENT_SCHEMA, WORD_PATTERN, generate_text
from tests.support import assert_matches_sql, collect_dicts, collect_tuples


def deduplicate_brute_force(texts: list[str], window: int) -> list[list[str]]:
    doc_words = [WORD_PATTERN.findall(text) for text in texts]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(doc_words, doc_ngrams):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.repeated_passage_removal(spark, tables), sql.REPEATED_PASSAGES, tables
    )


def test_small_chunks_match_brute_force(frame, as_if_large):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randrange(40))) for _ in range(200)
    ]
    texts += [
        f"{generate_text(seed, 5)} one passage in every third text {generate_text(-seed, 5)}"
        for seed in range(1, 100)
    ]
    actual = collect_dicts(
        remove_repeated_passages(
            frame(enumerate(texts), DOCUMENT_SCHEMA), window=4, chunk_bytes=300
        ),
        "doc_id",
    )
    expected = deduplicate_brute_force(texts, 4)
    assert [row["text"] for row in actual] == [" ".join(words) for words in expected]
    assert [row["n_words"] - row["n_removed"] for row in actual] == list(
        map(len, expected)
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(frame):
    rows = [
        (1, " head\n\na b c\td e f tail  end x y z \n"),
        (2, "a b c"),
        (3, "d e f other x y z"),
    ]
    first, second, third = collect_dicts(
        remove_repeated_passages(frame(rows, DOCUMENT_SCHEMA), window=3), "doc_id"
    )
    assert (first["text"], second["text"], third["text"]) == (
        " head\n\ntail  end",
        "",
        "other",
    )
    assert [tuple(span.values()) for span in first["removed_spans"]] == [
        (1, 7),
        (9, 12),
    ]


def test_edge_case_rows(frame):
    long_text = generate_text(1, 300_000)
    repeated_text = generate_text(2, 40)
    rows = [
        (1, None),
        (2, ""),
        (None, repeated_text),
        (None, repeated_text),
        (3, f"{long_text} {repeated_text}"),
        (3, generate_text(3, 40)),
    ]
    docs = frame(
        [(*row, "own", "own") for row in rows],
        f"{DOCUMENT_SCHEMA}, found_key string, n_words string",
    )
    unchanged = [
        (1, None, "own", 0, 0),
        (2, "", "own", 0, 0),
        (3, generate_text(3, 40), "own", 40, 0),
    ]
    expected = (
        sorted([*unchanged, (3, long_text, "own", 300_040, 40)])
        + [(None, "", "own", 40, 40)] * 2
    )
    assert (
        collect_tuples(remove_repeated_passages(docs).drop("removed_spans")) == expected
    )


def test_empty_table_and_invalid_window(frame):
    assert remove_repeated_passages(frame([], DOCUMENT_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(frame([], DOCUMENT_SCHEMA), window=0)
