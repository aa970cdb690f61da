"""Tests for sampling subword segmentations without replacement and decoding them."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tablework.llm import queries
from tablework.llm.pieces.encoding import decode_pieces, sample_segmentations
from tablework.llm.pieces.vocabulary import DEFAULT_MODEL, Vocabulary
from tablework.sources.tables import load_table
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def enumerate_segmentations(
    processor, vocabulary, text: str, alpha: float
) -> dict[tuple, float]:
    """Map every possible segmentation of ``text`` to its probability."""

    def segment(remaining: str) -> list[tuple]:
        splits = [
            (processor.piece_to_id(remaining[:end]), remaining[end:])
            for end in range(1, len(remaining) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, suffix in splits
                if piece_id
                for tail in segment(suffix)
            ]
            if remaining
            else [()]
        )

    paths = segment(f" {text}".replace(" ", "▁"))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    return dict(zip(paths, weights / weights.sum()))


def test_large_sample_count_returns_all_segmentations(frame, processor, vocabulary):
    expected = enumerate_segmentations(processor, vocabulary, "the  cat", 0.5)
    rows = collect_dicts(
        sample_segmentations(
            frame([(1, "the  cat")], DOCUMENT_SCHEMA),
            vocabulary,
            samples=len(expected) + 5,
        )
    )
    assert len(rows) == len(expected) > 50
    assert {
        tuple(row["piece_ids"]): math.exp(row["log_probability"]) for row in rows
    } == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_distribution_matches_sampling_without_replacement(
    frame, processor, vocabulary
):
    probs = enumerate_segmentations(processor, vocabulary, "in a", 0.2)
    trials = 20_000
    docs = frame([(doc_id, "in a") for doc_id in range(trials)], DOCUMENT_SCHEMA)
    rows = collect_dicts(sample_segmentations(docs, vocabulary, samples=3, alpha=0.2))
    odds = {path: prob / (1 - prob) for path, prob in probs.items()}
    second_draw_probs = {
        path: prob * (sum(odds.values()) - odds[path]) for path, prob in probs.items()
    }
    for sample, expected in enumerate([probs, second_draw_probs]):
        counts = Counter(
            tuple(row["piece_ids"]) for row in rows if row["sample"] == sample
        )
        assert {path: counts[path] / trials for path in probs} == pytest.approx(
            expected, abs=0.012
        )

    estimates = Counter()
    for row in rows:
        estimates[tuple(row["piece_ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / trials
        )
    assert estimates == pytest.approx(probs, abs=0.012)


def test_query_samples_are_distinct_and_decode_exactly(
    spark, tables, processor, vocabulary
):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in collect_dicts(load_table(spark, tables, "documents"))
    }
    rows = collect_dicts(
        decode_pieces(queries.sampled_pieces(spark, tables), vocabulary)
    )
    assert all(
        row["round_trip"] and row["text"] == texts[row["doc_id"]] for row in rows
    )
    assert all(processor.decode(row["piece_ids"]) == row["text"] for row in rows)
    assert len({(row["doc_id"], *row["piece_ids"]) for row in rows}) == sum(
        2 if text else 1 for text in texts.values()
    )


def test_samples_depend_on_row_key_not_partitioning(frame, vocabulary):
    docs = frame(
        [(doc_id, generate_text(doc_id // 2, 30)) for doc_id in range(40)],
        DOCUMENT_SCHEMA,
    )
    single_partition_rows = collect_tuples(
        sample_segmentations(docs.coalesce(1), vocabulary)
    )
    assert (
        collect_tuples(sample_segmentations(docs.repartition(7), vocabulary))
        == single_partition_rows
    )
    assert len({tuple(row[3]) for row in single_partition_rows}) == 80


def test_edge_case_rows(frame, vocabulary):
    long_word = "a" * 2_000_000 + "н" * 9_000
    texts = [
        None,
        "",
        " ",
        "▁ <s> <0x41>\0\r\n\t😀𒀀 ﬁ  ",
        long_word,
        generate_text(1, 200_000),
        "twice",
        "twice",
    ]
    docs = frame(
        [(None, text, "own", "own") for text in texts],
        f"{DOCUMENT_SCHEMA}, drawn string, sample string",
    )
    rows = collect_dicts(
        decode_pieces(
            sample_segmentations(docs, vocabulary), vocabulary, text_column="decoded"
        )
    )
    assert [row["sample"] for row in rows] == [0, 0] + [0, 1] * 6
    assert all(
        row["decoded"] == (row["text"] or "")
        and row["round_trip"]
        and row["drawn"] == "own"
        for row in rows
    )
    assert rows[-2:] == rows[-4:-2]
    assert (
        collect_tuples(sample_segmentations(frame([], DOCUMENT_SCHEMA), vocabulary))
        == []
    )


def test_decodes_edge_case_ids(frame, vocabulary):
    id_lists = [None, [], [1, 2], [None, -1, 10**6], [int(vocabulary.byte_ids[0xFF])]]
    decoded = collect_dicts(
        decode_pieces(
            frame(enumerate(id_lists), "number int, piece_ids array<int>"), vocabulary
        ),
        "number",
    )
    assert [row["text"] for row in decoded] == [None, "", "", "⁇  ⁇  ⁇ ", "\ufffd"]
