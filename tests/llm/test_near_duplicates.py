"""Tests for Order MinHash, banded alignment and near-duplicate clustering."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablework.llm import queries
from tablework.llm.near_duplicates.alignment import (
    are_near_duplicates,
    within_edit_distance,
)
from tablework.llm.near_duplicates.classes import (
    drop_near_duplicates,
    near_duplicate_classes,
)
from tablework.llm.near_duplicates.components import component_roots
from tablework.llm.near_duplicates.segments import find_cross_class_candidates
from tablework.llm.near_duplicates.sketches import OrderMinHash
from tablework.sources.tables import load_table
from tests.llm.corpus import DOCUMENT_SCHEMA, apply_random_edits, generate_text
from tests.support import collect_dicts, collect_tuples


def edit_distance(left: list[str], right: list[str]) -> int:
    previous = list(range(len(right) + 1))
    for row, left_word in enumerate(left, start=1):
        current = [row]
        for column, right_word in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_word != right_word),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def find_similar_pairs(texts: list[str]) -> set[tuple[int, int]]:
    tokens = [text.split() for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return {
        (a, b)
        for a, b in pairs
        if 5 * edit_distance(tokens[a], tokens[b])
        <= max(len(tokens[a]), len(tokens[b]))
    }


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def crowd():
    """Return test texts and their similar pairs, computed by brute force.

    Includes texts with a long shared prefix, near duplicates, a chain of edits, and a text with its halves swapped.
    """
    texts = [
        f"{generate_text(0, 24)} {generate_text(seed, 6 + seed % 20)}"
        for seed in range(1, 50)
    ]
    texts += [
        apply_random_edits(text, 1 + i % 9, i) for i, text in enumerate(texts[::2])
    ]
    texts.append(generate_text(100, 60))
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 3, step))
    texts += [
        f"{generate_text(101, 25)} {generate_text(102, 25)}",
        f"{generate_text(102, 25)} {generate_text(101, 25)}",
    ]
    return texts, find_similar_pairs(texts)


def test_banded_alignment_matches_full_edit_distance():
    rng = random.Random(0)
    pairs = [
        [rng.choices("abc", k=rng.randrange(14)) for _ in range(2)] for _ in range(500)
    ]
    pairs += [
        [
            generate_text(seed, 900).split(),
            apply_random_edits(generate_text(seed, 900), 300, seed).split(),
        ]
        for seed in range(2)
    ]
    left, right = (pa.array(map(" ".join, side)) for side in zip(*pairs))
    distances = np.array([edit_distance(*pair) for pair in pairs])
    assert within_edit_distance(left, right, distances).all()
    assert not within_edit_distance(left, right, distances - 1).any()


def test_sketches_are_sensitive_to_order_and_repetition():
    def collision_rate(left: str, right: str) -> float:
        left_sketch, right_sketch = (
            OrderMinHash(sketches=2_000).sketch(pa.array([left, right]))[1].to_pylist()
        )
        return np.mean(np.equal(left_sketch, right_sketch))

    head = generate_text(1, 500)
    tail = generate_text(2, 500)
    assert collision_rate(f"{head} {tail}", f"{head}\n\n{tail} ") == 1
    assert collision_rate(f"{head} {tail}", f"{tail} {head}") == pytest.approx(
        1 / 2, abs=0.05
    )
    assert collision_rate(head, f"{head} {head}") == pytest.approx(1 / 4, abs=0.05)
    assert collision_rate(head, tail) == collision_rate("a b", "b a") == 0


def test_connected_components_across_multiple_tasks(frame):
    nodes = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *[(nodes[300], leaf) for leaf in nodes[301:500]],
    ]
    edges += zip(nodes[500:550], nodes[550:])
    expected = [
        (node, root)
        for node, root in enumerate(label_connected_components(600, edges))
        if node != root
    ]
    assert (
        collect_tuples(
            component_roots(
                frame(edges, "one bigint, other bigint"), edges_per_task=100
            )
        )
        == expected
    )


def test_segment_search_has_full_recall_and_few_false_positives(frame, crowd):
    texts, expected = crowd
    df = frame(
        [(node, node, text) for node, text in enumerate(texts)],
        "node bigint, root bigint, text string",
    )
    candidates = {
        tuple(sorted(pair))
        for pair in collect_tuples(find_cross_class_candidates(df, 0.8))
    }
    assert expected <= candidates and len(candidates) < 3 * len(expected)


def test_unrelated_texts_with_shared_boilerplate_are_not_candidates_or_duplicates(
    frame,
):
    padded = [generate_text(seed, 60) + " click here" * 300 for seed in range(20)]
    left = pa.array([padded[0]] * 2)
    right = pa.array([padded[1], apply_random_edits(padded[0], 5, 0)])
    assert within_edit_distance(left, right, np.full(2, 132)).all()
    assert are_near_duplicates(left, right, np.full(2, 132)).tolist() == [False, True]
    df = frame(
        [(node, node, text) for node, text in enumerate(padded)],
        "node bigint, root bigint, text string",
    )
    assert collect_tuples(find_cross_class_candidates(df, 0.8)) == []


def test_classes_match_brute_force(frame, crowd, as_if_large):
    texts, pairs = crowd
    duplicate_pairs = [(0, len(texts) + i) for i in range(50)]
    expected = label_connected_components(len(texts) + 50, [*pairs, *duplicate_pairs])
    actual = collect_tuples(
        near_duplicate_classes(
            frame(enumerate(texts + [texts[0]] * 50), DOCUMENT_SCHEMA)
        )
    )
    assert actual == [
        (node, label, expected.count(label)) for node, label in enumerate(expected)
    ]


def test_deduplication_keeps_one_complete_row_per_class(frame):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 30)
    rows = [
        (1, None),
        (2, " \n"),
        (3, ""),
        (4, long_text),
        (5, apply_random_edits(long_text, 300, 0)),
        (6, "two words"),
    ]
    rows += [
        (6, "two words"),
        (6, "other words"),
        (None, "two  words"),
        (None, short_text),
        (None, f"{short_text} more"),
    ]
    deduplicated = drop_near_duplicates(
        frame([(*row, 7, 8) for row in rows], f"{DOCUMENT_SCHEMA}, key int, row int")
    )
    expected = [(1, None), (4, long_text), (6, "other words"), (6, "two words")]
    assert collect_tuples(deduplicated) in [
        [(*row, 7, 8) for row in [*expected, (None, text)]]
        for text in (short_text, f"{short_text} more")
    ]


def test_empty_table(frame):
    assert collect_tuples(near_duplicate_classes(frame([], DOCUMENT_SCHEMA))) == []


def test_query_assigns_identical_texts_to_same_class(spark, tables):
    docs = load_table(spark, tables, "documents")
    rows = collect_dicts(queries.duplicate_classes(spark, tables).join(docs, "doc_id"))
    texts, classes = ({row[name] for row in rows} for name in ("text", "class_id"))
    assert len(rows) == docs.count()
    assert (
        len({(row["text"], row["class_id"]) for row in rows})
        == len(texts)
        > len(classes)
        > 0.8 * len(texts)
    )
