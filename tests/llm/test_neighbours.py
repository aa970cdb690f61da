"""Tests for learned partitioning and approximate nearest neighbour search."""

import math

import numpy as np
import pytest

from tablework.llm import queries
from tablework.llm.neighbours.router import balanced_partition, build_knn_graph
from tablework.llm.neighbours.search import build_index, calibrate_probes, search
from tablework.sources.tables import load_table
from tests.support import collect_dicts, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(16, 12))[np.arange(count) % 16] + 0.25 * rng.normal(
        size=(count, 12)
    )


def find_nearest_brute_force(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (units(vectors) * units(vectors)[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(units(make_clustered_vectors(1_600)))
    partition_ids = balanced_partition(graph, 8, np.random.default_rng(0))
    assert (
        190 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 210
    )
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.05


def test_few_probes_give_high_recall_on_clustered_vectors(frame):
    vectors = make_clustered_vectors(4_000)
    df = frame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, partitions=32, most_sample_rows=2_000)
    probes = calibrate_probes(index, df.filter("vec_id % 15 = 1"), 5)
    assert (
        probes <= 3
        and index.sizes.sum() == 4_000
        and index.sizes.max() < 2 * index.sizes.mean()
    )
    actual = collect_tuples(search(index, df.filter("vec_id % 15 = 0"), 5, probes))
    assert (
        recall(actual, find_nearest_brute_force(vectors, range(0, 4_000, 15), 5)) > 0.9
    )


def test_probing_all_partitions_in_small_blocks_matches_brute_force(frame, as_if_large):
    vectors = make_clustered_vectors(600)
    vectors[1::3] = vectors[1]
    df = frame(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = collect_tuples(
        search(
            build_index(df, partitions=4),
            df.filter("vec_id % 5 = 0"),
            5,
            probes=4,
            block_rows=50,
        )
    )
    assert np.array(actual) == pytest.approx(
        np.array(find_nearest_brute_force(vectors, range(0, 600, 5), 5)), abs=1e-12
    )


def test_query_recall(spark, data_folder):
    tables = str(data_folder / "sf0.1")
    vectors = np.array(
        [
            row["embedding"]
            for row in collect_dicts(load_table(spark, tables, "embeddings"), "vec_id")
        ]
    )
    expected = find_nearest_brute_force(vectors, range(0, len(vectors), 50), 5)
    assert (
        recall(collect_tuples(queries.embedding_neighbours(spark, tables)), expected)
        >= 0.95
    )


def test_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [-2.0]),
        (None, [1.0, 1.0]),
    ]
    df = frame(
        [(*row, "own") for row in [*vectors, *enumerate(invalid_vectors, start=4)]],
        f"{VECTOR_SCHEMA}, partition string",
    )
    expected = [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]
    assert (
        collect_tuples(search(build_index(df, partitions=3), df, 5, probes=1))
        == expected
    )


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(frame, vectors):
    df = frame(vectors, VECTOR_SCHEMA)
    index = build_index(df)
    assert collect_tuples(search(index, df, 5, calibrate_probes(index, df, 5))) == []
