import hashlib
import math
import random
from itertools import count

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.operators.cycles import find_deadlocks
from tablework.operators.joins import join_per_key
from tablework.operators.matrices import CELL_SCHEMA, multiply, generate_random_pairs
from tablework.operators.nonces import encode_nonce, search_nonces
from tests.support import assert_same_rows, collect_tuples

RNG = random.Random(9)
GRAPHS = {
    "nobody waits": {},
    "one free chain": {n: n + 1 for n in range(11)},
    "self loop and pair": {1: 1, 2: 3, 3: 2, 0: 2, 7: 99},
    "long tail into a long cycle": {n: n + 1 for n in range(-40, 37)} | {37: 5},
    "random": {n: RNG.randrange(310) for n in range(300)},
}


def classify_node(waits_for: dict[int, int], node: int) -> tuple:
    path = [node]
    while path[-1] in waits_for and waits_for[path[-1]] not in path:
        path.append(waits_for[path[-1]])
    if path[-1] not in waits_for:
        return "free", None, None
    cycle = path[path.index(waits_for[path[-1]]) :]
    return "on_cycle" if node in cycle else "behind_cycle", min(cycle), len(cycle)


@pytest.mark.parametrize("graph", GRAPHS)
def test_deadlocks_match_reference_traversal(frame, graph):
    waits_for = GRAPHS[graph]
    result_df = find_deadlocks(
        frame(waits_for.items(), "who bigint, whom bigint"), "who", "whom"
    )
    assert collect_tuples(result_df) == [
        (node, waits_for[node], *classify_node(waits_for, node))
        for node in sorted(waits_for)
    ]


def test_rejects_node_with_multiple_outgoing_edges(frame):
    with pytest.raises(Exception, match="more than one"):
        find_deadlocks(
            frame([(1, 2), (1, 3)], "who bigint, whom bigint"), "who", "whom"
        )


def test_nonces_are_encoded_little_endian():
    assert [encode_nonce(n) for n in (0, 255, 256, 65536)] == [
        b"\0",
        b"\xff",
        b"\0\1",
        b"\0\0\1",
    ]


@pytest.mark.parametrize("range_size", [40, 2**16])
def test_finds_smallest_nonce(frame, range_size):
    def brute_force_nonce(text: str) -> tuple:
        digests = (
            (n, hashlib.sha1(text.encode() + encode_nonce(n)).hexdigest())
            for n in count()
        )
        return hashlib.sha1(text.encode()).hexdigest(), *next(
            pair for pair in digests if pair[1].endswith("ab")
        )

    texts = ["hello", "hello", "", "é🌧" * 999, "a\nb", *map(str, range(12)), None]
    actual = collect_tuples(
        search_nonces(
            frame(enumerate(texts), "id int, t string"), "id", "t", b"\xab", range_size
        )
    )
    assert actual == [
        (n, *brute_force_nonce(text)) for n, text in enumerate(texts[:-1])
    ]
    assert actual[0][1] == "aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d"


@pytest.mark.parametrize("block_size", [3, 1024])
def test_sparse_product_has_entries_where_inner_indices_match(frame, block_size):
    def generate_cells(
        pair_id: int, size: int, density: float, values: list[float]
    ) -> list[tuple]:
        return [
            (pair_id, i, j, RNG.choice(values))
            for i in range(size)
            for j in range(size)
            if RNG.random() < density
        ]

    left, right = (
        generate_cells(1, 8, 1, [0.0, 1.5, -2.25])
        + generate_cells(2, 10, 0.2, [0.0, 3.0])
        + generate_cells(3, 5, 0.5, [1.0, math.inf])
        + generate_cells(unmatched_id, 2, 1, [1.0])
        for unmatched_id in (4, 5)
    )
    expected = {}
    for pair_id, i, k, a in left:
        for _, _, j, b in (cell for cell in right if cell[:2] == (pair_id, k)):
            expected[pair_id, i, j] = expected.get((pair_id, i, j), 0.0) + a * b
    product_df = multiply(
        frame(left, CELL_SCHEMA), frame(right, CELL_SCHEMA), block_size
    )
    assert_same_rows(
        collect_tuples(product_df),
        [(*position, value) for position, value in expected.items()],
    )


def test_random_matrices_are_uniform_distinct_and_seeded(frame):
    sizes_df = frame([(1, 60), (2, 1)], "pair_id bigint, size int")
    cells = collect_tuples(generate_random_pairs(sizes_df, seed=1))
    values = np.array([cell[-1] for cell in cells])
    assert len({cell[:-1] for cell in cells}) == len(set(values)) == 2 * (60 * 60 + 1)
    assert np.histogram(values, 10, (0, 100))[0] == pytest.approx([720] * 10, abs=100)
    assert (
        cells
        == collect_tuples(generate_random_pairs(sizes_df.repartition(5), seed=1))
        != collect_tuples(generate_random_pairs(sizes_df, seed=2))
    )


def test_joining_hot_key_to_its_aggregate_uses_skew_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(200_000, numPartitions=8).withColumn(
        "k", F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = join_per_key(df, df.groupBy("k").count(), ["k"], broadcast_bytes=1000)
    assert joined_df.toArrow().num_rows == 200_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_generated_rows_are_not_broadcast_despite_small_size_estimate(frame, capsys):
    sizes_df = frame(
        [(1, 50, "a name that makes this side the wider one")],
        "pair_id bigint, size int, name string",
    )
    join_per_key(
        generate_random_pairs(sizes_df, seed=1).select("pair_id"), sizes_df, ["pair_id"]
    ).explain()
    assert "BuildRight" in capsys.readouterr().out
