"""Build a vector index with learned partitions, and search it by reranking each query's most probable partitions.

Query and candidate rows are ignored if the id is null, or if the vector is null, empty, all zeros, or has a null or
non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Vectors shorter than the longest
indexed vector are zero-padded; longer queries are ignored. Other columns are not read.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablework.llm import arrays
from tablework.llm.frames import materialize
from tablework.llm.neighbours.cosines import MATCH_SCHEMA, Vectors, top_k_matches
from tablework.llm.neighbours.router import Router, train_router
from tablework.operators.ordering import first_per_key, top_per_key
from tablework.operators.sampling import sample_rows
from tablework.session import get_task_count
from tablework.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_PARTITION = 50
_TILE_KEYS = ("partition", "row_block", "query_block")


class VectorIndex(NamedTuple):
    """Materialized rows (``id``, ``vector``, ``partition``), row counts per partition, and the router (None if empty)."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router | None

    @property
    def width(self) -> int:
        return len(self.router.centre) if self.router else 0


def build_index(
    vectors: DataFrame,
    partitions: int | None = None,
    most_sample_rows: int = 20_000,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Train a router on up to ``most_sample_rows`` vectors and assign each row to its most probable partition.

    The partition count defaults to the square root of the row count, capped according to the training sample size.
    """
    rows = materialize(_valid_vectors(vectors, id_column, vector_column), "vectors")
    row_count, dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not row_count:
        return VectorIndex(
            rows.withColumn("partition", F.lit(0)), np.zeros(0, np.int64), None
        )
    sample = np.unique(
        Vectors.of(
            sample_rows(rows, ["id"], most_sample_rows, seed).toArrow(), dim
        ).units(),
        axis=0,
    )
    partitions = partitions or min(
        math.isqrt(row_count), math.ceil(len(sample) / _SAMPLE_ROWS_PER_PARTITION)
    )
    router = train_router(sample, min(partitions, len(sample)), seed)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition = router.logits(Vectors.of(batch, dim).units()).argmax(axis=1)
            yield batch.append_column("partition", pa.array(partition, pa.int32()))

    indexed = materialize(
        rows.mapInArrow(assign_partitions, f"{rows.schema.toDDL()}, partition int"),
        "vector-index",
    )
    return VectorIndex(indexed, _rows_per_partition(indexed, router.partitions), router)


def calibrate_probes(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float = 0.95,
    max_queries: int = 500,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> int:
    """Return the fewest partitions to probe per query to reach ``recall`` on the ``count`` nearest neighbours.

    Ground truth is computed by brute force, comparing up to ``max_queries`` queries against every indexed row.
    """
    router, dim = index.router, index.width
    valid_queries = _valid_vectors(queries, id_column, vector_column).where(
        F.size("vector") <= dim
    )
    query_sample = (
        sample_rows(valid_queries, ["id"], max_queries, seed + 1)
        .toArrow()
        .sort_by("id")
    )
    if not len(query_sample):
        return 1
    query_vectors = Vectors.of(query_sample, dim)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_lookup = pa.table(
                {"vec_id": batch["id"], "partition": batch["partition"]}
            )
            yield from top_k_matches(query_vectors, Vectors.of(batch, dim), count).join(
                partition_lookup, "vec_id"
            ).to_batches()

    schema = from_arrow_schema(MATCH_SCHEMA).add("partition", "integer")
    ground_truth = _rank_matches(
        index.rows.mapInArrow(search_brute_force, schema), count
    ).toArrow()
    if not len(ground_truth):
        return 1
    partition_ranks = np.argsort(router.rankings(query_vectors.units()), axis=1) + 1
    required_probes = np.sort(
        partition_ranks[
            np.searchsorted(query_vectors.ids, ground_truth["query_id"]),
            ground_truth["partition"].to_numpy(),
        ]
    )
    probes = int(required_probes[math.ceil(recall * len(required_probes)) - 1])
    log.info(
        "%d of %d partitions give a recall of %.3f.",
        probes,
        router.partitions,
        np.mean(required_probes <= probes),
    )
    return probes


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    probes: int,
    block_rows: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's ``count`` nearest neighbours in its ``probes`` most probable partitions.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double precision. Ties go
    to the smaller id, and the query's own id is excluded. If the probed partitions have too few rows, more are probed
    until the query has ``count`` results or the index is exhausted. Partitions are cogrouped with their queries in
    tiles of at most about ``block_rows`` by ``block_rows``; a partition skewed by duplicate vectors is split into more
    tiles. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    router = index.router
    sizes = index.sizes
    dim = index.width
    if router is None:
        return _rank_matches(
            create_local_dataframe(spark, [], from_arrow_schema(MATCH_SCHEMA)), count
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = router.rankings(Vectors.of(batch, dim).units())
            ranked_sizes = sizes[order]
            is_probed = (
                (np.arange(len(sizes)) < probes)
                | (np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= count)
            ) & (ranked_sizes > 0)
            probe_lists = arrays.list_array(
                order[is_probed].astype(np.int32),
                arrays.counts_to_offsets(is_probed.sum(axis=1)),
            )
            yield batch.append_column("probed", probe_lists)

    def rerank(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_candidates):
            return MATCH_SCHEMA.empty_table()
        return top_k_matches(
            Vectors.of(tile_queries, dim), Vectors.of(tile_candidates, dim), count
        )

    valid_queries = _valid_vectors(queries, id_column, vector_column).where(
        F.size("vector") <= dim
    )
    routed = materialize(
        valid_queries.mapInArrow(
            route_queries, f"{valid_queries.schema.toDDL()}, probed array<int>"
        ),
        "routed-queries",
    )
    query_probes = routed.select("id", "vector", F.explode("probed").alias("partition"))
    row_blocks = _blocks(sizes, min(block_rows, 1.5 * sizes.mean()))
    query_blocks = _blocks(_rows_per_partition(query_probes, len(sizes)), block_rows)
    sides = [
        query_probes.withColumn("query_block", _assign_block(query_blocks)).withColumn(
            "row_block", _explode_blocks(row_blocks)
        ),
        index.rows.withColumn("row_block", _assign_block(row_blocks)).withColumn(
            "query_block", _explode_blocks(query_blocks)
        ),
    ]
    query_groups, candidate_groups = (
        side.repartition(get_task_count(spark), *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for side in sides
    )
    return _rank_matches(
        query_groups.cogroup(candidate_groups).applyInArrow(
            rerank, from_arrow_schema(MATCH_SCHEMA)
        ),
        count,
    )


def _valid_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid = vectors.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return first_per_key(valid, ["id"], ["vector"])


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    top_matches = top_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return top_matches.select("query_id", "rank", *matches.columns[1:])


def _rows_per_partition(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = rows.groupBy("partition").count().toArrow()
    sizes = np.zeros(partitions, np.int64)
    sizes[counts["partition"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _blocks(sizes: np.ndarray, block_rows: float) -> Column:
    """Return the number of blocks in each row's partition."""
    counts = np.ceil(sizes / block_rows).astype(int).tolist()
    return F.from_json(F.lit(str(counts)), "array<int>")[F.col("partition")]


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("id"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.when(num_blocks > 0, F.sequence(F.lit(0), num_blocks - 1)))
