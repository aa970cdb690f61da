"""Distributed connected components, using edge contraction within tasks and pointer jumping across tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.frames import materialize

EDGES_PER_TASK = 1_000_000

_POINTER_SCHEMA = "node bigint, root bigint"


def component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must be a materialized two-column DataFrame. Each task replaces about ``edges_per_task`` edges with
    pointers to the smallest nodes reachable through them. Pointers are partitioned by source node, which each task
    emits at most once, and never by target, so the centre of a large star does not become a hot key.
    """
    num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    pointers = materialize(
        edges.toDF("node", "root")
        .repartition(num_tasks)
        .mapInArrow(_contract_edges, _POINTER_SCHEMA),
        "components",
    )
    while num_tasks > 1 and not _is_star_forest(pointers):
        next_hops = pointers.toDF("root", "next")
        jumped = pointers.join(next_hops, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
        pointers = materialize(
            jumped.repartition(num_tasks, "node").mapInArrow(
                _contract_edges, _POINTER_SCHEMA
            ),
            "components",
        )
    return pointers


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether no node has multiple outgoing pointers, or both an outgoing and an incoming pointer."""
    endpoints = pointers.select("node", F.lit(1).alias("points")).union(
        pointers.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), F.count("*").alias("uses")
    )
    return degrees.filter("points > 0 and uses > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
