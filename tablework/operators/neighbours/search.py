"""Distributed k-nearest-neighbour search by Euclidean distance, without a cross join.

The points are partitioned into cells of feature space. Each query first searches its home cell to get a radius
guaranteed to contain its neighbours. It then searches only the cells within that radius, and their candidates
are merged. Skewed cells are split into tiles to bound the number of queries and points per task. Within a tile,
the same pruning is applied to leaves of a few hundred points.

Each query-cell pair costs one shuffled row, and in high dimensions a radius intersects many small cells. Exact
search therefore uses cells as large as a task can hold and leaves the finer pruning to the tiles.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import seeded_uniform
from tablework.operators.neighbours.cells import KDTreePartitioner
from tablework.operators.neighbours.tiles import TopKSelector, vectors_to_matrix
from tablework.operators.ordering import top_per_key
from tablework.session import materialize, get_task_count_for_workload

CELL_ROWS = 8192
MAX_CELL_ROWS = 2**18

# Exact search scales the cell size to target about this many cells, until it reaches MAX_CELL_ROWS.
_FEW_CELLS = 8

# Capping the cell count bounds the size of the partitioner's sample and of all per-cell metadata tables.
_MAX_CELLS = 2**15
_SAMPLE_PER_CELL = 64
_NEIGHBOURS_PER_TASK = 10**6
_TILE_ROWS_PER_TASK = 250_000
_TILE_KEYS = ("cell", "query_part", "point_part")


class ProbeLimits(NamedTuple):
    """Per-query limits: the number of nearest cells to probe besides the home cell, and of leaves per cell."""

    cells: int = 12
    leaves: int = 32


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    tie_tolerance: float = 1e-9,
    probes: ProbeLimits | None = None,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return the ``k`` nearest points for each query, or all points if there are fewer than ``k``.

    ``points`` has the columns ``id``, ``label`` and ``vector``. ``queries`` has ``vector`` and key columns that
    identify a query. The result has those key columns and the arrays ``ids``, ``labels`` and ``distances``,
    nearest first. Distances within ``tie_tolerance`` count as ties, which are broken by the lower id.

    The search is exact unless ``probes`` is set. In that case the work per query is bounded regardless of the
    number of points, and results are approximate. ``cell_rows`` overrides the automatically chosen cell size.
    """
    query_keys = queries.drop("vector")
    selector = TopKSelector(
        k, tie_tolerance, query_keys.columns, probes and probes.leaves
    )
    id_type, label_type = (
        points.schema[name].dataType.simpleString() for name in ("id", "label")
    )
    schema = f"{query_keys.schema.toDDL()}, ids array<{id_type}>, labels array<{label_type}>, distances array<double>"

    # Among points with identical vectors, only the k with the lowest ids can be returned as neighbours.
    # The hash is the leading key because sorting by arrays is slow.
    hashed_points = points.withColumn("spot", F.xxhash64("vector"))
    eligible = materialize(
        top_per_key(hashed_points, ["spot", "vector"], ["id"], k, "copy").select(
            "id", "label", "vector"
        )
    )
    point_count = eligible.count()
    if cell_rows is None:
        cell_rows = (
            CELL_ROWS
            if probes
            else min(max(point_count // _FEW_CELLS, CELL_ROWS), MAX_CELL_ROWS)
        )
    if point_count <= cell_rows:
        broadcast_points = queries.sparkSession.sparkContext.broadcast(
            eligible.toArrow()
        )
        return _map_batches(
            queries,
            lambda batch: selector.closest(batch, broadcast_points.value),
            schema,
        )

    partitioned = _PartitionedPoints(eligible, point_count, cell_rows)
    # Re-alias the query columns to avoid self-join ambiguity when queries and points come from the same table.
    assigned_queries = materialize(
        queries.toDF(*queries.columns).withColumn(
            "cell", _assign_cell(partitioned.cells)
        )
    )
    query_cells = partitioned.plan_visits(
        assigned_queries, selector, probes and probes.cells
    )
    # A query's candidates come from different tasks, so map-side aggregation would only sort them twice.
    merge_task_count = get_task_count_for_workload(
        queries.sparkSession, assigned_queries.count() * k, _NEIGHBOURS_PER_TASK
    )
    candidates = (
        partitioned.meet(query_cells, selector.closest, schema)
        .filter(F.size("ids") > 0)
        .repartition(merge_task_count, *query_keys.columns)
        .groupBy(query_keys.columns)
        .agg(
            F.flatten(F.collect_list(F.arrays_zip("ids", "labels", "distances"))).alias(
                "candidates"
            )
        )
        .select(
            *query_keys.columns,
            "candidates.ids",
            "candidates.labels",
            "candidates.distances",
        )
    )
    return _map_batches(candidates, selector.merge, schema)


class _PartitionedPoints:
    """Points assigned to cells, with each cell's bounding box and sub-partition count."""

    def __init__(self, points: DataFrame, point_count: int, cell_rows: int):
        sample_fraction = _SAMPLE_PER_CELL / max(cell_rows, point_count / _MAX_CELLS)
        sample = vectors_to_matrix(
            points.filter(seeded_uniform(0, "cells", "id") < sample_fraction).toArrow()[
                "vector"
            ]
        )
        self.cell_rows = cell_rows
        self.cells = KDTreePartitioner.fit(sample, min(_SAMPLE_PER_CELL, cell_rows))
        self.points = materialize(points.withColumn("cell", _assign_cell(self.cells)))

        coordinates = [F.col("vector")[axis] for axis in range(sample.shape[1])]
        cell_stats = (
            self.points.groupBy("cell")
            .agg(
                F.count("*").alias("point_count"),
                F.ceil(F.count("*") / (2 * cell_rows)).alias("point_parts"),
                F.array(*map(F.min, coordinates)).alias("low"),
                F.array(*map(F.max, coordinates)).alias("high"),
            )
            .toArrow()
        )
        lower_bounds = vectors_to_matrix(cell_stats["low"])
        upper_bounds = vectors_to_matrix(cell_stats["high"])
        self.boxes = self.cells.boxes(
            cell_stats["cell"].to_numpy(), lower_bounds, upper_bounds
        )
        self.point_parts = points.sparkSession.createDataFrame(
            cell_stats.select(["cell", "point_count", "point_parts"])
        )

    def plan_visits(
        self, assigned_queries: DataFrame, selector: TopKSelector, max_cells: int | None
    ) -> DataFrame:
        """Return one row per query and ``cell`` to search: the home cell and the others within its ``radius``."""
        cells = self.cells
        boxes = self.boxes
        columns = assigned_queries.drop("cell").columns

        def find_nearby_cells(
            tile_queries: pa.Table, tile_points: pa.Table
        ) -> pa.Table:
            vectors = vectors_to_matrix(tile_queries["vector"])
            radius = selector.radius(vectors, vectors_to_matrix(tile_points["vector"]))
            nearby_cells = []
            for start in range(0, len(vectors), CELL_ROWS):
                rows = slice(start, start + CELL_ROWS)
                query_idx, cell_ids = cells.within_reach(
                    boxes, vectors[rows], radius[rows], max_cells
                )
                offsets = np.append(
                    0, np.bincount(query_idx, minlength=len(radius[rows])).cumsum()
                ).astype(np.int32)
                nearby_cells.append(
                    pa.ListArray.from_arrays(offsets, cell_ids[np.argsort(query_idx)])
                )
            return (
                tile_queries.select([*columns, "cell"])
                .append_column("radius", [radius])
                .append_column("near", nearby_cells)
            )

        schema = f"{assigned_queries.select(columns).schema.toDDL()}, cell int, radius double, near array<int>"
        planned = materialize(
            self.meet(assigned_queries, find_nearby_cells, schema, all_parts=False)
        )
        return planned.select(
            *columns,
            "radius",
            F.explode(F.array_union(F.array("cell"), "near")).alias("cell"),
        )

    def meet(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        all_parts: bool = True,
    ) -> DataFrame:
        """Cogroup by tile and apply ``func`` to each pair of query and point sub-partitions in a cell.

        If ``all_parts`` is false, only the first point sub-partition is used.
        ``queries`` is evaluated twice, so it should be cheap to compute.
        """
        spark = queries.sparkSession
        query_parts = F.ceil(F.col("count") / self.cell_rows)
        cell_counts = (
            queries.groupBy("cell")
            .count()
            .join(self.point_parts, "cell", "left")
            .fillna(1)
        )
        tile_rows = (
            F.col("count") * F.col("point_parts") + F.col("point_count") * query_parts
        )
        sizes = cell_counts.select(
            "cell",
            query_parts.alias("query_parts"),
            "point_parts",
            tile_rows.alias("rows"),
        ).toArrow()
        part_counts = F.broadcast(spark.createDataFrame(sizes.drop_columns("rows")))
        task_count = get_task_count_for_workload(
            spark, sizes["rows"].to_numpy().sum(), _TILE_ROWS_PER_TASK
        )

        def explode_part_ids(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        def process_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
            return (
                func(tile_queries, tile_points) if len(tile_queries) else pa.table({})
            )

        query_side = (
            queries.join(part_counts, "cell")
            .withColumn(
                "query_part", F.pmod(F.xxhash64(*queries.columns), "query_parts")
            )
            .withColumn("point_part", explode_part_ids("point_parts"))
        )
        point_side = (
            self.points.join(part_counts, "cell")
            .withColumn("point_part", F.pmod(F.xxhash64("id"), "point_parts"))
            .withColumn("query_part", explode_part_ids("query_parts"))
        )
        query_tiles, point_tiles = (
            (side if all_parts else side.filter("point_part = 0"))
            .drop("query_parts", "point_parts")
            .repartition(task_count, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            for side in (query_side, point_side)
        )
        return query_tiles.cogroup(point_tiles).applyInArrow(process_tile, schema)


def _assign_cell(cells: KDTreePartitioner) -> Column:
    @F.arrow_udf("int")
    def locate(vectors: pa.Array) -> pa.Array:
        return pa.array(cells.locate(vectors_to_matrix(vectors)))

    return locate("vector")


def _map_batches(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.table(batch)).to_batches()

    return rows.mapInArrow(process_batches, schema)
