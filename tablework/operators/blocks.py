"""Aggregate NumPy statistics over blocks of rows, in a single pass or iteratively over a cache.

The training algorithms that Spark ML lacks share one pattern: each partition computes a small array, such as a
gradient or a histogram, and the arrays are summed. This can take hundreds of passes. Only the RDD API avoids
query planning on each pass and supports tree reduction, so this is the only module that computes on RDDs.
"""

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import as_column
from tablework.session import get_checkpoint_dir

# Below the minimum, task startup overhead dominates; the maximum keeps partitions small.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 2_000_000
_BATCHES_PER_BLOCK = 4
_RESULTS_PER_REDUCER = 64
_UPDATES_PER_CACHE = 4
_UPDATES_PER_CHECKPOINT = 20

Statistic = Callable[[Any], np.ndarray]


def training_partitions(
    rows: DataFrame, row_cost: int = 1, packing: int = 1
) -> DataFrame:
    """Repartition the rows evenly for training, balancing parallelism against task overhead in each pass.

    The rows should still include their ID, so that duplicate records are spread across partitions. ``row_cost`` is
    the compute cost relative to an ordinary row, and ``packing`` is the compression ratio once cached.
    """
    total_cost = rows.count() * row_cost
    if total_cost == 0:
        raise ValueError("There are no rows to fit a model to.")
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    # A pass only ends with its last wave of tasks, so that wave should use every core.
    num_waves = math.ceil(total_cost / (num_cores * packing * _MAX_ROWS_PER_TASK))
    num_partitions = min(
        num_cores * num_waves, math.ceil(total_cost / _MIN_ROWS_PER_TASK)
    )
    return rows.repartition(num_partitions, F.xxhash64(*rows.columns))


def as_matrix(rows: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the named columns to a matrix of doubles, with NaN for null."""
    return np.column_stack([np.asarray(rows.column(name), float) for name in columns])


def sum_over_rows(
    rows: DataFrame, columns: Sequence[Column | str], statistic: Statistic
) -> np.ndarray:
    """Sum ``statistic`` over the columns as matrices of doubles, in one pass without shuffling or caching."""
    numeric_df = _cast_to_doubles(rows, columns)
    column_names = numeric_df.columns
    zero_value = statistic(np.empty((0, len(column_names))))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        yield sum(
            (statistic(as_matrix(batch, column_names)) for batch in batches), zero_value
        )

    partial_sums = _map_partitions_to_rdd(numeric_df, sum_partition)
    return _tree_sum(partial_sums) if partial_sums.getNumPartitions() else zero_value


class Blocks:
    """Cached blocks of rows. If an executor is lost, its blocks are recomputed from their lineage."""

    def __init__(self, rdd: RDD):
        self._blocks = rdd.persist(StorageLevel.MEMORY_AND_DISK)
        self._replaced: list[RDD] = []
        self._current = self._blocks
        self._updates = 0

    def sum(self, statistic: Statistic) -> np.ndarray:
        """Sum ``statistic`` over all blocks in one pass."""

        def sum_partition(blocks: Iterator[Any]) -> Iterator[np.ndarray]:
            # Workers run a full garbage collection after every task, which takes longer than a short pass.
            # Freezing excludes everything imported so far from those collections.
            if not gc.get_freeze_count():
                gc.freeze()
            yield sum(map(statistic, blocks))

        total = _tree_sum(self._current.mapPartitions(sum_partition))
        self._release_replaced()
        return total

    @contextmanager
    def derived(self, transform: Callable[[Any], Any]) -> Iterator["Blocks"]:
        """Cache ``transform(block)`` for reuse by all passes within the context."""
        blocks = Blocks(self._current.map(transform))
        try:
            yield blocks
        finally:
            blocks.release()
        self._release_replaced()

    def update(self, transform: Callable[[Any], Any]) -> None:
        """Replace each block with ``transform(block)``, caching every few updates and checkpointing less often."""
        self._current = self._current.map(transform)
        self._updates += 1
        if self._updates % _UPDATES_PER_CACHE == 0:
            self._replaced.append(self._blocks)
            self._blocks = self._current.persist(StorageLevel.MEMORY_AND_DISK)
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def release(self) -> None:
        for rdd in (self._blocks, *self._replaced):
            rdd.unpersist()

    def _release_replaced(self) -> None:
        while self._replaced:
            self._replaced.pop().unpersist()


@contextmanager
def cached_blocks(
    rows: DataFrame, convert: Callable[[pa.Table], Any], block_bytes: int | None = None
) -> Iterator[Blocks]:
    """Apply ``convert`` to groups of Arrow batches and cache the results until the context exits.

    For wide rows, set ``block_bytes`` to limit the approximate size of each table passed to ``convert``.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Any]:
        while batch_group := list(
            islice(batches, 1 if block_bytes else _BATCHES_PER_BLOCK)
        ):
            table = pa.Table.from_batches(batch_group)
            rows_per_block = math.ceil(
                len(table)
                / (math.ceil(table.nbytes / block_bytes) if block_bytes else 1)
            )
            yield from (
                convert(table.slice(start, rows_per_block))
                for start in range(0, len(table), rows_per_block)
            )

    get_checkpoint_dir(rows.sparkSession)
    blocks = Blocks(_map_partitions_to_rdd(rows, to_blocks))
    try:
        yield blocks
    finally:
        blocks.release()


def numeric_blocks(
    rows: DataFrame,
    columns: Sequence[Column | str],
    convert: Callable[[np.ndarray], Any] = np.asarray,
    row_cost: int = 1,
    packing: int = 1,
) -> AbstractContextManager[Blocks]:
    """Cache the columns as matrices of doubles, optionally transforming each matrix with ``convert``."""
    numeric_df = _cast_to_doubles(training_partitions(rows, row_cost, packing), columns)
    column_names = numeric_df.columns
    return cached_blocks(
        numeric_df, lambda table: convert(as_matrix(table, column_names))
    )


def _cast_to_doubles(rows: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    return rows.select(
        [
            as_column(column).cast("double").alias(f"c{n}")
            for n, column in enumerate(columns)
        ]
    )


def _map_partitions_to_rdd(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[Any]]
) -> RDD:
    """Apply ``func`` to each partition and return an RDD of the results. Arrow avoids row-by-row conversion."""

    def serialize_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield pa.record_batch({"packed": [cloudpickle.dumps(result)]})

    return rows.mapInArrow(serialize_results, "packed binary").rdd.map(
        lambda row: cloudpickle.loads(row.packed)
    )


def _tree_sum(partial_sums: RDD) -> np.ndarray:
    depth = math.ceil(math.log(partial_sums.getNumPartitions(), _RESULTS_PER_REDUCER))
    return partial_sums.treeReduce(np.add, max(1, depth))
