"""Batched operations on matrix pairs stored in coordinate (COO) format as ``(pair_id, row_no, col_no, cell)``."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import seeded_uniform
from tablework.operators.joins import join_per_key
from tablework.operators.reshaping import explode_range
from tablework.session import get_task_count

CELL_SCHEMA = "pair_id bigint, row_no int, col_no int, cell double"

_SMALLEST_BLOCK, _LARGEST_BLOCK = 32, 1024


def transpose(df: DataFrame) -> DataFrame:
    """Swap row and column indices without a shuffle."""
    return df.withColumns({"row_no": F.col("col_no"), "col_no": F.col("row_no")})


def matrix_sizes(df: DataFrame) -> DataFrame:
    """Return the dimension ``size`` of each pair's square matrices."""
    return df.groupBy("pair_id").agg(
        (F.max(F.greatest("row_no", "col_no")) + 1).alias("size")
    )


def generate_random_pairs(
    sizes_df: DataFrame, seed: int, upper: float = 100.0
) -> DataFrame:
    """Generate two matrices per pair, ``side`` a and b, with cells drawn uniformly from ``[0, upper)``."""
    last_index = F.col("size") - 1
    sides_df = sizes_df.withColumn("side", F.explode(F.lit(["a", "b"])))
    rows_df = explode_range(sides_df, "row_no", F.lit(0), last_index, chunk=16)
    col_no = F.explode(F.sequence(F.lit(0), last_index)).alias("col_no")
    coordinates_df = rows_df.select(
        "pair_id", "side", F.col("row_no").cast("int"), col_no
    )
    return coordinates_df.withColumn(
        "cell", seeded_uniform(seed, "cell", *coordinates_df.columns) * upper
    )


def multiply(
    left: DataFrame, right: DataFrame, block_size: int | None = None
) -> DataFrame:
    """Multiply each pair's sparse matrices. An output cell exists wherever both factors of some term are present.

    A cell-level join would shuffle ``n^3`` terms. Instead, square blocks ``(i, k)`` and ``(k, j)`` are grouped and
    multiplied as dense NumPy arrays. All products for an output block ``(i, j)`` run sequentially in one task,
    so their partial sums are combined before the final shuffle.
    """
    block_size = block_size or choose_block_size(
        left.sparkSession, (left.agg(F.max("row_no")).first()[0] or 0) + 1
    )
    a = _pack_row_strips(left, "i", "k", block_size)
    b = _pack_row_strips(right, "k", "j", block_size)

    def replicate_strips(
        strips_df: DataFrame, other_df: DataFrame, other_axis: str, side: str
    ) -> DataFrame:
        blocks_df = other_df.select("pair_id", "k", other_axis).distinct()
        return join_per_key(strips_df, blocks_df, ["pair_id", "k"]).withColumn(
            "side", F.lit(side)
        )

    return (
        replicate_strips(a, b, "j", "left")
        .unionByName(replicate_strips(b, a, "i", "right"))
        .repartition(get_task_count(left.sparkSession), "pair_id", "i", "j")
        .groupBy("pair_id", "i", "j", "k")
        .applyInArrow(_multiply_blocks, CELL_SCHEMA)
        .groupBy("pair_id", "row_no", "col_no")
        .agg(F.sum("cell").alias("cell"))
    )


def choose_block_size(spark: SparkSession, size: int) -> int:
    """Choose a block size small enough to use all cores and to fit three blocks in a task's memory."""
    blocks_per_side = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))
    return min(max(math.ceil(size / blocks_per_side), _SMALLEST_BLOCK), _LARGEST_BLOCK)


def _pack_row_strips(
    df: DataFrame, row_axis: str, column_axis: str, block_size: int
) -> DataFrame:
    """Pack each row's cells within a block into arrays to avoid shuffling the keys with every cell."""
    keys = [
        F.floor(F.col("row_no") / block_size).alias(row_axis),
        F.floor(F.col("col_no") / block_size).alias(column_axis),
    ]
    strips_df = df.groupBy("row_no", "pair_id", *keys).agg(
        F.collect_list(F.struct("col_no", "cell")).alias("strip")
    )
    return strips_df.select(
        "pair_id", row_axis, column_axis, "row_no", "strip.col_no", "strip.cell"
    )


def _to_dense_block(
    strips: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's row indices, column indices, dense values and presence mask."""
    strip_columns = strips.column("col_no").combine_chunks()
    columns, col_idx = np.unique(strip_columns.flatten(), return_inverse=True)
    row_idx = strip_columns.value_parent_indices().to_numpy()
    values = np.zeros((strips.num_rows, len(columns)))
    mask = np.zeros(values.shape, bool)
    values[row_idx, col_idx] = strips.column("cell").combine_chunks().flatten()
    mask[row_idx, col_idx] = True
    return strips.column("row_no").to_numpy(), columns, values, mask


def _multiply_blocks(meeting: pa.Table) -> pa.Table:
    rows, left_inner, a, a_mask = _to_dense_block(
        meeting.filter(pc.field("side") == "left")
    )
    right_inner, columns, b, b_mask = _to_dense_block(
        meeting.filter(pc.field("side") == "right")
    )
    _, a_idx, b_idx = np.intersect1d(left_inner, right_inner, return_indices=True)
    a = a[:, a_idx]
    a_mask = a_mask[:, a_idx]
    b = b[b_idx]
    b_mask = b_mask[b_idx]
    with np.errstate(all="ignore"):
        product = a @ b
        # Missing cells are zero-filled, but 0 * inf is NaN, so recompute rows with NaN using only present cells.
        if not (a_mask.all() and b_mask.all()):
            for row in np.flatnonzero(np.isnan(product).any(axis=1)):
                product[row] = (a[row, :, None] * b).sum(
                    axis=0, where=a_mask[row, :, None] & b_mask
                )
    row_idx, col_idx = np.nonzero(a_mask.astype(np.float32) @ b_mask.astype(np.float32))
    pair_ids = np.full(len(row_idx), meeting["pair_id"][0].as_py())
    cells = [pair_ids, rows[row_idx], columns[col_idx], product[row_idx, col_idx]]
    return pa.table(cells, ["pair_id", "row_no", "col_no", "cell"])
