"""Dense block matrix multiplication that keeps the data in arrays from the input files to the output file.

A patch DataFrame has one row per rectangular submatrix: the matrix's ``pair_id`` and ``size``, and the patch's
``first_row``, ``first_column``, ``width`` and row-major ``doubles``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablework.session import get_task_count

_PATCH_POSITION_COLUMNS = ("pair_id", "size", "first_row", "first_column", "width")
PATCH_SCHEMA = pa.schema(
    {**dict.fromkeys(_PATCH_POSITION_COLUMNS, pa.int64()), "doubles": pa.binary()}
)
DOUBLE = np.dtype("<f8")


def split_into_patches(
    pair_id: int,
    size: int,
    origin: tuple[int, int],
    values: np.ndarray,
    steps: tuple[int, int],
) -> pa.RecordBatch:
    """Split the submatrix starting at ``origin`` wherever a row or column index is a multiple of its step."""
    row_ranges, column_ranges = (
        pairwise([0, *range(step - start % step, length, step), length])
        for start, length, step in zip(origin, values.shape, steps)
    )
    patches = [
        (
            pair_id,
            size,
            origin[0] + top,
            origin[1] + left,
            right - left,
            values[top:bottom, left:right].tobytes(),
        )
        for (top, bottom), (left, right) in product(row_ranges, column_ranges)
    ]
    return pa.record_batch(list(map(list, zip(*patches))), PATCH_SCHEMA)


def assemble_patches(
    patches: Iterable[dict], origin: tuple[int, int], shape: tuple[int, int]
) -> np.ndarray:
    """Assemble patches into the submatrix of the given shape starting at ``origin``."""
    values = np.zeros(shape, DOUBLE)
    for patch in patches:
        patch_values = np.frombuffer(patch["doubles"], DOUBLE).reshape(
            -1, patch["width"]
        )
        top = patch["first_row"] - origin[0]
        left = patch["first_column"] - origin[1]
        values[top : top + len(patch_values), left : left + patch["width"]] = (
            patch_values
        )
    return values


def multiply_patches(
    left: DataFrame, right: DataFrame, block_size: int, band_rows: Callable[[int], int]
) -> DataFrame:
    """Return each matrix pair's product as patches. Input patches must not cross multiples of ``block_size``.

    Each task computes whole output blocks ``(i, j)``. It streams the input blocks ``(i, k)`` and ``(k, j)`` sorted
    by ``k`` and accumulates their products, so it holds three blocks in memory and shuffles no partial sums.
    The result is split into bands of ``band_rows(size)`` rows.
    """
    row_block, column_block = (
        F.expr(f"{name} div {block_size}") for name in ("first_row", "first_column")
    )
    all_blocks = F.explode(
        F.sequence(F.lit(0).cast("long"), F.expr(f"(size - 1) div {block_size}"))
    )
    left_df = left.withColumns(
        {"i": row_block, "k": column_block, "j": all_blocks, "is_left": F.lit(True)}
    )
    right_df = right.withColumns(
        {"k": row_block, "j": column_block, "i": all_blocks, "is_left": F.lit(False)}
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        patches = (patch for batch in batches for patch in batch.to_pylist())
        for (pair_id, size, i, j), block_patches in groupby(
            patches, itemgetter("pair_id", "size", "i", "j")
        ):
            patches_by_k = groupby(block_patches, itemgetter("k"))
            block = sum(
                _compute_partial_product(list(group), size, block_size, i, j, k)
                for k, group in patches_by_k
            )
            yield split_into_patches(
                pair_id,
                size,
                (i * block_size, j * block_size),
                block,
                (band_rows(size), size),
            )

    return (
        left_df.unionByName(right_df)
        .repartition(get_task_count(left.sparkSession), "pair_id", "i", "j")
        .sortWithinPartitions("pair_id", "i", "j", "k")
        .mapInArrow(multiply_partition, from_arrow_schema(PATCH_SCHEMA))
    )


def _compute_partial_product(
    patches: list[dict], size: int, block_size: int, i: int, j: int, k: int
) -> np.ndarray:
    def assemble_block(is_left: bool, *block_indices: int) -> np.ndarray:
        origin = tuple(index * block_size for index in block_indices)
        shape = tuple(min(block_size, size - start) for start in origin)
        return assemble_patches(
            [patch for patch in patches if patch["is_left"] == is_left], origin, shape
        )

    with np.errstate(all="ignore"):
        return assemble_block(True, i, k) @ assemble_block(False, k, j)
