"""Read and write square matrices as headerless, row-major files of little-endian doubles.

A matrix is a single file, or a directory of row-aligned part files that are concatenated in name order.
The functions take a table with one row per matrix: its ``path`` relative to a root directory, its ``size``,
and any key columns.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablework.operators.dense_products import (
    DOUBLE,
    PATCH_SCHEMA,
    split_into_patches,
    assemble_patches,
)
from tablework.operators.joins import join_per_key
from tablework.operators.reshaping import explode_range
from tablework.session import get_task_count
from tablework.sources.filesystem import HadoopPath
from tablework.sources.named_files import ExecutorFolder

BAND_CELLS = 2**21

_BANDS_PER_MATRIX = 64
_MIN_BAND_CELLS = 2**13
_CELL_COLUMNS = ("row_no", "col_no", "cell")


def read_matrices(
    matrices: DataFrame, root: str, band_cells: int = BAND_CELLS
) -> DataFrame:
    """Return the key columns, ``row_no``, ``col_no`` and ``cell`` for every cell. Each task reads bands of rows."""
    uri = HadoopPath(matrices.sparkSession, root).uri()
    key_schema = matrices.drop("path", "size").schema

    def read_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ExecutorFolder(uri)
        for batch in batches:
            for index, band in enumerate(batch.to_pylist()):
                size = band["size"]
                flat_indices = np.arange(
                    band["first_row"] * size, band["end_row"] * size
                )
                cells = _read_cells(
                    folder, band["path"], size, flat_indices[0], len(flat_indices)
                )
                keys = batch.select(key_schema.names).take(np.full(len(cells), index))
                row_no, col_no = (
                    indices.astype(np.int32)
                    for indices in np.divmod(flat_indices, size)
                )
                yield pa.record_batch(
                    [*keys.columns, row_no, col_no, cells],
                    [*key_schema.names, *_CELL_COLUMNS],
                )

    return _split_into_bands(matrices, band_cells).mapInArrow(
        read_bands, f"{key_schema.toDDL()}, row_no int, col_no int, cell double"
    )


def write_matrices(
    cells: DataFrame, matrices: DataFrame, root: str, band_cells: int = BAND_CELLS
) -> None:
    """Write each matrix as a directory with one part file per band of rows. Missing cells are written as 0."""
    uri = HadoopPath(cells.sparkSession, root).uri()
    key_columns = matrices.drop("path", "size").columns

    def write_band(bands: pa.Table, cell_table: pa.Table) -> pa.Table:
        (band,) = bands.to_pylist()
        values = np.zeros((band["end_row"] - band["first_row"], band["size"]), DOUBLE)
        row_no, col_no, cell = (
            cell_table.column(name).to_numpy() for name in _CELL_COLUMNS
        )
        values[row_no - band["first_row"], col_no] = cell
        ExecutorFolder(uri).write(
            f"{band['path']}/part-{band['band']:010d}.bin", [values.tobytes()]
        )
        return bands.select(["band"])

    band_no = F.floor(F.col("row_no") / _rows_per_band(band_cells))
    cells_by_band = (
        join_per_key(cells, matrices, key_columns)
        .select("path", band_no, *_CELL_COLUMNS)
        .toDF("path", "band", *_CELL_COLUMNS)
    )
    grouped_inputs = [
        df.repartition(get_task_count(cells.sparkSession), "path", "band").groupBy(
            "path", "band"
        )
        for df in (_split_into_bands(matrices, band_cells), cells_by_band)
    ]
    grouped_inputs[0].cogroup(grouped_inputs[1]).applyInArrow(
        write_band, "band bigint"
    ).count()


def read_patches(matrices: DataFrame, root: str, block_size: int) -> DataFrame:
    """Read matrices keyed by ``pair_id`` as patches that do not cross ``block_size`` boundaries."""
    uri = HadoopPath(matrices.sparkSession, root).uri()

    def read_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ExecutorFolder(uri)
        for band in (band for batch in batches for band in batch.to_pylist()):
            size, first_row = band["size"], band["first_row"]
            cells = _read_cells(
                folder,
                band["path"],
                size,
                first_row * size,
                (band["end_row"] - first_row) * size,
            )
            yield split_into_patches(
                band["pair_id"],
                size,
                (first_row, 0),
                cells.reshape(-1, size),
                (block_size,) * 2,
            )

    return _split_into_bands(matrices, BAND_CELLS).mapInArrow(
        read_bands, from_arrow_schema(PATCH_SCHEMA)
    )


def rows_per_part(size: int) -> int:
    """Return the number of rows per part file written by :func:`write_patches`."""
    return math.ceil(BAND_CELLS / size)


def write_patches(patches: DataFrame, root: str) -> None:
    """Write patches as the matrix at their ``path``. Patches must not cross :func:`rows_per_part` boundaries."""
    uri = HadoopPath(patches.sparkSession, root).uri()

    def write_part(band: pa.Table) -> pa.Table:
        band_patches = band.to_pylist()
        path, size, part_no = (
            band_patches[0][name] for name in ("path", "size", "part")
        )
        first_row = part_no * rows_per_part(size)
        values = assemble_patches(
            band_patches,
            (first_row, 0),
            (min(rows_per_part(size), size - first_row), size),
        )
        ExecutorFolder(uri).write(f"{path}/part-{part_no:010d}.bin", [values.tobytes()])
        return pa.table({"part": [part_no]})

    patches_by_part = patches.withColumn(
        "part", F.floor(F.col("first_row") / F.ceil(BAND_CELLS / F.col("size")))
    )
    patches_by_part.groupBy("path", "part").applyInArrow(
        write_part, "part bigint"
    ).count()


def _rows_per_band(band_cells: int) -> Column:
    """Return the rows per band. Bands hold up to about ``band_cells`` cells, or fewer to spread a matrix across tasks."""
    size = F.col("size")
    return F.ceil(
        F.least(
            band_cells / size,
            F.greatest(size / _BANDS_PER_MATRIX, _MIN_BAND_CELLS / size),
        )
    )


def _split_into_bands(matrices: DataFrame, band_cells: int) -> DataFrame:
    band_height = _rows_per_band(band_cells)
    bands = explode_range(
        matrices.where("size > 0"),
        "band",
        F.lit(0),
        F.ceil(F.col("size") / band_height) - 1,
    )
    first_row = F.col("band") * band_height
    return bands.withColumns(
        {"first_row": first_row, "end_row": F.least(first_row + band_height, "size")}
    )


def _read_cells(
    folder: ExecutorFolder, path: str, size: int, first_cell: int, cell_count: int
) -> np.ndarray:
    part_sizes = {
        name: length
        for name, length in folder.files(path).items()
        if name.rpartition("/")[2][0] not in "._"
    }
    if sum(part_sizes.values()) != size * size * DOUBLE.itemsize:
        raise ValueError(
            f"{path} has {sum(part_sizes.values())} bytes, which is no matrix of size {size}."
        )
    start = int(first_cell) * DOUBLE.itemsize
    stop = int(first_cell + cell_count) * DOUBLE.itemsize
    chunks = []
    for name, length in sorted(part_sizes.items()):
        if start < length and stop > 0:
            chunks.append(
                folder.read(name, max(start, 0), min(stop, length) - max(start, 0))
            )
        start, stop = start - length, stop - length
    return np.frombuffer(b"".join(chunks), DOUBLE)
