"""Jobs over a directory of matrix pairs, stored as ``<pair_id>/a`` and ``<pair_id>/b``."""

import logging
import time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.dense_products import multiply_patches
from tablework.operators.matrices import (
    choose_block_size,
    matrix_sizes,
    multiply,
    generate_random_pairs,
)
from tablework.session import (
    ScratchTable,
    run_concurrently,
    materialize,
    materialize_as_table,
)
from tablework.sources.matrix_files import (
    rows_per_part,
    read_matrices,
    read_patches,
    write_matrices,
    write_patches,
)
from tablework.sources.tables import create_local_dataframe
from tablework.sources.versions import publish_version

log = logging.getLogger(__name__)


def write_pairs(cells: DataFrame, sizes: DataFrame, output_dir: str) -> None:
    """Write both matrices of every pair in ``sizes``."""
    sides = sizes.withColumn("side", F.explode(F.lit(["a", "b"])))
    write_matrices(cells, sides.withColumn("path", _path(F.col("side"))), output_dir)


def generate_pairs(sizes: DataFrame, pairs_path: str, seed: int = 42) -> DataFrame:
    """Publish two random matrices for every ``pair_id`` and ``size``, and return their cells."""
    sizes = materialize(sizes)
    cells = generate_random_pairs(sizes, seed)
    with publish_version(sizes.sparkSession, pairs_path) as output_dir:
        write_pairs(cells, sizes, output_dir)
    log.info("Wrote the matrices to %s.", output_dir)
    return cells


def generate_pair(
    spark: SparkSession, size: int, pairs_path: str, seed: int = 42
) -> DataFrame:
    """Publish one pair of random square matrices as row-major binary doubles."""
    return generate_pairs(_create_single_pair(spark, size), pairs_path, seed)


def multiply_pairs(sizes: DataFrame, pairs_dir: str, product_path: str) -> DataFrame:
    """Multiply every matrix pair in ``pairs_dir`` and publish the products."""
    return _publish_products(
        sizes, [(pairs_dir, _path(F.lit(side))) for side in "ab"], product_path
    )


def multiply_files(
    spark: SparkSession, left_path: str, right_path: str, size: int, product_path: str
) -> DataFrame:
    """Multiply two square matrices stored as row-major binary doubles and publish the product in the same format."""
    path_parts = [path.rstrip("/").rpartition("/") for path in (left_path, right_path)]
    factor_locations = [
        (base_dir or ".", F.lit(name)) for base_dir, _, name in path_parts
    ]
    return _publish_products(
        _create_single_pair(spark, size), factor_locations, product_path
    )


def multiply_cells(cells: DataFrame, product_path: str) -> DataFrame:
    """Multiply matrix pairs given in coordinate (COO) format with a ``side`` column, and publish the products.

    Inputs may be sparse. The result contains a cell only if both factors of at least one of its terms are present.
    All other cells are written as 0 in the output files.
    """
    factors = cells.filter(F.col("side").isin("a", "b"))
    products = materialize_as_table(
        multiply(factors.filter("side = 'a'"), factors.filter("side = 'b'")), "products"
    )
    with publish_version(cells.sparkSession, product_path) as output_dir:
        write_matrices(
            products,
            matrix_sizes(factors).withColumn("path", _path(F.lit("product"))),
            output_dir,
        )
    return products


def _publish_products(
    sizes: DataFrame, factor_locations: list[tuple[str, Column]], product_path: str
) -> DataFrame:
    """Compute and publish the products. ``factor_locations`` holds the left and right (directory, relative path)."""
    spark = sizes.sparkSession
    relative_path = _path(F.lit("product"))
    block_size = choose_block_size(spark, sizes.agg(F.max("size")).first()[0] or 1)

    def read_factor(base_dir: str, factor_path: Column) -> ScratchTable:
        return ScratchTable(
            read_patches(sizes.withColumn("path", factor_path), base_dir, block_size),
            "factor",
        )

    start_time = time.perf_counter()
    left, right = run_concurrently(
        spark, *[partial(read_factor, *location) for location in factor_locations]
    )
    read_end = time.perf_counter()
    products = ScratchTable(
        multiply_patches(left.rows, right.rows, block_size, rows_per_part), "product"
    )
    multiply_end = time.perf_counter()
    with publish_version(spark, product_path) as output_dir:
        write_patches(products.rows.withColumn("path", relative_path), output_dir)
    durations = (
        read_end - start_time,
        multiply_end - read_end,
        time.perf_counter() - multiply_end,
    )
    log.info(
        "Reading took %.2f s, multiplying %.2f s and writing %.2f s; see %s.",
        *durations,
        output_dir
    )
    for table in (left, right, products):
        table.release()
    return read_matrices(sizes.withColumn("path", relative_path), output_dir)


def _create_single_pair(spark: SparkSession, size: int) -> DataFrame:
    return create_local_dataframe(spark, [(1, size)], "pair_id bigint, size int")


def _path(name: Column) -> Column:
    return F.concat_ws("/", F.col("pair_id").cast("string"), name)
