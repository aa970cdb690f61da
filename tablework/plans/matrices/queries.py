"""Matrix queries over a directory containing the ``matrix_cells`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators import matrices
from tablework.plans.matrices.jobs import generate_pairs
from tablework.session import scratch_folder
from tablework.sources.tables import load_table


def transpose(spark: SparkSession, tables: str) -> DataFrame:
    """Transpose all matrices."""
    return matrices.transpose(load_table(spark, tables, "matrix_cells"))


def random_generation(spark: SparkSession, tables: str) -> DataFrame:
    """Generate random matrix pairs matching the stored sizes, write them as binary files and return their cells."""
    sizes = matrices.matrix_sizes(load_table(spark, tables, "matrix_cells"))
    return generate_pairs(sizes, scratch_folder(spark, "random-matrices"))
