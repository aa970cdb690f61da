"""Helpers for loading Parquet tables and lookup lists and for creating small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from a folder containing one ``NAME.parquet`` file or directory per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_lookup_list(lookup_df: DataFrame, list_name: str) -> DataFrame:
    """Return the entries for ``list_name`` from the combined lookup table."""
    return lookup_df.where(F.col("list_name") == list_name).drop("list_name")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of parameters or fitted values via Arrow, so reading it needs no Spark task."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
