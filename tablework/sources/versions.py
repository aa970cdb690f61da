"""Versioned outputs that are replaced atomically on each run.

Each run writes a new folder (``v0000001``, ``v0000002``, ...) under the output path and marks it as published
once it is complete. Readers use the latest published version, so they never see partial output, and a failed
job leaves the previous version in place. Concurrent writers to the same output path are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablework.sources.filesystem import HadoopPath

_VERSION_PATTERN = re.compile(r"v(\d+)")
_PUBLISHED_MARKER = "_PUBLISHED"


def _list_version_numbers(spark: SparkSession, root: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, HadoopPath(spark, root).child_names())
    return sorted(int(match[1]) for match in matches if match)


def _version_folder(root: str, version: int) -> str:
    return f"{root}/v{version:07d}"


def _is_published(spark: SparkSession, folder: str) -> bool:
    return HadoopPath(spark, f"{folder}/{_PUBLISHED_MARKER}").exists()


@contextmanager
def publish_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the next version folder under ``root`` and publish it if the block exits without an exception."""
    version = max(_list_version_numbers(spark, root), default=0) + 1
    folder = _version_folder(root, version)
    yield folder
    HadoopPath(spark, f"{folder}/{_PUBLISHED_MARKER}").write_json({"version": version})


def get_latest_version(spark: SparkSession, root: str) -> str | None:
    """Return the folder of the latest published version, or ``None`` if nothing has been published."""
    folders = (
        _version_folder(root, version)
        for version in reversed(_list_version_numbers(spark, root))
    )
    return next((folder for folder in folders if _is_published(spark, folder)), None)


def require_version(spark: SparkSession, root: str, description: str) -> str:
    """Return ``root`` if it is itself a published version, otherwise the latest published version under it.

    Raises ``FileNotFoundError`` if there is none, using ``description`` to identify the missing output.
    """
    folder = root if _is_published(spark, root) else get_latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(
            f"There is no {description} at {root}; run the job that writes it first."
        )
    return folder


def publish_parquet(
    df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as Snappy-compressed Parquet and return a DataFrame backed by the written files."""
    with publish_version(df.sparkSession, root) as folder:
        write_parquet(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def write_parquet(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet to a new folder, rebalancing on any partition columns to colocate rows and split large partitions."""
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(folder, compression="snappy")


def read_published(
    spark: SparkSession, root: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the latest version written by :func:`publish_parquet`."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(require_version(spark, root, "published table"))
