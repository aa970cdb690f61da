"""File collections backed by either a table of paths and bytes or a directory tree."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import get_task_count
from tablework.sources.named_files import list_files, with_file_bytes
from tablework.sources.text_files import plan_file_splits, split_lines, add_split_text


class FileStore(Protocol):
    """Interface that lets jobs filter files by path before loading their contents."""

    def paths(self) -> DataFrame:
        """Return the ``file_path`` of every file."""

    def with_bytes(
        self, df: DataFrame, deal_by: Column | str = "file_path"
    ) -> DataFrame:
        """Add ``file_bytes`` for each row's ``file_path``, repartitioning by ``deal_by`` for decoding."""

    def lines(self, path_filter: Column) -> DataFrame:
        """Return ``file_path`` and ``line`` for each LF-delimited line in the files matching ``path_filter``."""


@dataclass(frozen=True)
class TableStore:
    """A file store backed by a table with ``file_path`` and ``file_bytes`` columns."""

    files: DataFrame

    def paths(self) -> DataFrame:
        return self.files.select("file_path")

    def with_bytes(
        self, df: DataFrame, deal_by: Column | str = "file_path"
    ) -> DataFrame:
        return self.files.join(df, "file_path").repartition(
            get_task_count(df.sparkSession), deal_by
        )

    def lines(self, path_filter: Column) -> DataFrame:
        text_df = self.files.filter(path_filter).select(
            "file_path", F.col("file_bytes").cast("string").alias("text")
        )
        return split_lines(text_df, line_end="\n").select("file_path", "line")


@dataclass(frozen=True)
class FolderStore:
    """A file store backed by a directory tree. Only paths are shuffled, never file contents."""

    spark: SparkSession
    root: str

    def paths(self) -> DataFrame:
        return list_files(self.spark, self.root).select("file_path")

    def with_bytes(
        self, df: DataFrame, deal_by: Column | str = "file_path"
    ) -> DataFrame:
        return with_file_bytes(
            df.repartition(get_task_count(self.spark), deal_by), self.root
        )

    def lines(self, path_filter: Column) -> DataFrame:
        text_df = add_split_text(
            plan_file_splits(list_files(self.spark, self.root).filter(path_filter)),
            self.root,
            "\n",
        )
        return split_lines(text_df, line_end="\n").select("file_path", "line")


def open_store(spark: SparkSession, path: str) -> FileStore:
    """Return a :class:`TableStore` if ``path`` ends in ``.parquet``, otherwise a :class:`FolderStore`."""
    return (
        TableStore(spark.read.parquet(path))
        if path.endswith(".parquet")
        else FolderStore(spark, path)
    )
