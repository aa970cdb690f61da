"""Read text files of any size as numbered lines. Lines are terminated by LF, CR or CRLF."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_or_zero
from tablework.session import materialize_as_table, get_task_count
from tablework.sources.filesystem import HadoopPath
from tablework.sources.named_files import ExecutorFolder, list_files

SPLIT_BYTES = 8 * 2**20
LINE_END = "\r\n|\r|\n"

# Non-data files that jobs write alongside their output: success markers, checksums and temporary files.
_MARKER_FILE_PATTERN = (
    r"(^|/)(_SUCCESS|_PUBLISHED|_temporary/.*|\.[^/]*\.(crc|unfinished))\z"
)
_LOOK_AHEAD_BYTES = 2**16


def split_lines(
    df: DataFrame, text_col: str = "text", line_end: str = LINE_END
) -> DataFrame:
    """Explode a text column into one row per line, replacing it with ``line_no`` (1-based) and ``line``.

    A trailing terminator does not add an empty line. Null or empty text produces no rows.
    """
    other_cols = [name for name in df.columns if name != text_col]
    parts = F.col("_pieces")
    lines = F.slice(
        parts, 1, F.size(parts) - (F.element_at(parts, -1) == "").cast("int")
    )
    return (
        df.select(*other_cols, F.split(text_col, line_end).alias("_pieces"))
        .select(*other_cols, F.posexplode(lines))
        .select(
            *other_cols,
            (F.col("pos").cast("long") + 1).alias("line_no"),
            F.col("col").alias("line"),
        )
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the UTF-8 files under ``folder`` as rows of ``file_name``, ``line_no`` and ``line``."""
    return read_split_lines(
        plan_file_splits(list_text_files(spark, folder), split_bytes), folder
    )


def list_text_files(
    spark: SparkSession, folder: str, observation: Observation | None = None
) -> DataFrame:
    """List the ``file_path`` and ``size`` of every file under ``folder``, excluding only job marker files.

    ``observation`` records the ``total`` and ``largest`` file size during listing; both are 0 if there are no files.
    """
    if not HadoopPath(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder of text files at {folder}.")

    def filter_and_observe(listing_df: DataFrame) -> DataFrame:
        df = listing_df.filter(~F.col("file_path").rlike(_MARKER_FILE_PATTERN))
        total = sum_or_zero("size")
        largest = F.coalesce(F.max("size"), F.lit(0))
        return (
            df.observe(observation, total.alias("total"), largest.alias("largest"))
            if observation
            else df
        )

    return list_files(spark, folder, before_storing=filter_and_observe)


def plan_file_splits(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return one row per file split, with its ``start`` and ``end`` byte offsets."""
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    )
    splits_df = files_df.filter("size > 0").withColumn("start", start_offsets)
    return splits_df.withColumn("end", F.least(F.col("start") + split_bytes, "size"))


def add_split_text(
    splits_df: DataFrame, folder: str, line_end: str = LINE_END
) -> DataFrame:
    """Add a ``text`` column containing the complete, unmodified lines that start within each split."""
    spark = splits_df.sparkSession
    uri = HadoopPath(spark, folder).uri()
    terminator = re.compile(line_end.encode())

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ExecutorFolder(uri)
        for batch in batches:
            texts, buffered_bytes = [], 0
            for num_read, split in enumerate(batch.to_pylist(), start=1):
                path, size = split["file_path"], split["size"]
                start, end = (
                    _find_line_start(reader, path, size, split[key], terminator)
                    for key in ("start", "end")
                )
                texts.append(reader.read(path, start, end - start))
                buffered_bytes += end - start
                if buffered_bytes >= SPLIT_BYTES or num_read == batch.num_rows:
                    yield batch.slice(num_read - len(texts), len(texts)).append_column(
                        "text", pa.array(texts, pa.binary())
                    )
                    texts, buffered_bytes = [], 0

    repartitioned_df = splits_df.repartition(
        get_task_count(spark), "file_path", "start"
    )
    raw_df = repartitioned_df.mapInArrow(
        read_splits, f"{splits_df.schema.toDDL()}, text binary"
    )
    return raw_df.withColumn("text", F.col("text").cast("string"))


def read_split_lines(
    splits_df: DataFrame, folder: str, all_whole: bool = False
) -> DataFrame:
    """Read each split once and return ``file_name``, ``line_no`` and ``line``, then any extra split columns.

    Lines from multi-split files are materialized, and their numbers are offset by the line count of earlier splits.
    Set ``all_whole`` when every file fits in a single split to skip the check for multi-split files.
    """
    extra_cols = splits_df.drop("file_path", "size", "start", "end").columns
    is_whole_file = F.col("end") - F.col("start") == F.col("size")
    lines_df = split_lines(add_split_text(splits_df.filter(is_whole_file), folder))
    if not (all_whole or splits_df.filter(~is_whole_file).isEmpty()):
        multi_split_df = materialize_as_table(
            split_lines(add_split_text(splits_df.filter(~is_whole_file), folder)),
            "lines",
        )
        line_offset = F.sum("count").over(
            Window.partitionBy("file_path").orderBy("start")
        ) - F.col("count")
        offsets_df = (
            multi_split_df.groupBy("file_path", "start")
            .count()
            .select("file_path", "start", line_offset.alias("before"))
        )
        renumbered_df = multi_split_df.join(
            offsets_df, ["file_path", "start"]
        ).withColumn("line_no", F.col("line_no") + F.col("before"))
        lines_df = lines_df.unionByName(renumbered_df.drop("before"))
    return lines_df.select(
        F.col("file_path").alias("file_name"), "line_no", "line", *extra_cols
    )


def _find_line_start(
    reader: ExecutorFolder, path: str, size: int, offset: int, terminator: re.Pattern
) -> int:
    """Return the byte offset of the first line starting at or after ``offset``, or the file size if there is none."""
    while 0 < offset < size:
        # Read one byte past the search window so that a two-byte terminator (CRLF) is matched in full.
        match = terminator.search(reader.read(path, offset - 1, _LOOK_AHEAD_BYTES + 1))
        if match and match.start() < _LOOK_AHEAD_BYTES:
            return offset - 1 + match.end()
        offset += _LOOK_AHEAD_BYTES
    return min(offset, size)
