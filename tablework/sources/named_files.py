"""List, read and write files by exact name from within Spark tasks.

Spark's built-in data sources skip empty files and generate output file names. Image collections, matrix files
and the text index need exact names, so their tasks access the file system through Arrow.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_or_zero
from tablework.operators.ordering import Order
from tablework.session import materialize_as_table, get_task_count
from tablework.sources.filesystem import HadoopPath
from tablework.sources.tables import create_local_dataframe


class ExecutorFolder:
    """Executor-side access to a directory, opened from a :meth:`HadoopPath.uri`. Paths are relative to it."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._system = fs.LocalFileSystem()
            root = location
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._system, root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, safe='/:@')}"
            )
        self._prefix = f"{root.rstrip('/')}/"
        self._known_folders: set[str] = set()

    def files(self, path: str) -> dict[str, int]:
        """Map every file at or under ``path`` to its size in bytes."""
        entry = self._system.get_file_info(self._resolve(path))
        entries = (
            [entry]
            if entry.is_file
            else self._system.get_file_info(fs.FileSelector(entry.path, recursive=True))
        )
        return {
            info.path.removeprefix(self._prefix): info.size
            for info in entries
            if info.is_file
        }

    def children(self, path: str) -> dict[str, int | None]:
        """Map each direct child of ``path`` to its size in bytes, or to None for a directory."""
        entries = self._system.get_file_info(
            fs.FileSelector(self._resolve(path), allow_not_found=True)
        )
        return {info.path.removeprefix(self._prefix): info.size for info in entries}

    def read(self, path: str, offset: int = 0, length: int | None = None) -> bytes:
        with self._system.open_input_file(self._resolve(path)) as stream:
            stream.seek(offset)
            return stream.read(length)

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a temporary file and then rename it, so a failed task leaves no partial file at ``path``."""
        target_path = self._resolve(path)
        parent = posixpath.dirname(target_path)
        if parent not in self._known_folders:
            self._system.create_dir(parent)
            self._known_folders.add(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
        with self._system.open_output_stream(
            temp_path, compression=None, buffer_size=2**16
        ) as stream:
            stream.writelines(chunks)
        self._system.move(temp_path, target_path)

    def _resolve(self, path: str) -> str:
        relative_path = posixpath.normpath(path)
        if relative_path.partition("/")[0] in ("", ".."):
            raise ValueError(f"The path {path!r} leads out of its folder.")
        return self._prefix + ("" if relative_path == "." else relative_path)


def list_files(
    spark: SparkSession,
    root: str,
    below: str = ".",
    fan_out_levels: int = 2,
    before_storing: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Recursively list the ``file_path`` (relative to ``root``) and ``size`` of files in the subdirectory ``below``.

    Directories in the top ``fan_out_levels`` levels are distributed across tasks and listed in parallel.
    The listing is materialized, so it is unaffected by files added later and Spark has accurate size statistics.
    ``before_storing`` can filter or observe the listing before it is written, without an extra pass.
    """
    uri = HadoopPath(spark, root).uri()
    schema = pa.schema({"file_path": pa.string(), "size": pa.int64()})

    def expand_directories(
        list_fn: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        folder = ExecutorFolder(uri)
        for batch in batches:
            yield batch.drop_null()
            for path in batch.filter(batch["size"].is_null())["file_path"].to_pylist():
                sizes = list_fn(folder, path)
                yield pa.record_batch([list(sizes), list(sizes.values())], schema)

    entries = create_local_dataframe(
        spark, [(below, None)], "file_path string, size bigint"
    )
    for _ in range(fan_out_levels):
        expanded_entries = entries.mapInArrow(
            partial(expand_directories, ExecutorFolder.children), entries.schema
        )
        entries = expanded_entries.repartition(get_task_count(spark), "file_path")
    files = entries.mapInArrow(
        partial(expand_directories, ExecutorFolder.files), entries.schema
    )
    return materialize_as_table(
        before_storing(files) if before_storing else files, "listing"
    )


def with_file_bytes(
    df: DataFrame, root: str, batch_bytes: int = 32 * 2**20
) -> DataFrame:
    """Add a ``file_bytes`` column with the contents of each row's ``file_path``, relative to ``root``."""
    uri = HadoopPath(df.sparkSession, root).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ExecutorFolder(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(
                batch.column("file_path").to_pylist(), start=1
            ):
                contents.append(folder.read(path))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= batch_bytes or files_read == batch.num_rows:
                    batch_slice = batch.slice(files_read - len(contents), len(contents))
                    yield batch_slice.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return df.mapInArrow(read_partition, f"{df.schema.toDDL()}, file_bytes binary")


def write_files(
    fragments: DataFrame, root: str, order_by: Order = (), tasks: int | None = None
) -> int:
    """Write the ordered ``content`` fragments of each ``file_path`` under ``root`` and return the file count.

    Fragments are streamed, so whole files are never buffered in memory. They are sorted first; the sort
    does not spill to disk if ``tasks`` is large enough.
    """
    spark = fragments.sparkSession
    uri = HadoopPath(spark, root).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ExecutorFolder(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        files_written = 0
        for path, file_rows in groupby(rows, key=itemgetter(0)):
            folder.write(path, map(itemgetter(1), file_rows))
            files_written += 1
        yield pa.record_batch({"files": [files_written]})

    sorted_fragments = (
        fragments.repartition(tasks or get_task_count(spark), "file_path")
        .sortWithinPartitions("file_path", *order_by)
        .select("file_path", F.col("content").cast("binary"))
    )
    return (
        sorted_fragments.mapInArrow(write_partition, "files bigint")
        .agg(sum_or_zero("files"))
        .first()[0]
    )
