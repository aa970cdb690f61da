"""Spark session setup, shared scratch storage and common execution helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablework.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum total Parquet file size for a table to be broadcast explicitly.
BROADCAST_THRESHOLD_BYTES = 8 * 2**20

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs reuse more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The master and resources are set at submit time."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablework-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class ScratchTable:
    """A DataFrame written as Parquet to a unique path under the checkpoint directory."""

    def __init__(self, rows: DataFrame, prefix: str):
        folder = scratch_folder(rows.sparkSession, prefix)
        rows.write.parquet(folder)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(folder)
        self._location = HadoopPath(rows.sparkSession, folder)

    def size(self) -> int:
        """Return the total size of the table's files in bytes."""
        return self._location.size()

    def release(self) -> None:
        """Delete the table's files. Call this only when the rows will not be read again."""
        self._location.remove()


def materialize_as_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and accurate size statistics downstream."""
    return ScratchTable(rows, prefix).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits across all cores before expensive per-row work.

    A scan that already uses most cores is returned unchanged, so large tables are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, which Spark must not coalesce by data size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def get_task_count_for_workload(
    spark: SparkSession, total_work: float, max_work_per_task: float
) -> int:
    """Like :func:`get_task_count`, but increase the count as needed so each task's workload fits in memory."""
    return max(get_task_count(spark), math.ceil(total_work / max_work_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
