"""Run streaming queries, either indefinitely or until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablework.session import cached

DEFAULT_INTERVAL_SECONDS = 10
AVAILABLE_NOW = 0


def run_stream(
    writer: DataStreamWriter, progress_path: str, interval_seconds: int
) -> None:
    """Trigger a micro-batch every ``interval_seconds``; with :data:`AVAILABLE_NOW`, process available input and stop.

    The query is checkpointed at ``progress_path``, and a new run with the same path resumes from that checkpoint.
    """
    if interval_seconds == AVAILABLE_NOW:
        configured_writer = writer.trigger(availableNow=True)
    else:
        configured_writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    query = configured_writer.option("checkpointLocation", progress_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame], None],
    progress_path: str,
    interval_seconds: int,
    skip_empty: bool = True,
) -> None:
    """Call ``handle`` on each non-empty micro-batch, caching the batch so that multiple writes can reuse it.

    A failed batch stops the query and is retried on the next run, so ``handle`` must be idempotent.
    If ``handle`` already counts rows, set ``skip_empty=False`` to avoid the extra count and receive empty batches too.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            if not skip_empty or batch_df.count():
                handle(batch_df)

    run_stream(
        stream.writeStream.foreachBatch(process_batch), progress_path, interval_seconds
    )
