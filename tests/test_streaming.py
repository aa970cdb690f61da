from concurrent.futures import ThreadPoolExecutor
from queue import Queue

from tablework.streaming.replay import replay
from tablework.streaming.runner import AVAILABLE_NOW, for_each_batch
from tests.support import collect_tuples

TIMEOUT_SECONDS = 120


def test_replay_delivers_all_rows_in_interleaved_batches(spark, tmp_path):
    batches = []
    stream_df = replay(
        spark.range(300, numPartitions=1), f"{tmp_path}/landing", batches=3
    )
    for_each_batch(
        stream_df,
        lambda df: batches.append(collect_tuples(df)),
        f"{tmp_path}/progress",
        AVAILABLE_NOW,
    )
    assert len(batches) == 3 and sorted(
        row for batch in batches for row in batch
    ) == list(zip(range(300)))
    assert all(batch[0] < (50,) and batch[-1] > (250,) for batch in batches)


def test_processing_time_trigger_reads_new_files_and_skips_empty_batches(
    spark, land, tmp_path
):
    batch_queue = Queue()
    stream_df = land([(1,)], "n int")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            for_each_batch,
            stream_df,
            lambda df: batch_queue.put(collect_tuples(df)),
            f"{tmp_path}/at",
            1,
        )
        try:
            assert batch_queue.get(timeout=TIMEOUT_SECONDS) == [(1,)]
            land([], "n int")
            land([(2,)], "n int")
            assert batch_queue.get(timeout=TIMEOUT_SECONDS) == [(2,)]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result()
