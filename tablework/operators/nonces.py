"""Proof of work: find the smallest nonce that makes a text's SHA-1 digest end with a given byte suffix."""

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import materialize_as_table, get_task_count

RANGE_SIZE = 2**16
_GROWTH_FACTOR = 4
_MATCH_TYPE = pa.struct({"nonce": pa.int64(), "nonce_sha1": pa.string()})


def encode_nonce(nonce: int) -> bytes:
    """Encode a nonce as minimal-length little-endian bytes, with 0 as a single zero byte."""
    return nonce.to_bytes((nonce.bit_length() + 7) // 8 or 1, "little")


def search_nonces(
    texts: DataFrame, key: str, text: str, suffix: bytes, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Return ``text_sha1``, ``nonce`` and ``nonce_sha1`` for each ``key`` with a non-null text.

    The first nonce range is searched without a shuffle. For unsolved texts, exponentially more ranges are then
    searched in parallel across all tasks until every text is solved, so a difficult suffix uses the whole
    cluster rather than one task. Texts are deduplicated for these later rounds.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            find_match = cache(partial(_find_first_match, suffix, range_size))
            matches = list(
                map(
                    find_match,
                    batch["message"].to_pylist(),
                    batch["range_no"].to_pylist(),
                )
            )
            yield batch.drop_columns(["message", "range_no"]).append_column(
                "hit", pa.array(matches, _MATCH_TYPE)
            )

    def search_ranges(ranges: DataFrame) -> DataFrame:
        passthrough_schema = ranges.drop("message", "range_no").schema.toDDL()
        return ranges.mapInArrow(
            search_batches,
            f"{passthrough_schema}, hit struct<nonce: bigint, nonce_sha1: string>",
        )

    message = F.col(text).cast("binary").alias("message")
    messages = texts.select(key, message, F.sha1(text).alias("text_sha1")).dropna()
    first_round = materialize_as_table(
        search_ranges(messages.withColumn("range_no", F.lit(0))), "nonces"
    )
    solved = first_round.dropna(subset=["hit"])
    unsolved = first_round.filter("hit is null").drop("hit")
    next_range, pending = 1, messages.drop(key)
    while not unsolved.isEmpty():
        pending = materialize_as_table(
            pending.join(unsolved, "text_sha1", "semi").distinct(), "unsolved"
        )
        ranges = pending.withColumn(
            "range_no",
            F.explode(
                F.sequence(F.lit(next_range), F.lit(next_range * _GROWTH_FACTOR - 1))
            ),
        )
        matches = search_ranges(
            ranges.repartition(
                get_task_count(texts.sparkSession), "text_sha1", "range_no"
            )
        )
        min_matches = materialize_as_table(
            matches.groupBy("text_sha1").agg(F.min("hit").alias("hit")), "nonces"
        )
        results = materialize_as_table(
            unsolved.join(min_matches, "text_sha1"), "nonces"
        )
        solved = solved.unionByName(results.dropna(subset=["hit"]))
        unsolved = results.filter("hit is null").drop("hit")
        next_range *= _GROWTH_FACTOR
    return solved.select(key, "text_sha1", "hit.*")


def _find_first_match(
    suffix: bytes, range_size: int, message: bytes, range_no: int
) -> tuple[int, str] | None:
    """Return the first matching nonce in the range and its hex digest, or ``None``.

    The message is hashed once and the state reused, whereas Spark's ``sha1`` would rehash it for every nonce.
    """
    prefix_hash = hashlib.sha1(message)
    for nonce in range(range_no * range_size, (range_no + 1) * range_size):
        candidate_hash = prefix_hash.copy()
        candidate_hash.update(encode_nonce(nonce))
        if candidate_hash.digest().endswith(suffix):
            return nonce, candidate_hash.hexdigest()
    return None
