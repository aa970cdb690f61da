"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Each window of consecutive words gets two independent Rabin-Karp hashes: one assigns it to a bucket, and the other is
its fingerprint within that bucket. The bucket count scales with the corpus, so the collision probability per window
stays at about 1e-13. Each chunk of documents deduplicates its windows before the shuffle and packs them into one row
per bucket, at twelve bytes per window, so even a passage shared by a third of the corpus does not create a hot key.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablework.functions.numbers import sum_or_zero
from tablework.llm import arrays
from tablework.llm.frames import (
    materialize,
    text_or_empty,
    unique_column_name,
    with_batch_columns,
)
from tablework.llm.words import HASH_BASES, rolling_hashes, mix64, split_words
from tablework.session import repartition_small_scan, get_task_count

WINDOW_WORDS = 35

# Above this width, adversarial texts can collide under every polynomial hash modulo 2**64.
_MAX_WINDOW_WORDS = 256

# One packet per chunk holds the chunk's directory: each document's key and first word index, plus a bitmap marking
# the start positions of windows that are duplicated within the chunk.
_DIRECTORY_TYPE = pa.struct(
    {
        "keys": pa.list_(pa.binary()),
        "first_words": pa.list_(pa.int64()),
        "repeats": pa.binary(),
    }
)
_REPLY_SCHEMA = pa.schema(
    {"chunk": pa.binary(), "places": pa.binary(), "directory": _DIRECTORY_TYPE}
)
_PACKET_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("fingerprints", pa.binary()), *_REPLY_SCHEMA]
)
_SPANS_TYPE = "array<struct<start_word: bigint, end_word: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 8 * 2**20,
    bucket_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns all rows, with the remaining text in ``text_column``, plus ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (maximal ranges of removed words, zero-based and end-exclusive). Existing columns with these names
    are overwritten. All occurrences are removed, including the first. Whitespace between retained words is preserved.

    Null texts, empty texts and texts shorter than a window are unchanged. Long texts are never truncated. Duplicate
    rows match each other and are emptied. IDs are only used to distribute rows and may be null or non-unique.

    Each task hashes ``chunk_bytes`` of text at a time and counts the windows of ``bucket_bytes`` of text at a time,
    using about 15x and 5x those sizes in memory. Increase both at terabyte scale so each row still packs many windows.
    """
    if not 1 <= window <= _MAX_WINDOW_WORDS:
        raise ValueError(f"A window has 1 to {_MAX_WINDOW_WORDS} words, not {window}.")
    join_key = _row_key(id_column, text_column)
    text = text_or_empty(text_column)
    spans = _find_repeated_spans(
        docs.select(join_key, text).toDF("key", "text"),
        window,
        chunk_bytes,
        bucket_bytes,
    )

    key_column = unique_column_name(docs, "found_key")
    spans_column = unique_column_name(docs, "found_spans")
    docs_with_spans = (
        docs.join(
            spans.toDF(key_column, spans_column).hint("merge"),
            join_key == F.col(key_column),
            "left",
        )
        .withColumn(
            "removed_spans", F.coalesce(spans_column, F.array().cast(_SPANS_TYPE))
        )
        .drop(key_column, spans_column)
    )
    inputs = [text, F.col("removed_spans"), F.col(text_column).isNull()]
    return with_batch_columns(
        docs_with_spans,
        inputs,
        _remove_spans,
        f"`{text_column}` string, n_words bigint, n_removed bigint",
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the ID and text hash. Rows that share a key have the same text, and so the same spans."""
    return F.unhex(
        F.md5(
            F.concat_ws(":", F.col(id_column).cast("string"), F.xxhash64(text_column))
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, chunk_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return ``key`` and ``spans`` for each text that contains a repeated passage."""
    corpus_bytes = texts.agg(sum_or_zero(F.octet_length("text"))).first()[0]
    num_tasks = get_task_count(texts.sparkSession)
    num_buckets = num_tasks * (corpus_bytes // (num_tasks * bucket_bytes) + 1)

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.size_bounded_batches(batches, "text", chunk_bytes):
            yield _partition_windows(chunk, window, num_buckets)

    def merge_chunk_windows(replies: pa.Table) -> pa.Table:
        return _merge_windows(replies, window)

    # Sort so that a retried task builds the same chunks as the attempt whose packets were already counted.
    packets = (
        repartition_small_scan(texts)
        .sortWithinPartitions("key")
        .mapInArrow(build_packets, from_arrow_schema(_PACKET_SCHEMA))
    )
    partitioned = packets.repartitionById(num_tasks, "bucket")
    replies = partitioned.groupBy("bucket").applyInArrow(
        _find_cross_chunk_duplicates, from_arrow_schema(_REPLY_SCHEMA)
    )
    spans = replies.groupBy("chunk").applyInArrow(
        merge_chunk_windows, f"key binary, spans {_SPANS_TYPE}"
    )
    return materialize(spans.distinct(), "repeated-spans")


def _partition_windows(
    chunk: pa.RecordBatch, window: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack a chunk's distinct windows into one row per bucket, followed by a row with the chunk's directory."""
    words = split_words(chunk["text"])
    tokens, (positions, _) = words.hashes(), words.windows(window)
    fingerprints = rolling_hashes(tokens, positions, window, HASH_BASES[0])
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    positions = positions[order]
    is_first = arrays.is_run_start(fingerprints)
    is_duplicate = np.zeros(len(tokens), bool)
    is_duplicate[positions] = ~(is_first & np.roll(is_first, -1))

    fingerprints = fingerprints[is_first]
    positions = positions[is_first]
    bucket_ids = (
        mix64(rolling_hashes(tokens, positions, window, HASH_BASES[1])) % num_buckets
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(arrays.is_run_start(bucket_ids[order]))
    offsets = np.append(bucket_starts, [len(order)] * 2)

    keys = chunk["key"].to_pylist()
    chunk_id = hashlib.blake2b(b"".join(keys), digest_size=16).digest()
    directory = {
        "keys": keys,
        "first_words": words.first,
        "repeats": np.packbits(is_duplicate).tobytes(),
    }
    return pa.record_batch(
        {
            "bucket": np.append(
                bucket_ids[order[bucket_starts]].astype(np.int64),
                int.from_bytes(chunk_id) % num_buckets,
            ),
            "chunk": pa.repeat(chunk_id, len(bucket_starts) + 1),
            "fingerprints": arrays.binary_array(fingerprints[order], offsets).cast(
                pa.binary()
            ),
            "places": arrays.binary_array(
                positions[order].astype(np.uint32), offsets
            ).cast(pa.binary()),
            "directory": [None] * len(bucket_starts) + [directory],
        },
        _PACKET_SCHEMA,
    )


def _find_cross_chunk_duplicates(packets: pa.Table) -> pa.Table:
    """For each chunk, return the positions of windows that also occur in another chunk."""
    fingerprints, offsets = arrays.flatten_bytes(packets["fingerprints"])
    is_duplicate = arrays.is_duplicated(fingerprints.view(np.uint64))
    positions = arrays.flatten_bytes(packets["places"])[0].view(np.uint32)[is_duplicate]
    counts = arrays.row_sums(is_duplicate, offsets // 8)
    packed_positions = arrays.binary_array(
        positions, arrays.counts_to_offsets(counts)
    ).cast(pa.binary())
    replies = pa.table(
        {
            "chunk": packets["chunk"],
            "places": packed_positions,
            "directory": packets["directory"],
        }
    )
    return replies.filter(pc.or_(pa.array(counts > 0), packets["directory"].is_valid()))


def _merge_windows(replies: pa.Table, window: int) -> pa.Table:
    """Merge a chunk's overlapping or adjacent duplicate windows into per-document spans."""
    directory = replies["directory"].drop_null()[0].as_py()
    doc_offsets = np.array(directory["first_words"])
    is_duplicate = np.unpackbits(np.frombuffer(directory["repeats"], np.uint8))
    is_duplicate[arrays.flatten_bytes(replies["places"])[0].view(np.uint32)] = 1

    positions = np.flatnonzero(is_duplicate)
    doc_idx = np.searchsorted(doc_offsets, positions, "right") - 1
    is_start = arrays.is_run_start(doc_idx) | (np.diff(positions, prepend=0) > window)
    positions -= doc_offsets[doc_idx]
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)] + window],
        ["start_word", "end_word"],
    )
    affected_docs, counts = np.unique(doc_idx[is_start], return_counts=True)
    keys = pa.array(directory["keys"], pa.binary()).take(affected_docs)
    return pa.table(
        {
            "key": keys,
            "spans": arrays.list_array(spans, arrays.counts_to_offsets(counts)),
        }
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array, was_null: pa.Array) -> tuple:
    """Remove each span and its trailing whitespace, plus its leading whitespace if the span ends the text."""
    words = split_words(texts)
    spans, offsets = arrays.flatten_lists(span_lists)
    text_idx = arrays.row_indices(np.diff(offsets))
    start, end = (
        words.first[text_idx] + spans.field(name).to_numpy()
        for name in ("start_word", "end_word")
    )
    at_text_start = start == words.first[text_idx]
    at_text_end = end == words.first[text_idx + 1]
    prev_word_end = np.where(
        at_text_start, words.offsets[text_idx], words.ends[start - 1]
    )
    byte_start = np.where(at_text_end, prev_word_end, words.starts[start])
    byte_end = np.where(
        at_text_end, words.offsets[text_idx + 1], np.append(words.starts, 0)[end]
    )

    segment_lengths = np.diff(
        np.column_stack([byte_start, byte_end]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    retained_offsets = words.offsets - arrays.counts_to_offsets(
        arrays.row_sums(byte_end - byte_start, offsets)
    )
    cleaned_texts = arrays.binary_array(retained_bytes, retained_offsets).cast(
        pa.string()
    )
    return (
        pc.if_else(was_null, None, cleaned_texts),
        words.counts,
        arrays.row_sums(end - start, offsets),
    )
