"""Encode texts as multiple distinct sampled segmentations for subword regularisation, and decode piece ids."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.frames import (
    text_or_empty,
    unique_column_name,
    with_batch_columns,
    with_struct_fields,
)
from tablework.llm.pieces.lattice import NO_EDGE, Lattice
from tablework.llm.pieces.search import PerturbedSearch
from tablework.llm.pieces.vocabulary import Vocabulary

_SAMPLE_FIELDS = {
    "sample": "int",
    "piece_ids": "array<int>",
    "log_probability": "double",
    "log_inclusion": "double",
    "round_trip": "boolean",
}


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample ``samples`` segmentations of each row's full text without replacement, returning one row per sample.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``. Adds or
    overwrites the columns ``sample`` (zero-based draw order), ``piece_ids``, ``log_probability``, ``log_inclusion``
    and ``round_trip`` (whether the ids decode to the original text).
    ``log_inclusion`` is the log inclusion probability, conditional on the highest unsampled score. Weighting samples
    by ``exp(log_probability - log_inclusion)`` gives an unbiased estimate of any expectation over all segmentations.

    Random draws depend only on the seed and the row id, so retries and duplicate rows produce the same samples; a null
    id is treated like any other. A text with fewer than ``samples`` segmentations returns all of them, and a null or
    empty text has one empty segmentation. Texts are never truncated; within an unbroken word, a piece boundary is
    forced at least every 4,096 bytes. Requires no shuffle.
    """
    if samples < 1:
        raise ValueError(f"At least one sample must be drawn, not {samples}.")
    samples_column = unique_column_name(docs, "drawn")
    schema = f"{samples_column} array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _SAMPLE_FIELDS.items())}>>"
    inputs = [text_or_empty(text_column), F.xxhash64(F.lit(seed), id_column)]
    sampled = with_batch_columns(
        docs, inputs, partial(_sample_batch, vocabulary, samples, alpha), schema
    )
    return with_struct_fields(
        sampled, F.explode_outer(samples_column), list(_SAMPLE_FIELDS)
    ).drop(samples_column)


def decode_pieces(
    rows: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "piece_ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's piece ids into ``text_column``.

    A null list decodes to null and an empty list to an empty string. Control ids are skipped, null and unknown ids
    decode to the model's unknown marker, and invalid UTF-8 bytes become the Unicode replacement character.
    """

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(id_lists).cast(pa.binary())

    text = F.make_valid_utf8(decode_ids(ids_column).cast("string"))
    return rows.withColumn(text_column, F.when(F.col(ids_column).isNotNull(), text))


def _sample_batch(
    vocabulary: Vocabulary, samples: int, alpha: float, texts: pa.Array, seeds: pa.Array
) -> list:
    prefixed = pc.if_else(
        pc.equal(texts, ""),
        texts,
        pc.utf8_replace_slice(texts, 0, 0, vocabulary.prefix),
    )
    lattice = Lattice(vocabulary, prefixed, alpha)
    spans = list(map(slice, lattice.text_offsets, lattice.text_offsets[1:]))
    rngs = [np.random.default_rng(seed % 2**64) for seed in seeds.to_pylist()]
    draws = np.empty((samples, lattice.text_offsets[-1]), np.float32)
    for span, rng in zip(spans, rngs):
        draws[:, span] = rng.random((samples, span.stop - span.start), np.float32)
    paths = np.stack([lattice.sample_path(row) for row in draws])

    id_lists, scores, counts = [], [], []
    for span, rng in zip(spans, rngs):
        sample_scores = PerturbedSearch(
            lattice, paths[:, span], draws[:, span], rng
        ).run()
        id_lists += [
            lattice.piece[path.compress(path != NO_EDGE)]
            for path in paths[: len(sample_scores), span]
        ]
        scores += sample_scores
        counts.append(len(sample_scores))

    piece_ids = arrays.list_array(
        np.concatenate(id_lists), arrays.counts_to_offsets(list(map(len, id_lists)))
    )
    round_trip = pc.equal(
        vocabulary.spell(piece_ids),
        texts.take(arrays.row_indices(counts)).cast(pa.large_binary()),
    )
    fields = [
        arrays.concat_ranges(0, counts).astype(np.int32),
        piece_ids,
        *np.array(scores).T,
        round_trip,
    ]
    return [
        arrays.list_array(
            pa.StructArray.from_arrays(fields, list(_SAMPLE_FIELDS)),
            arrays.counts_to_offsets(counts),
        )
    ]
