"""Exact similarity search for texts that share too much boilerplate for sketches to distinguish them.

By the pigeonhole principle, ``d`` edits cannot affect all ``d + 1`` disjoint segments of a text, so a similar text
contains one of them unchanged at nearly the same position. Each text therefore looks up its ``d + 1`` segments that are
rarest in other clusters. For most texts these segments occur nowhere else, so no candidate pairs are generated.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.frames import Materializer, materialize
from tablework.llm.near_duplicates.alignment import (
    PHRASE_WORDS,
    MAX_PHRASES_PER_SHARED_PHRASE,
    max_edit_distance,
)
from tablework.llm.words import rolling_hashes, split_words, salt_hashes_by_text

# Longer segments are more selective, but a mostly boilerplate text only has enough unique segments if they are short.
SEGMENT_WORDS = (1, 2, PHRASE_WORDS)

# One row per text and distinct word n-gram, with its first and last start positions and the number of times it occurs
# among the text's non-overlapping segments of that width. ``word_bits`` is a 64-bit signature in which each word sets
# one bit, and ``distinct_grams`` is the text's number of distinct n-grams of that width.
_NGRAM_SCHEMA = (
    "gram bigint, width bigint, first_place bigint, last_place bigint, segments bigint, "
    "node bigint, root bigint, n_words bigint, word_bits bigint, distinct_grams bigint"
)


def find_cross_class_candidates(
    texts: DataFrame, similarity: float, materializer: Materializer = materialize
) -> DataFrame:
    """Return candidate (``node``, ``other``) pairs, including every similar pair of texts with different roots.

    ``texts`` must have ``node``, ``root`` and ``text`` columns. The texts containing an n-gram are joined in two
    groups, the cluster of a randomly chosen text and all the rest, to avoid a self-join within a large cluster.
    """
    candidates = materializer(
        texts.join(_find_mostly_unique_nodes(texts), "node", "anti"), "contenders"
    )
    shared_ngrams = materializer(
        _find_shared_ngrams(candidates, materializer), "shared-grams"
    )
    join_groups = F.explode(
        F.when(F.col("is_usual"), F.lit([False])).otherwise(F.lit([False, True]))
    )
    lookups = materializer(
        _select_rarest_segments(shared_ngrams, similarity).withColumn(
            "is_usual", join_groups
        ),
        "segments",
    )
    matches = shared_ngrams.alias("shorter").join(
        lookups.alias("longer").hint("merge"), ["gram", "is_usual"]
    )
    pairs = matches.filter(_is_candidate_pair(similarity)).select(
        "shorter.node", F.col("longer.node").alias("other")
    )
    return pairs.distinct()


def _extract_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    return texts.select("node", "root", "text").mapInArrow(
        partial(_word_ngram_batches, widths), _NGRAM_SCHEMA
    )


def _find_shared_ngrams(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Return cross-cluster n-grams with their document frequency (``cost``) and a sampled-cluster flag (``is_usual``)."""
    ngrams = _extract_ngrams(texts, SEGMENT_WORDS)
    ngram_stats = ngrams.groupBy("gram").agg(
        F.count("*").alias("cost"),
        F.min_by("root", F.xxhash64("node")).alias("usual_root"),
        (F.min("root") < F.max("root")).alias("crosses"),
    )
    costs = materializer(ngram_stats.filter("crosses").drop("crosses"), "gram-costs")
    shared_ngrams = ngrams.join(costs.hint("merge"), "gram")
    return shared_ngrams.withColumn(
        "is_usual", F.col("root") == F.col("usual_root")
    ).drop("usual_root")


def _find_mostly_unique_nodes(texts: DataFrame) -> DataFrame:
    """Return nodes with too many unique trigrams to match any other text. Requires no join."""
    node_aggs = [F.min(name).alias(name) for name in ("node", "distinct_grams")]
    trigrams = (
        _extract_ngrams(texts, [PHRASE_WORDS])
        .groupBy("gram")
        .agg(F.count("*").alias("holders"), *node_aggs)
    )
    unique_counts = (
        trigrams.filter("holders = 1").groupBy("node", "distinct_grams").count()
    )
    return unique_counts.filter(
        f"{MAX_PHRASES_PER_SHARED_PHRASE} * (distinct_grams - count) < distinct_grams"
    )


def _is_candidate_pair(similarity: float) -> Column:
    """Build a predicate for cross-cluster pairs that pass the length, segment position and word set filters."""
    length_diff = F.expr("longer.n_words - shorter.n_words")
    forward_shift = F.expr("longer.first_place - shorter.last_place") - length_diff
    excess_shift = F.greatest(
        forward_shift, F.expr("shorter.first_place - longer.last_place"), F.lit(0)
    )
    removed_words = F.expr("bit_count(longer.word_bits & ~shorter.word_bits)")
    added_words = F.expr("bit_count(shorter.word_bits & ~longer.word_bits)")
    min_edits = F.greatest(
        length_diff + 2 * excess_shift, length_diff + added_words, removed_words
    )
    within_edit_limit = min_edits <= max_edit_distance(
        F.col("longer.n_words"), similarity
    )
    return (
        F.expr("longer.root <> shorter.root") & (length_diff >= 0) & within_edit_limit
    )


def _word_ngram_batches(
    widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.size_bounded_batches(batches, "text"):
        words = split_words(batch["text"])
        tokens = words.hashes()
        word_bits = np.zeros(len(batch), np.uint64)
        np.bitwise_or.at(
            word_bits, arrays.row_indices(words.counts), 1 << (tokens & 63)
        )
        for width in widths:
            starts, counts = words.windows(width)
            ngrams = rolling_hashes(tokens, starts, width)
            positions = arrays.concat_ranges(0, counts)
            _, first_idx, inverse = np.unique(
                salt_hashes_by_text(ngrams, counts),
                return_index=True,
                return_inverse=True,
            )
            text_idx = arrays.row_indices(counts)[first_idx]
            last_positions = positions[first_idx]
            np.maximum.at(last_positions, inverse, positions)
            yield pa.record_batch(
                {
                    "gram": ngrams[first_idx].view(np.int64),
                    "width": np.full(len(first_idx), width),
                    "first_place": positions[first_idx],
                    "last_place": last_positions,
                    "segments": np.bincount(
                        inverse[positions % width == 0], minlength=len(first_idx)
                    ),
                    "node": batch["node"].take(text_idx),
                    "root": batch["root"].take(text_idx),
                    "n_words": words.counts[text_idx],
                    "word_bits": word_bits[text_idx].view(np.int64),
                    "distinct_grams": np.bincount(text_idx)[text_idx],
                }
            )


def _select_rarest_segments(shared_ngrams: DataFrame, similarity: float) -> DataFrame:
    """Select the segments to look up for each text, using the width with the lowest total document frequency.

    Segments that occur in no other cluster count towards the required number but need no lookup. A text is skipped
    entirely if all other clusters combined contain too few of its trigrams.
    """
    num_required = max_edit_distance(F.col("n_words"), similarity) + 1
    entry = F.struct("cost", "gram", "first_place", "last_place", "is_usual")
    entries = F.when(
        F.col("segments") > 0, F.array_repeat(entry, F.col("segments").cast("int"))
    )
    sorted_segments = [
        F.sort_array(
            F.flatten(F.collect_list(F.when(F.col("width") == width, entries)))
        )
        for width in SEGMENT_WORDS
    ]
    text_keys = ["node", "root", "n_words", "word_bits"]
    num_trigrams = F.when(F.col("width") == PHRASE_WORDS, F.col("distinct_grams"))
    has_min_overlap = (
        MAX_PHRASES_PER_SHARED_PHRASE * F.count(num_trigrams) >= F.max(num_trigrams)
    ) | (F.col("n_words") < PHRASE_WORDS)
    per_text = (
        shared_ngrams.groupBy(text_keys)
        .agg(
            F.array(*sorted_segments).alias("by_width"), has_min_overlap.alias("enough")
        )
        .filter("enough")
    )

    def plan_lookups(width_idx: int, width: int) -> Column:
        segments = F.col("by_width")[width_idx]
        num_available = F.expr(f"n_words div {width}")
        lookups = F.slice(
            segments,
            1,
            F.greatest(num_required - num_available + F.size(segments), F.lit(0)).cast(
                "int"
            ),
        )
        cost = F.aggregate(
            lookups["cost"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        return F.when(
            num_available >= num_required,
            F.struct(cost.alias("cost"), lookups.alias("lookups")),
        )

    cheapest_plan = F.least(
        *[
            plan_lookups(width_idx, width)
            for width_idx, width in enumerate(SEGMENT_WORDS)
        ]
    )
    return (
        per_text.select(*text_keys, F.inline(cheapest_plan["lookups"]))
        .drop("cost")
        .distinct()
    )
