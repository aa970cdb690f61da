"""A toxicity classifier trained to be invariant to the identity group that a sentence mentions.

A passage's log-odds are an intercept plus the weights of its terms: lowercased words and prefix stems, which match
across inflections. A text's score is the maximum over its passages, and weights are sparse and non-negative, so a
long text neither accumulates scattered ambiguous words nor dilutes a toxic passage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import logistic, sum_or_zero
from tablework.llm import arrays
from tablework.llm.fitting import SparseRows, sample_labelled_docs, log_loss, minimise
from tablework.llm.frames import intermediate_tables, text_or_empty, with_batch_columns
from tablework.llm.identities import IDENTITY_TERMS, IdentityTermSwapper
from tablework.llm.words import span_hashes, split_words
from tablework.operators.blocks import cached_blocks

DEFAULT_THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6, 7)
# A passage is any two adjacent blocks of words. Term frequency is capped at two per block.
_BLOCK_WORDS = 100
_MAX_MENTIONS = 2
_WORD_BYTE_MASK = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Latin-1 and general punctuation, treated as word separators just like ASCII punctuation.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
# Critical value of the likelihood-ratio statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
# Even tiny differences are significant in a large sample, so also require this toxic to non-toxic frequency ratio.
_MIN_FREQUENCY_RATIO = 2
_INTERCEPT_RIDGE = 0.01
_ROWS_PER_TASK = 5_000


class ToxicityModel(NamedTuple):
    """The hashed vocabulary terms, their weights, and the log-odds of a text that contains none of them."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return logistic(
            _Mentions.in_texts(texts, self.terms).worst_passages(self.weights)[0]
            + self.intercept
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 30_000,
    max_terms: int = 20_000,
    swap_penalty: float = 20.0,
    l1_penalty: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, using counterfactual logit pairing.

    Spark counts the sample's terms and selects up to ``max_terms`` most strongly associated with the label. Each
    sampled sentence containing an identity term is paired with its identity-swapped version. The loss is the documents'
    cross-entropy, plus ``l1_penalty`` times the sum of the weights, plus ``swap_penalty`` times the log-cosh of half of
    each pair's logit difference. This keeps identity terms from gaining weight just because toxic texts often use them.

    Rows with a null ID or label are excluded from training. Without toxic examples, no text is classified as toxic.
    """
    with intermediate_tables() as persist:
        sample = persist(
            sample_labelled_docs(
                docs, labels, label_column, max_rows, seed, id_column, text_column
            ),
            "labelled",
        )
        terms = _select_toxic_terms(sample, max_terms)
        swap_diffs = _counterfactual_differences(
            sample, terms, IdentityTermSwapper(identity_terms)
        ).toArrow()
        num_tasks = max(math.ceil(sample.count() / _ROWS_PER_TASK), 1)
        with cached_blocks(
            sample.repartition(num_tasks), partial(_labelled_mentions, terms)
        ) as blocks:
            return ToxicityModel(
                terms,
                *_fit(blocks.sum, swap_diffs, len(terms), swap_penalty, l1_penalty),
            )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with these names are overwritten. Scoring reads only the text, never truncates it, and needs no
    shuffle. Null and empty texts score the same as a non-toxic text; identical texts get identical scores.
    """
    text = text_or_empty(text_column)
    scored = with_batch_columns(
        docs, [text], lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


class _Mentions(NamedTuple):
    """Sparse counts of vocabulary terms per block. Entries for text ``t`` start at ``offsets[t]``."""

    offsets: np.ndarray
    block: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def in_texts(cls, texts: pa.Array, terms: np.ndarray) -> "_Mentions":
        text_idx, positions, hashes = _terms(texts)
        term_idx = (
            pc.index_in(pa.array(hashes), pa.array(terms)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(term_idx >= 0)
        shape = (
            len(texts),
            positions.max(initial=0) // _BLOCK_WORDS + 1,
            max(len(terms), 1),
        )
        flat_idx = np.ravel_multi_index(
            (text_idx[matches], positions[matches] // _BLOCK_WORDS, term_idx[matches]),
            shape,
        )
        unique_idx, counts = np.unique_counts(flat_idx)
        text_idx, block_idx, term_idx = np.unravel_index(unique_idx, shape)
        return cls(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            block_idx,
            term_idx,
            np.minimum(counts, _MAX_MENTIONS),
        )

    def texts(self) -> np.ndarray:
        return arrays.row_indices(np.diff(self.offsets))

    def worst_passages(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score and a mask of the entries in that passage."""
        text_idx = self.texts()
        passage_counts = np.ones(len(self.offsets) - 1, np.int64)
        np.maximum.at(passage_counts, text_idx, self.block + 2)
        bounds = arrays.counts_to_offsets(passage_counts)
        passage_idx = bounds[text_idx] + self.block
        contributions = weights[self.term] * self.count
        scores = np.bincount(passage_idx, contributions, bounds[-1]) + np.bincount(
            passage_idx + 1, contributions, bounds[-1]
        )
        max_scores = np.maximum.reduceat(scores, bounds[:-1])
        tied_idx = np.flatnonzero(scores == np.repeat(max_scores, passage_counts))
        argmax_idx = tied_idx[np.searchsorted(tied_idx, bounds[:-1])][text_idx]
        return max_scores, (passage_idx == argmax_idx) | (passage_idx + 1 == argmax_idx)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word position within that text, and hash of every word and stem."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _WORD_BYTE_MASK,
    )
    index_arrays = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for stem_bytes in _STEM_BYTES:
        index_arrays.append(np.flatnonzero(words.ends - words.starts >= stem_bytes))
        starts = words.starts[index_arrays[-1]]
        hashes.append(~span_hashes(words.data, starts, starts + stem_bytes))
    word_idx = np.concatenate(index_arrays)
    text_idx = arrays.row_indices(words.counts)[word_idx]
    return (
        text_idx,
        word_idx - words.first[text_idx],
        np.concatenate(hashes).view(np.int64),
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms that are significantly more frequent in toxic documents, using a G-test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.size_bounded_batches(
            batches, "text", 4 * arrays.BATCH_BYTES
        ):
            text_idx, _, hashes = _terms(batch["text"])
            unique_hashes, term_idx = np.unique(hashes, return_inverse=True)
            flat_idx = np.sort(term_idx * len(batch) + text_idx)
            term_idx, text_idx = np.divmod(
                flat_idx[arrays.is_run_start(flat_idx)], len(batch)
            )
            toxic_counts = np.bincount(
                term_idx, batch["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": unique_hashes,
                    "docs": np.bincount(term_idx),
                    "toxic": toxic_counts,
                }
            )

    def log_lik(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    total_docs, total_toxic = map(
        F.lit, sample.agg(F.count("*"), sum_or_zero("label")).first()
    )
    counts = sample.mapInArrow(
        count_doc_frequencies, "term bigint, docs bigint, toxic bigint"
    )
    num_docs = F.sum("docs")
    num_toxic = F.sum("toxic")
    gain = (
        log_lik(num_toxic, num_docs)
        + log_lik(total_toxic - num_toxic, total_docs - num_docs)
        - log_lik(total_toxic, total_docs)
    )
    exceeds_min_ratio = (
        num_toxic * (total_docs - total_toxic)
        > _MIN_FREQUENCY_RATIO * (num_docs - num_toxic) * total_toxic
    )
    g_stats = counts.groupBy("term").agg(
        F.when(exceeds_min_ratio, 2 * gain).alias("evidence")
    )
    top_terms = (
        g_stats.filter(F.col("evidence") >= _G_TEST_CRITICAL_VALUE)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy()


def _counterfactual_differences(
    sample: DataFrame, terms: np.ndarray, swapper: IdentityTermSwapper
) -> DataFrame:
    """Return the distinct term-count differences between sentences and their swapped versions, each with a ``count``."""
    num_terms = max(len(terms), 1)

    def compute_differences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.size_bounded_batches(batches, "text"):
            identity_texts = batch["text"].filter(
                pc.match_substring_regex(
                    batch["text"], swapper.pattern, ignore_case=True
                )
            )
            if pairs := [
                pair
                for text in identity_texts.to_pylist()
                for pair in swapper.sentence_pairs(text)
            ]:
                original, swapped = (
                    _Mentions.in_texts(pa.array(sentences), terms)
                    for sentences in zip(*pairs)
                )
                flat_idx = np.concatenate(
                    [
                        mentions.texts() * num_terms + mentions.term
                        for mentions in (original, swapped)
                    ]
                )
                unique_idx, inverse = np.unique(flat_idx, return_inverse=True)
                deltas = np.bincount(
                    inverse, np.append(original.count, -swapped.count)
                ).astype(np.int64)
                pair_idx, term_idx = np.divmod(unique_idx[deltas != 0], num_terms)
                offsets = np.searchsorted(pair_idx, np.arange(len(pairs) + 1))
                list_arrays = [
                    arrays.list_array(values, offsets)
                    for values in (term_idx, deltas[deltas != 0])
                ]
                yield pa.record_batch(list_arrays, ["columns", "values"])

    differences = sample.mapInArrow(
        compute_differences, "columns array<bigint>, values array<bigint>"
    )
    return differences.groupBy("columns", "values").count()


def _labelled_mentions(terms: np.ndarray, rows: pa.Table) -> list[tuple]:
    batches = arrays.size_bounded_batches(
        rows.to_batches(), "text", 4 * arrays.BATCH_BYTES
    )
    return [
        (*_Mentions.in_texts(batch["text"], terms), batch["label"].to_numpy())
        for batch in batches
    ]


def _document_loss(
    weights: np.ndarray, intercept: float, parts: list[tuple]
) -> np.ndarray:
    """Return the cross-entropy of labelled texts, followed by its gradient with respect to the intercept and weights."""
    loss_and_grad = np.zeros(2 + len(weights))
    for *mention_fields, labels in parts:
        mentions = _Mentions(*mention_fields)
        max_scores, in_max_passage = mentions.worst_passages(weights)
        losses, logit_grads = log_loss(max_scores + intercept, labels)
        loss_and_grad[:2] += losses.sum(), logit_grads.sum()
        loss_and_grad[2:] += np.bincount(
            mentions.term,
            logit_grads[mentions.texts()] * mentions.count * in_max_passage,
            len(weights),
        )
    return loss_and_grad


def _fit(
    sum_over_sample: Callable,
    swap_diffs: pa.Table,
    num_terms: int,
    swap_penalty: float,
    l1_penalty: float,
) -> tuple:
    """Fit the model. Weights are squared parameters, which keeps them non-negative and makes the L1 penalty smooth."""
    diff_matrix = SparseRows.of(swap_diffs)
    pair_weights = swap_penalty * swap_diffs["count"].to_numpy()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        intercept = parameters[0]
        sqrt_weights = parameters[1:]
        weights = sqrt_weights**2
        # Add one non-toxic pseudo-example with no terms to determine the intercept when there are no labels.
        loss_and_grad = np.append(
            log_loss(intercept, 0), np.full(num_terms, l1_penalty)
        )
        loss_and_grad += sum_over_sample(partial(_document_loss, weights, intercept))
        pair_losses, pair_grads = log_loss(diff_matrix.times(weights), 0.5)
        weight_grads = loss_and_grad[2:] + diff_matrix.transposed_times(
            pair_weights * pair_grads, num_terms
        )
        penalties = (
            pair_weights @ (pair_losses - np.log(2))
            + l1_penalty * weights.sum()
            + _INTERCEPT_RIDGE / 2 * intercept**2
        )
        return loss_and_grad[0] + penalties, np.append(
            loss_and_grad[1] + _INTERCEPT_RIDGE * intercept,
            2 * sqrt_weights * weight_grads,
        )

    parameters = minimise(
        objective, np.append(-1.0, np.full(num_terms, 0.1)), tolerance=1e-5
    )
    return parameters[1:] ** 2, float(parameters[0])
