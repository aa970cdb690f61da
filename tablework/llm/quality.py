"""Document quality filtering with fixed rules and a calibrated n-gram classifier."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import logistic, seeded_uniform
from tablework.llm import arrays
from tablework.llm.fitting import SparseRows, sample_labelled_docs, log_loss, minimise
from tablework.llm.frames import intermediate_tables, text_or_empty, with_batch_columns
from tablework.llm.words import (
    Words,
    rolling_hashes,
    span_hashes,
    split_words,
    salt_hashes_by_text,
)

SYMBOLS = b"#*$%&|<>"
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3)

_REPEAT_WINDOW = 3
_CALIBRATION_FRACTION = 0.25
_ROWS_PER_BLOCK = 250
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to be kept. All are independent of the rest of the corpus."""

    least_words: int = 50
    most_repeated_percent: int = 50
    least_probability: float = 0.5


class QualityModel(NamedTuple):
    """Linear model over hashed n-grams that predicts the calibrated log-odds of good quality."""

    weights: np.ndarray
    intercept: float

    def logits(self, words: Words) -> np.ndarray:
        logits = np.full(len(words.counts), self.intercept)
        for indices, counts in _hash_ngrams(words, len(self.weights).bit_length() - 1):
            logits += arrays.row_sums(
                self.weights[indices], arrays.counts_to_offsets(counts), float
            ) / np.maximum(counts, 1)
        return logits


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 5_000,
    hash_bits: int = 18,
    l2_penalty: float = 1e-3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a logistic regression to the relative frequencies of hashed word and character n-grams.

    Up to ``max_rows`` labelled documents are sampled. Executors convert three quarters of them to sparse vectors of
    ``2**hash_bits`` features for training. The rest share no text with the training set and are used for Platt scaling.
    Rows with a null id or label are ignored. If there are no labels, every text gets a probability of 0.5.
    """
    is_calibration = seeded_uniform(seed, "calibration", "text") < _CALIBRATION_FRACTION
    inputs = [F.col("text")]
    with intermediate_tables() as persist:
        sample = persist(
            sample_labelled_docs(
                docs, labels, label_column, max_rows, seed, id_column, text_column
            ),
            "labelled",
        )
        model = _fit_ridge(sample.filter(~is_calibration), hash_bits, l2_penalty)
        scored = with_batch_columns(
            sample.filter(is_calibration),
            inputs,
            lambda texts: [model.logits(split_words(texts))],
            "logit double",
        )
        held_out = scored.select("logit", "label").toArrow()
    slope, intercept = _calibrate(
        held_out["logit"].to_numpy(), held_out["label"].to_numpy()
    )
    return QualityModel(
        (slope * model.weights).astype(np.float32),
        float(slope * model.intercept + intercept),
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add document-level quality metrics and filter flags without a shuffle, replacing columns of the same name.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in :data:`SYMBOLS`);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text;
    * ``quality_probability``: the model's predicted probability;
    * ``base_failed``: the text has too few words or too many repeated words;
    * ``kept``: the text passes both the base rules and the probability threshold.

    Null text is treated as empty: its metrics are 0 and it fails. Thresholds are inclusive. Rows are evaluated
    independently, so duplicates get the same result and other columns have no effect.
    """

    def measure_and_score(texts: pa.Array) -> tuple:
        words = split_words(texts)
        return *_compute_metrics(words), logistic(model.logits(words))

    schema = f"{_METRICS_SCHEMA}, quality_probability double"
    scored = with_batch_columns(
        docs, [text_or_empty(text_column)], measure_and_score, schema
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.most_repeated_percent * F.col("n_words")
    fails_rules = (F.col("n_words") < thresholds.least_words) | is_repetitive
    passes_classifier = F.col("quality_probability") >= thresholds.least_probability
    return scored.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & passes_classifier}
    )


def _compute_metrics(words: Words) -> tuple[np.ndarray, ...]:
    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    word_bytes = arrays.row_sums(words.ends - words.starts, words.first)
    word_chars = word_bytes - count_bytes_per_text(_is_utf8_continuation(words.data))
    symbol_counts = count_bytes_per_text(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    return (
        words.counts,
        word_chars,
        symbol_counts,
        _count_duplicate_lines(words),
        _count_repeated_words(words),
    )


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    counts = np.diff(np.searchsorted(starts, words.offsets))
    _, unique_indices = np.unique(
        salt_hashes_by_text(span_hashes(words.data, starts, ends), counts),
        return_index=True,
    )
    return counts - np.bincount(
        arrays.row_indices(counts)[unique_indices], minlength=len(counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, counts = words.windows(_REPEAT_WINDOW)
    repeated = starts[
        arrays.is_duplicated(
            salt_hashes_by_text(
                rolling_hashes(words.hashes(), starts, _REPEAT_WINDOW), counts
            )
        )
    ]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeated[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return arrays.row_sums(is_covered, words.first)


def _hash_ngrams(
    words: Words, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index of every occurrence in text order, and the count per text."""
    word_hashes = words.hashes()
    for ngram_size in WORD_NGRAM_SIZES:
        starts, counts = words.windows(ngram_size)
        yield (rolling_hashes(word_hashes, starts, ngram_size) >> 64 - hash_bits).view(
            np.int64
        ), counts

    code_points = np.frombuffer(str(words.data, "utf-8").encode("utf-32-le"), np.uint32)
    char_offsets = words.offsets - np.searchsorted(
        np.flatnonzero(_is_utf8_continuation(words.data)), words.offsets
    )
    for ngram_size in CHAR_NGRAM_SIZES:
        hashes = np.full(len(code_points), ngram_size, np.uint32)
        for offset in range(ngram_size):
            hashes = (hashes ^ np.roll(code_points, -offset)) * 0x9E3779B1
        counts = np.maximum(np.diff(char_offsets) - ngram_size + 1, 0)
        partial_starts = arrays.concat_ranges(
            char_offsets[:-1] + counts, np.diff(char_offsets) - counts
        )
        yield np.delete(hashes, partial_starts) >> 32 - hash_bits, counts


def _ngram_frequencies(texts: pa.Array, hash_bits: int) -> list[pa.Array]:
    """Return each text's sparse feature indices and frequencies, normalised within each n-gram type."""
    keys, frequencies = [], []
    for indices, counts in _hash_ngrams(split_words(texts), hash_bits):
        ngram_keys, occurrences = np.unique(
            arrays.row_indices(counts) << hash_bits | indices, return_counts=True
        )
        keys.append(ngram_keys)
        frequencies.append(occurrences / counts[ngram_keys >> hash_bits])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.bincount(inverse, np.concatenate(frequencies)).astype(np.float32)
    offsets = np.searchsorted(unique_keys >> hash_bits, np.arange(len(texts) + 1))
    return [
        arrays.list_array(array, offsets)
        for array in ((unique_keys % 2**hash_bits).astype(np.int32), values)
    ]


def _fit_ridge(sample: DataFrame, hash_bits: int, l2_penalty: float) -> QualityModel:
    """Fit an L2-regularised logistic regression directly on small Arrow batches to limit memory overhead."""
    schema = "columns array<int>, values array<float>"
    examples = with_batch_columns(
        sample,
        [F.col("text")],
        lambda texts: _ngram_frequencies(texts, hash_bits),
        schema,
    )
    batches = (
        examples.select("label", "columns", "values")
        .toArrow()
        .to_batches(_ROWS_PER_BLOCK)
    )
    blocks = [(SparseRows.of(batch), batch["label"].to_numpy()) for batch in batches]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty / 2 * (parameters @ parameters)
        gradient = l2_penalty * parameters
        for features, labels in blocks:
            losses, logit_gradients = log_loss(
                features.times(parameters) + parameters[-1], labels
            )
            loss += losses.sum()
            gradient += features.transposed_times(logit_gradients, len(parameters))
            gradient[-1] += logit_gradients.sum()
        return loss, gradient

    parameters = minimise(objective, np.zeros(2**hash_bits + 1), tolerance=1e-4)
    return QualityModel(parameters[:-1], parameters[-1])


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Return the identity transform if either class is missing."""
    identity = np.array([1.0, 0.0])
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    if not num_positive or not num_negative:
        return identity
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        losses, logit_gradients = log_loss(
            parameters[0] * logits + parameters[1], targets
        )
        return losses.sum(), np.array([logit_gradients @ logits, logit_gradients.sum()])

    return minimise(objective, identity)
