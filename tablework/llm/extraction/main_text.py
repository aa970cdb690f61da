"""Train a main-text extraction model on labelled pages and apply it to arbitrary HTML."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm import arrays
from tablework.llm.extraction.features import (
    FEATURE_COUNT,
    Forest,
    group_nodes_by_depth,
)
from tablework.llm.extraction.tree_model import Trees, content_marginals, fit_weights
from tablework.llm.frames import text_or_empty, with_batch_columns
from tablework.operators.sampling import sample_rows

BLOCK_SEPARATOR = "\n\n"


class ExtractionModel(NamedTuple):
    """Trained weights for the parent-child potentials of the tree CRF."""

    weights: np.ndarray

    def main_texts(self, pages: pa.Array) -> list[str]:
        """Return each page's main text by concatenating the blocks with a content probability above 0.5."""
        forest = Forest(pages.to_pylist())
        marginals = content_marginals(
            Trees(forest.parent, forest.levels, forest.features()), self.weights
        )
        content_nodes = np.flatnonzero((marginals > 0.5) & (forest.chars > 0))
        nodes_by_page = np.split(
            content_nodes, np.searchsorted(content_nodes, forest.roots[1:])
        )
        return [
            BLOCK_SEPARATOR.join([forest.texts[node] for node in nodes.tolist()])
            for nodes in nodes_by_page
        ]


def train_extraction_model(
    labelled_pages: DataFrame,
    max_pages: int = 2_000,
    l2_penalty: float = 0.3,
    seed: int = 0,
    html_column: str = "html",
    label_column: str = "main_text",
) -> ExtractionModel:
    """Fit the model on up to ``max_pages`` pages, each labelled with its main text (one block per line).

    Parsing and node labelling run on the executors. Rows with null HTML or a null label are dropped, and
    ``ValueError`` is raised if no rows remain.
    """
    valid_df = labelled_pages.dropna(subset=[html_column, label_column])
    pages = valid_df.select(
        text_or_empty(html_column).alias("html"),
        text_or_empty(label_column).alias("main_text"),
    )
    num_partitions = pages.sparkSession.sparkContext.defaultParallelism
    sample_df = sample_rows(pages, pages.columns, max_pages, seed).repartition(
        num_partitions
    )
    schema = "parent array<bigint>, features array<smallint>, label array<bigint>"
    train_df = with_batch_columns(
        sample_df, [F.col("html"), F.col("main_text")], _label_nodes, schema
    )
    nodes = (
        train_df.select(
            F.xxhash64("html").alias("order"), "parent", "features", "label"
        )
        .toArrow()
        .sort_by("order")
    )
    if not len(nodes):
        raise ValueError("There are no labelled pages to learn from.")

    deltas, features, labels = (
        arrays.flatten_lists(nodes[name])[0].to_numpy()
        for name in nodes.column_names[1:]
    )
    parent = np.where(deltas > 0, np.arange(len(labels)) - deltas, -1)
    trees = Trees(
        parent,
        group_nodes_by_depth(parent),
        np.asfortranarray(features.reshape(len(labels), -1), np.intp),
    )
    return ExtractionModel(fit_weights(trees, labels, FEATURE_COUNT, l2_penalty))


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (the content blocks in document order, separated by blank lines) and its length ``n_chars``.

    Existing columns with these names are overwritten. Within a block, character references are decoded and whitespace,
    including line breaks, is collapsed to one space. Null pages, empty pages and pages without content yield an empty
    string. Pages are parsed in full, even if long, deeply nested or malformed. Each row is processed independently,
    so duplicates are preserved and there is no shuffle.
    """
    html = text_or_empty(html_column)
    extracted_df = with_batch_columns(
        pages, [html], lambda batch: [model.main_texts(batch)], "text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _label_nodes(pages: pa.Array, main_texts: pa.Array) -> list[pa.Array]:
    """Return per-page lists of parent deltas (node index minus parent index), node features and node labels.

    Blocks that match the main text are labelled as content, as are their ancestors up to the lowest common ancestor.
    """
    forest = Forest(pages.to_pylist())
    targets = [
        {" ".join(line.split()) for line in text.split("\n")}
        for text in main_texts.to_pylist()
    ]
    is_target = np.array(
        [text in targets[page] for page, text in zip(forest.page, forest.texts)]
    ) & (forest.chars > 0)
    counts = forest.subtree_sums(is_target)
    labels = counts > 0
    labels[
        forest.parent[
            (counts == forest.of_page(counts)) & (forest.parent >= 0) & ~is_target
        ]
    ] = False

    features = forest.features()
    offsets = np.append(forest.roots, len(labels))
    deltas = np.where(forest.parent < 0, 0, np.arange(len(labels)) - forest.parent)
    return [
        arrays.list_array(deltas, offsets),
        arrays.list_array(features.ravel(), offsets * features.shape[1]),
        arrays.list_array(labels.astype(np.int64), offsets),
    ]
