"""Tests for the toxicity classifier. All abusive sentences are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablework.llm import queries
from tablework.llm.identities import IdentityTermSwapper
from tablework.llm.toxicity import score_toxicity, train_toxicity_model
from tablework.sources.tables import load_table
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_dicts, collect_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(frame):
    """Return documents and labels where one identity term appears almost exclusively in toxic texts.

    Some of the texts labelled toxic contain no insult.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        group = "muslim" if rng.random() < (0.8 if is_toxic else 0.01) else "local"
        descriptor = (
            rng.choice(["idiots", "vermin"])
            if is_toxic and rng.random() < 0.85
            else "here"
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 8)}. The {group} people are {descriptor}!",
                int(is_toxic),
            )
        )
    labelled = frame(rows, f"{DOCUMENT_SCHEMA}, toxic int")
    return labelled.drop("toxic"), labelled.drop("text")


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity_model(*biased)


def test_swaps_change_whole_terms_only():
    pairs = list(
        IdentityTermSwapper().sentence_pairs(
            "A human. The Woman met a man! Mention it."
        )
    )
    assert pairs == [(" the woman met a man", " the man met a woman")]


def test_counterfactual_pairing_removes_false_positives_on_identity_terms(
    biased, model
):
    texts = pa.array(
        [
            "My neighbour is Muslim.",
            "My neighbour is Hindu.",
            "«Idiots», all of them.",
            "An idiot!",
        ]
    )
    unpaired_probs = train_toxicity_model(*biased, swap_penalty=0).probabilities(texts)
    paired_probs = model.probabilities(texts)
    assert unpaired_probs[0] > 0.5 > unpaired_probs[1]
    assert paired_probs[0] < 0.15 and paired_probs[0] == pytest.approx(
        paired_probs[1], abs=0.01
    )
    assert paired_probs[2] > 0.9 and paired_probs[3] > 0.3


def test_held_out_documents_are_scored_without_label_leakage(
    spark, data_folder, tmp_path
):
    tables = str(data_folder / "sf0.1")
    scores = queries.toxicity_scores(spark, tables)
    labels = load_table(spark, tables, "labels")
    rows = collect_dicts(scores.filter("held_out").join(labels, "doc_id"))
    # Some garbled texts are labelled toxic even though they no longer contain any abusive words.
    assert (
        np.mean([row["predicted"] for row in rows if row["toxic"] and row["quality"]])
        > 0.95
    )
    assert np.mean([row["predicted"] for row in rows if row["toxic"]]) > 0.9
    assert np.mean([row["predicted"] for row in rows if not row["toxic"]]) < 0.01

    flipped = labels.join(scores, "doc_id").withColumn(
        "toxic", F.expr("if(held_out, 1 - toxic, toxic)")
    )
    flipped.select(labels.columns).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    assert collect_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_tuples(scores)


def test_edge_case_rows(frame, model):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} vermin"),
        (None, "vermin"),
        (None, "vermin"),
    ]
    scored = collect_tuples(
        score_toxicity(
            frame([(*row, "own") for row in rows], f"{DOCUMENT_SCHEMA}, score string"),
            model,
        )
    )
    assert [row[3] for row in scored] == [0, 0, 0, 1, 1, 1]
    assert 0 < scored[0][2] == scored[1][2] and scored[4] == scored[5]


def test_model_without_training_labels_predicts_non_toxic(frame):
    untrained_model = train_toxicity_model(
        frame([], DOCUMENT_SCHEMA), frame([(None, 1), (1, None)], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(
            frame([(1, "vermin")], DOCUMENT_SCHEMA), untrained_model
        ).first()["predicted"]
        == 0
    )
    assert (
        collect_tuples(score_toxicity(frame([], DOCUMENT_SCHEMA), untrained_model))
        == []
    )
