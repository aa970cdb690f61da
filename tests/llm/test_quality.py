"""Tests for quality metrics and the calibrated quality classifier."""

import random

import numpy as np
import pytest

from tablework.llm import queries, sql
from tablework.llm.quality import assess_quality, train_quality_model
from tablework.sources.tables import load_table
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import assert_matches_sql, collect_dicts, collect_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_metrics_match_reference_sql(spark, tables):
    result = queries.quality_verdicts(spark, tables)
    assert_matches_sql(
        result.drop("kept", "quality_probability"), sql.QUALITY_METRICS, tables
    )
    assert (
        result.filter(
            "kept <> (not base_failed and quality_probability >= 0.5)"
        ).count()
        == 0
    )


def test_held_out_documents_are_classified(spark, tables):
    docs = load_table(spark, tables, "documents").dropna()
    labels = load_table(spark, tables, "labels").dropna()
    model = train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    rows = collect_dicts(
        assess_quality(docs, model).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    assert (
        np.mean([row["quality_probability"] >= 0.5 for row in rows if row["quality"]])
        > 0.98
    )
    assert (
        np.mean(
            [row["quality_probability"] < 0.5 for row in rows if not row["quality"]]
        )
        > 0.7
    )
    assert not any(row["kept"] for row in rows if not row["quality"])


def test_probabilities_are_calibrated_under_label_noise(frame):
    rng = random.Random(0)
    texts = [
        generate_text(doc_id, 60).upper() if doc_id % 2 else generate_text(doc_id, 60)
        for doc_id in range(2_200)
    ]
    labels = [
        (doc_id, int(rng.random() < (0.2 if doc_id % 2 else 0.9)))
        for doc_id in range(2_000)
    ]
    docs = frame(enumerate(texts), DOCUMENT_SCHEMA)
    model = train_quality_model(docs, frame(labels, LABEL_SCHEMA))
    rows = collect_dicts(assess_quality(docs.filter("doc_id >= 2000"), model), "doc_id")
    probs = np.array([row["quality_probability"] for row in rows])
    assert [probs[::2].mean(), probs[1::2].mean()] == pytest.approx([0.9, 0.2], abs=0.1)


def test_edge_case_rows_without_labels(frame):
    model = train_quality_model(
        frame([], DOCUMENT_SCHEMA), frame([(None, 1), (1, None)], LABEL_SCHEMA)
    )
    min_length_text = " ".join(map(str, range(50)))
    rows = [
        (1, None),
        (2, ""),
        (3, "é# b\n\n \né# b\n \né# b"),
        (4, "x " * 500_000),
        (None, min_length_text),
        (None, min_length_text),
    ]
    docs = frame(
        [(*row, "own", "own") for row in rows],
        f"{DOCUMENT_SCHEMA}, packed string, kept string",
    )
    assert collect_tuples(assess_quality(docs, model).drop("text")) == [
        (1, "own", False, 0, 0, 0, 0, 0, 0.5, True),
        (2, "own", False, 0, 0, 0, 0, 0, 0.5, True),
        (3, "own", False, 6, 9, 3, 2, 6, 0.5, True),
        (4, "own", False, 500_000, 500_000, 0, 0, 500_000, 0.5, True),
        *[(None, "own", True, 50, 90, 0, 0, 0, 0.5, False)] * 2,
    ]
    assert collect_tuples(assess_quality(frame([], DOCUMENT_SCHEMA), model)) == []
