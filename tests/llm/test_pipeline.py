"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tablework.llm import stages
from tablework.llm.pieces.encoding import decode_pieces
from tablework.llm.pieces.vocabulary import Vocabulary
from tablework.sources.tables import load_table
from tests.llm.corpus import generate_text
from tests.support import collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS_SCHEMA = (
    "row string, kept string, n_words string, epoch string, key string, `a.b` string"
)


def test_each_stage_processes_previous_stage_output(spark, tables, monkeypatch):
    inputs = []

    def capture_input(stage):
        return lambda session, docs, folder: inputs.append(docs) or stage(
            session, docs, folder
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, tables)
    assert all(
        docs.dtypes == load_table(spark, tables, "documents").dtypes for docs in inputs
    )
    raw, filtered, deduplicated, stripped, mixed = map(collect_tuples, inputs)

    assert set(deduplicated) < set(filtered) < set(raw) and len(
        deduplicated
    ) > 0.6 * len(raw)
    assert min(len(row[1].split()) for row in filtered) >= 50 and len(
        {row[1] for row in deduplicated}
    ) == len(deduplicated)
    window_counts = Counter(
        window
        for row in stripped
        for window in zip(*[row[1].split()[offset:] for offset in range(35)])
    )
    assert max(window_counts.values()) == 1 and 0 < len(
        set(stripped) - set(deduplicated)
    ) < 0.2 * len(stripped)
    assert all(len(row[1]) == row[4] for row in set(stripped) - set(deduplicated))
    assert set(mixed) < set(stripped) and set(Counter(mixed).values()) == {1, 2}
    assert collect_tuples(
        decode_pieces(encoded, Vocabulary()).select("doc_id", "text")
    ) == sorted(row[:2] for row in mixed * 2)


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (stages.filter_by_quality, [3, None, None]),
        (stages.remove_near_duplicates, [1, 3, None]),
        (stages.strip_repeated_passages, [1, 2, 3]),
        (stages.mix_to_target_weights, [3, None, None, None, None]),
    ],
)
def test_stages_preserve_schema_and_values_of_edge_case_rows(
    spark, frame, tmp_path, stage, kept_ids
):
    frame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "src0", 0),
        (3, generate_text(1, 50_000), "en", "src0", 1),
    ]
    rows = [
        (*row, *["own"] * 6)
        for row in rows + [(None, generate_text(2, 60), None, None, None)] * 2
    ]
    docs = frame(rows, f"{SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}")
    result = stage(spark, docs, str(tmp_path))
    rows_by_id = {row[0]: row for row in rows}
    assert result.dtypes == docs.dtypes and collect_tuples(result) == [
        rows_by_id[doc_id] for doc_id in kept_ids
    ]


def test_empty_corpus(spark, frame, tmp_path):
    frame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
