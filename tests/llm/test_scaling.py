"""Tests for distributed behaviour of the corpus operators: skew, executor loss, query plans and cleanup."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablework.llm.frames import intermediate_tables
from tablework.llm.mixing import MixtureLevel, Mixture, mix_sources
from tablework.llm.near_duplicates.classes import near_duplicate_classes
from tablework.llm.pieces.encoding import sample_segmentations
from tablework.llm.pieces.vocabulary import Vocabulary
from tablework.llm.sharding import assign_shards
from tablework.llm.substrings import remove_repeated_passages
from tablework.llm.warc.archives import Archive, write_archive
from tablework.sources.tables import load_table
from tests.support import collect_tuples


@pytest.fixture
def a_third_copies(spark):
    """Return a skewed DataFrame of 12,000 short texts, 4,000 of which are identical."""
    text = F.sha2(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string"), 256
    )
    return spark.range(12_000, numPartitions=8).select(
        F.xxhash64("id").alias("doc_id"), text.alias("text")
    )


def test_class_assignment_splits_skewed_duplicate_group(
    a_third_copies, splits_a_hot_key
):
    classes = near_duplicate_classes(a_third_copies)
    assert splits_a_hot_key(lambda: classes)
    assert collect_tuples(classes.groupBy("class_size").count()) == [
        (1, 8_000),
        (4_000, 4_000),
    ]


def test_archive_write_splits_skewed_payload_group_across_tasks(
    spark, a_third_copies, splits_a_hot_key, tmp_path
):
    pages = a_third_copies.toDF("page_id", "html").withColumn(
        "url", F.lit("https://example.org")
    )
    assert splits_a_hot_key(
        lambda: write_archive(pages, str(tmp_path), revisit_bytes=1).index()
    )
    assert (
        max(
            count
            for _, count in collect_tuples(
                Archive(spark, str(tmp_path)).index().groupBy("file").count()
            )
        )
        < 600
    )


def test_passage_removal_is_unchanged_after_executor_loss(
    a_third_copies, lose_executor
):
    result = remove_repeated_passages(a_third_copies, window=1)
    lose_executor()
    assert collect_tuples(result.groupBy("n_removed").count()) == [
        (0, 8_000),
        (1, 4_000),
    ]


def test_mixing_and_encoding_do_not_shuffle_the_texts(spark, tables, plan_of):
    mixed = mix_sources(
        load_table(spark, tables, "documents"),
        Mixture([MixtureLevel("lang")], budget_share=0.5),
        "n_chars",
    )
    assert not re.search(
        r"\) Exchange", plan_of(sample_segmentations(mixed, Vocabulary()))
    )


def test_sharding_uses_no_python_udfs(a_third_copies, plan_of):
    assert not re.search(
        "Python|Pandas|Arrow", plan_of(assign_shards(a_third_copies, 3, "text"))
    )


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    with intermediate_tables() as materialize:
        files = [
            Path(name.removeprefix("file:"))
            for name in materialize(spark.range(3), "numbers").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
