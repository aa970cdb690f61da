"""Tests for stratified sharding."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from tablework.llm import queries
from tablework.llm.sharding import assign_shards, write_shards
from tablework.sources.tables import load_table
from tests.support import collect_dicts, collect_tuples

SCHEMA = "doc_id bigint, source string"


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_are_stratified_regardless_of_partitioning(frame, as_if_large):
    sources = ["hot"] * 1_400 + ["warm"] * 490 + [None] * 73 + ["rare"] * 7
    docs = frame(enumerate(sources), SCHEMA)
    rows = collect_dicts(assign_shards(docs, 7), "doc_id")
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row["shard"], row["source"]) for row in rows)
    assert all(
        abs(counts[shard, source] - size / 7) <= 2
        for shard in range(7)
        for source, size in Counter(sources).items()
    )
    assert collect_dicts(assign_shards(docs.repartition(5), 7), "doc_id") == rows
    assert (
        sum(
            reseeded == original
            for reseeded, original in zip(
                collect_dicts(assign_shards(docs, 7, seed=1), "doc_id"), rows
            )
        )
        < 20
    )


def test_small_sources_are_spread_across_shards_and_files_are_sorted_by_slot(
    frame, tmp_path, as_if_large
):
    docs = frame(enumerate(["hot"] * 800 + [f"single {i}" for i in range(200)]), SCHEMA)
    output_dir = write_shards(assign_shards(docs, 4), str(tmp_path))
    for shard in range(4):
        files = sorted(Path(output_dir, f"shard={shard}").glob("*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(250))
        assert 30 <= sum(row["source"] != "hot" for row in rows) <= 70


def test_edge_case_rows(frame):
    rows = [
        (None, None, "x" * 10**6, "own", "own"),
        *[(1, "a", None, "own", "own")] * 2,
    ]
    sharded_rows = collect_dicts(
        assign_shards(
            frame(rows, f"{SCHEMA}, row string, place string, shard string"), 5
        )
    )
    assert_balanced_and_contiguous(sharded_rows, 5)
    assert [row["place"] for row in sharded_rows] == ["own"] * 3
    assert collect_tuples(assign_shards(frame([], SCHEMA), 5)) == []


def test_query_reports_size_and_checksum_for_every_document(spark, tables):
    rows = collect_dicts(queries.shard_assignment(spark, tables), "doc_id")
    texts = [
        (doc["text"] or "").encode()
        for doc in collect_dicts(load_table(spark, tables, "documents"), "doc_id")
    ]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]
    assert_balanced_and_contiguous(rows, 40)
