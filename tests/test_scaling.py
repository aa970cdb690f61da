"""Tests for query plan and job properties that only matter on a cluster, such as skew handling and fault tolerance."""

import re

import pytest
from pyspark.sql import functions as F

from tablework.models import boosting
from tablework.operators.blocks import numeric_blocks
from tablework.operators.cycles import find_deadlocks
from tablework.operators.ordering import with_row_number
from tablework.plans.crops import queries as crops
from tablework.plans.documents import inverted_index
from tablework.plans.documents import queries as documents
from tablework.plans.gym import queries as gym
from tablework.plans.ledger import queries as ledger
from tablework.plans.ledger.reports import lookup_transactions
from tablework.plans.ledger.waits import build_wait_for_graph
from tablework.plans.matrices import queries as matrices
from tablework.plans.retail.order_lines import build_order_lines
from tablework.plans.weather import ingest
from tablework.plans.weather import queries as weather
from tablework.plans.xray.manifest import build_manifest
from tablework.sources.file_stores import TableStore
from tablework.sources.named_files import ExecutorFolder
from tablework.sources.tables import load_table
from tests.support import collect_tuples


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, unread",
    [
        (weather.monthly_trends, "surface_pressure"),
        (ledger.top_categories, "description"),
        (crops.area_code_resolution, "amount"),
    ],
)
def test_scans_prune_unused_columns(spark, tables, plan_of, query, unread):
    schemas = re.findall("ReadSchema: (.*)", plan_of(query(spark, tables)))
    assert schemas and not any(unread in schema for schema in schemas)


def test_filters_are_pushed_down_to_scan(spark, tables, plan_of):
    assert "EqualTo(request_kind,get)" in plan_of(ledger.owned_lookup(spark, tables))


@pytest.mark.parametrize(
    "query", [matrices.transpose, gym.split_and_folds, gym.random_sample]
)
def test_query_plan_has_no_shuffle(spark, tables, plan_of, query):
    assert count_shuffles(plan_of(query(spark, tables))) == 0


def test_trailing_window_scans_once_and_reuses_exchange(spark, tables, plan_of):
    curated_df = ingest.with_trailing_features(
        ingest.clean_readings(weather.load_archive(spark, tables))
    )
    curated_df.toArrow()
    final_plan = plan_of(curated_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_postings_use_one_shuffle_and_no_python_udfs(spark, tables, plan_of):
    postings_df = inverted_index.build_document_postings(
        documents.load_documents(spark, tables), documents.load_stop_list(spark, tables)
    )
    assert count_shuffles(plan_of(postings_df)) == 1 and "Python" not in plan_of(
        postings_df
    )


@pytest.mark.parametrize("query", [weather.recent_readings, ledger.top_categories])
def test_window_group_limit_is_applied_before_shuffle(spark, tables, plan_of, query):
    assert re.search(r"row_number\(\), (100|3), Partial", plan_of(query(spark, tables)))


def make_skewed_df(spark, key_col: str):
    """Build a DataFrame with a sequential ``id`` where about a third of the rows share one ``key_col`` value."""
    skewed_key = F.when(F.xxhash64("id") % 3 == 0, 1).otherwise(F.col("id"))
    return spark.range(90_000, numPartitions=8).withColumn(key_col, skewed_key)


def test_retail_join_splits_skewed_order_key(spark, tables, splits_a_hot_key):
    filler_columns = dict.fromkeys(
        ["l_linenumber", "l_quantity", "l_extendedprice"], F.col("id")
    )
    lineitem_df = make_skewed_df(spark, "l_orderkey").withColumns(
        {**filler_columns, "l_suppkey": F.col("id") % 100}
    )
    dimension_dfs = [
        load_table(spark, tables, name) for name in ("orders", "supplier", "nation")
    ]
    assert splits_a_hot_key(lambda: build_order_lines(lineitem_df, *dimension_dfs))


def test_deadlock_detection_splits_skewed_target_node(spark, splits_a_hot_key):
    assert splits_a_hot_key(
        lambda: find_deadlocks(make_skewed_df(spark, "whom"), "id", "whom")
    )


@pytest.mark.parametrize(
    "job, kind", [(lookup_transactions, "get"), (build_wait_for_graph, "update")]
)
def test_ledger_joins_split_skewed_transaction_id(
    spark, tables, splits_a_hot_key, job, kind
):
    user_id = F.col("transaction_id" if kind == "get" else "id")
    columns = {
        "request_id": F.xxhash64("id"),
        "request_kind": F.lit(kind),
        "user_id": user_id,
    }
    requests_df = make_skewed_df(spark, "transaction_id").withColumns(columns)
    assert splits_a_hot_key(
        lambda: job(load_table(spark, tables, "ledger_transactions"), requests_df)
    )


def test_manifest_splits_skewed_patient_id(spark, splits_a_hot_key):
    image_name = F.xxhash64("id").cast("string")
    entries_df = make_skewed_df(spark, "patient_id").withColumns(
        {"image_index": image_name, "finding_labels": F.lit("Mass")}
    )
    files_df = entries_df.select(
        F.lit("source/a/train_val_list.txt"), image_name.cast("binary")
    ).toDF("file_path", "file_bytes")
    assert splits_a_hot_key(lambda: build_manifest(entries_df, TableStore(files_df)))


def test_cached_blocks_are_recomputed_after_executor_loss(spark, lose_executor):
    with numeric_blocks(spark.range(50_000), ["id"]) as blocks:
        for step in range(1, 27):
            blocks.update(lambda block: block + 1)
            if step in (1, 10, 21, 25):
                lose_executor()
            assert blocks.sum(lambda block: block.sum()) == sum(
                range(step, 50_000 + step)
            )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_stable_after_executor_loss(spark, lose_executor):
    numbered_df = with_row_number(spark.range(30_000), "n", [F.desc("id")])
    lose_executor()
    assert collect_tuples(numbered_df.select(F.col("id") + F.col("n")).distinct()) == [
        (30_000,)
    ]


def test_failed_write_leaves_no_partial_file(tmp_path):
    def failing_chunks():
        yield b"first half"
        raise OSError("lost")

    folder = ExecutorFolder(f"file:{tmp_path}")
    with pytest.raises(OSError, match="lost"):
        folder.write("picture.png", failing_chunks())
    assert not (tmp_path / "picture.png").exists()
    folder.write("picture.png", [b"first half", b", second half"])
    assert folder.read("picture.png") == b"first half, second half"


def test_boosting_does_not_reapply_trees_at_each_depth(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_with_tree = boosting._with_tree

    def with_tree_spy(*args):
        call_count.add(1)
        return original_with_tree(*args)

    monkeypatch.setattr(boosting, "_with_tree", with_tree_spy)
    train_df = spark.range(500).selectExpr(
        "id", "id % 97 as x", "int(id % 97 % 3 = 0) as y"
    )
    boosting.BoostedTrees.fit(
        train_df,
        ["x"],
        "y",
        ["id"],
        boosting.BoostingParams(trees=2, depth=6, classify=True),
    )
    # The first tree is applied once before fitting the second, then both are applied to compute the final error.
    assert call_count.value == 3


def test_derived_blocks_are_recomputed_after_executor_loss(spark, lose_executor):
    with numeric_blocks(spark.range(50_000), ["id"]) as blocks, blocks.derived(
        lambda block: 2 * block
    ) as doubled:
        for _ in range(2):
            assert doubled.sum(lambda block: block.sum()) == 2 * sum(range(50_000))
            lose_executor()
