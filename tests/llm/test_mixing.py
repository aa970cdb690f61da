"""Tests for hierarchical token budget allocation and quota-based sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablework.llm import queries, stages
from tablework.llm.mixing import MixtureLevel, Mixture, mix_sources, plan_quotas
from tablework.sources.tables import load_table
from tests.support import collect_dicts, collect_tuples

SCHEMA = "doc_id bigint, domain string, lang string, source string, tokens bigint"
LEVELS = [
    MixtureLevel("domain", {"web": 1, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 3, "books/en": 1}),
    MixtureLevel("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 10_000,
    ("web", "en", "b"): 100,
    ("web", "de", "a"): 10_000,
    ("books", "en", "c"): 700,
    ("books", "de", "c"): 100,
    ("spam", "en", "d"): 5_000,
}


@pytest.mark.parametrize(
    "budget, epochs, expected",
    [
        pytest.param(
            1_200, 1, [350, 100, 150, 500, 100], id="siblings make up for a shortage"
        ),
        pytest.param(
            2_400, 1, [1_100, 100, 400, 700, 100], id="then the siblings of the parent"
        ),
        pytest.param(
            2_400, 2, [700, 200, 300, 1_000, 200], id="epochs raise the supply"
        ),
        pytest.param(10**15, 1, [10_000, 100, 10_000, 700, 100], id="all there is"),
    ],
)
def test_plan_quotas_allocates_budget_hierarchically(frame, budget, epochs, expected):
    docs_df = frame(
        [(0, *path, tokens) for path, tokens in AVAILABLE_TOKENS.items()], SCHEMA
    )
    quotas = collect_dicts(
        plan_quotas(docs_df, Mixture(LEVELS, budget, most_epochs=epochs), "tokens")
    )
    assert {tuple(row["path"]): row["quota"] for row in quotas} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def test_leaf_quotas_are_filled_in_epoch_and_seeded_hash_order(frame, as_if_large):
    rng = random.Random(0)
    paths = rng.choices(list(AVAILABLE_TOKENS), [60, 4, 15, 8, 8, 5], k=900)
    docs_df = frame(
        [(doc_id, *path, rng.randint(1, 50)) for doc_id, path in enumerate(paths)],
        SCHEMA,
    )
    mixture = Mixture(LEVELS, 17_777, most_epochs=3)
    quotas = {
        tuple(row["path"]): row["quota"]
        for row in collect_dicts(plan_quotas(docs_df, mixture, "tokens"))
    }
    assert sum(quotas.values()) == 17_777

    epochs_df = docs_df.withColumn("epoch", F.expr("explode(sequence(0L, 2L))"))
    expected, sampled_tokens = [], defaultdict(int)
    for row in collect_dicts(
        epochs_df.withColumn("draw", F.xxhash64(F.lit(5), "epoch", "doc_id")),
        "epoch",
        "draw",
    ):
        if sampled_tokens[path := paths[row["doc_id"]]] < quotas.get(path, 0):
            sampled_tokens[path] += row["tokens"]
            expected.append((row["doc_id"], row["epoch"]))
    assert collect_tuples(
        mix_sources(docs_df, mixture, "tokens", seed=5).select("doc_id", "epoch")
    ) == sorted(expected)


def test_mix_sources_handles_edge_cases(frame):
    rows = [
        (1, None, None, None, 10**12),
        (2, "web", "en", "a", None),
        (3, "web", "en", "a", 0),
    ]
    rows += [(None, "web", "en", "a", 5)] * 2
    docs_df = frame(
        [(*row, "own", "own") for row in rows], f"{SCHEMA}, path string, epoch string"
    )
    mixed_df = mix_sources(
        docs_df, Mixture(LEVELS, budget_share=2, most_epochs=2), "tokens"
    )
    assert collect_tuples(mixed_df.select("doc_id", "epoch", "path")) == [
        (doc_id, epoch, "own")
        for doc_id, epoch in [
            (1, 0),
            (1, 1),
            (None, 0),
            (None, 0),
            (None, 1),
            (None, 1),
        ]
    ]
    assert (
        collect_tuples(mix_sources(frame([], SCHEMA), Mixture(LEVELS), "tokens")) == []
    )


def test_source_mixture_matches_budget_and_domain_weights(spark, data_folder):
    tables_path = str(data_folder / "sf0.1")
    tokens_by_domain = Counter()
    for row in collect_dicts(queries.source_mixture(spark, tables_path)):
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    budget = (
        0.8
        * load_table(spark, tables_path, "documents")
        .agg(F.sum(stages.word_count()))
        .first()[0]
    )
    weights = stages.standard_mixture().levels[0].weights
    assert {
        domain: count / budget for domain, count in tokens_by_domain.items()
    } == pytest.approx(weights, abs=0.01)
