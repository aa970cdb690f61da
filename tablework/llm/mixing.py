"""Sample a corpus to a token budget using target weights over a hierarchy of domains, languages and sources."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import WIDE_INTEGER, as_column, sum_or_zero
from tablework.llm.frames import materialize, unique_column_name
from tablework.operators.joins import join_per_key
from tablework.operators.ordering import with_running_sums

# Weights are fixed-point integers (billionths), which keeps quota arithmetic exact.
_WEIGHT_UNITS = 10**9


class MixtureLevel(NamedTuple):
    """One level of the hierarchy: the column that assigns rows to nodes, and the relative weights of sibling nodes.

    Weights are looked up by node path (e.g. ``web/de``), then by node name (e.g. ``de``).
    Unlisted nodes, including those with a null name, use the ``default`` weight.
    """

    column: Column | str
    weights: Mapping[str, float] = {}
    default: float = 1.0


class Mixture(NamedTuple):
    """Mixture configuration: the levels (root first), the token budget and the maximum number of epochs per leaf.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` times the corpus token count.
    """

    levels: Sequence[MixtureLevel]
    budget_tokens: int | None = None
    budget_share: float = 1.0
    most_epochs: int = 1


def plan_quotas(df: DataFrame, mixture: Mixture, tokens: Column | str) -> DataFrame:
    """Return the ``path``, available ``tokens`` and allocated ``quota`` of every eligible leaf.

    A node's quota is split among its children by weight. If a child cannot fill its quota within ``most_epochs``, the
    shortfall is redistributed to its siblings by weight, and moves up a level only once all siblings are at capacity.
    Quotas sum to exactly the budget, or to the total capacity if that is lower. A weight of 0 excludes a whole subtree.
    """
    if any(
        weight < 0
        for level in mixture.levels
        for weight in (level.default, *level.weights.values())
    ):
        raise ValueError("Weights cannot be negative.")
    leaf_totals = df.groupBy(_path(mixture).alias("path")).agg(
        F.sum(_token_count(tokens)).alias("tokens")
    )
    leaves = materialize(leaf_totals, "leaves")
    budget = mixture.budget_tokens
    if budget is None:
        budget = int(
            Fraction(str(mixture.budget_share))
            * leaves.agg(sum_or_zero("tokens")).first()[0]
        )

    weights = [
        _node_weight(level, depth)
        for depth, level in enumerate(mixture.levels, start=1)
    ]
    leaves = leaves.filter(F.least("tokens", *weights) > 0)
    quotas = None
    for depth, weight in enumerate(weights, start=1):
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("tokens").alias("tokens")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget))
        else:
            nodes = nodes.join(
                quotas.select(
                    F.col("path").alias("parent"), F.col("quota").alias("budget")
                ),
                "parent",
            )
        quotas = _allocate_sibling_quotas(nodes, F.col("tokens") * mixture.most_epochs)
    return materialize(quotas, "quotas")


def mix_sources(
    df: DataFrame,
    mixture: Mixture,
    tokens: Column | str,
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample rows according to ``mixture``, emitting each row once per zero-based ``epoch`` in which it is selected.

    Each leaf is treated as a sequence of epochs, each a seeded permutation of its rows. Rows are selected until the
    quota from :func:`plan_quotas` is reached, so a leaf exceeds its quota by less than one row. For the final epoch,
    a cumulative token sum over range partitions gives one cutoff per leaf. No leaf needs to fit in a single task, and
    the input rows are not shuffled as long as the cutoff table is small enough to broadcast.

    Rows with a null or non-positive token count are never selected. Null is a valid node name. Within a leaf, rows
    with the same id (including null) are selected or dropped together. An existing ``epoch`` column is overwritten.
    """
    n_tokens = _token_count(tokens)
    sizes = materialize(
        df.select(_path(mixture), id_column, n_tokens).toDF("path", "id", "tokens"),
        "token-counts",
    )
    path_levels = [
        level._replace(column=F.col("path")[depth])
        for depth, level in enumerate(mixture.levels)
    ]
    quotas = plan_quotas(sizes, mixture._replace(levels=path_levels), "tokens").select(
        "path",
        F.expr("quota div tokens").alias("whole_epochs"),
        F.expr("quota % tokens").alias("rest"),
    )

    sort_key = F.xxhash64(F.lit(seed), "whole_epochs", "id").alias("draw")
    last_epoch = join_per_key(sizes, quotas.filter("rest > 0"), ["path"]).select(
        "path", "tokens", "rest", sort_key
    )
    running_sums = with_running_sums(
        last_epoch, {"taken": F.col("tokens")}, ["draw"], by=["path"]
    )
    cutoffs = (
        running_sums.filter("taken_so_far - tokens < rest")
        .groupBy("path")
        .agg(F.max("draw").alias("last_draw"))
    )

    path = unique_column_name(df, "path")
    leaf = unique_column_name(df, "leaf")
    leaves = (
        quotas.join(cutoffs, "path", "left")
        .select("path", F.struct("whole_epochs", "last_draw"))
        .toDF(path, leaf)
    )
    whole_epochs = F.col(leaf)["whole_epochs"]
    in_last_epoch = (
        F.xxhash64(F.lit(seed), whole_epochs, id_column) <= F.col(leaf)["last_draw"]
    )
    n_epochs = (whole_epochs + F.when(in_last_epoch, 1).otherwise(0)).cast("int")
    joined_df = join_per_key(df.withColumn(path, _path(mixture)), leaves, [path])
    epoch_indices = F.when(
        (n_epochs > 0) & (n_tokens > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    return joined_df.withColumn("epoch", F.explode(epoch_indices)).drop(path, leaf)


def _path(mixture: Mixture) -> Column:
    return F.array(
        *[as_column(level.column).cast("string") for level in mixture.levels]
    )


def _token_count(tokens: Column | str) -> Column:
    return F.greatest(as_column(tokens).cast("long"), F.lit(0))


def _node_weight(level: MixtureLevel, depth: int) -> Column:
    def to_fixed_point(weight: float) -> Column:
        return F.lit(round(weight * _WEIGHT_UNITS)).cast("long")

    entries = [
        expr
        for name, weight in level.weights.items()
        for expr in (F.lit(name), to_fixed_point(weight))
    ]
    weight_map = F.create_map(*entries).cast("map<string, bigint>")
    lookup_keys = (
        F.array_join(F.slice("path", 1, depth), "/", ""),
        F.col("path")[depth - 1],
    )
    return F.coalesce(
        *[F.try_element_at(weight_map, key) for key in lookup_keys],
        to_fixed_point(level.default)
    )


def _allocate_sibling_quotas(nodes: DataFrame, capacity: Column) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, capping each child at its capacity.

    Sorting by capacity per unit of weight puts the capped nodes first. The other nodes split the remaining budget,
    and rounding their cumulative allocation keeps the total exact.
    """
    sibling_window = Window.partitionBy("parent").orderBy(
        capacity / F.col("weight"), "path"
    )
    running_window = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.col("weight").cast(WIDE_INTEGER)
    budget = F.col("budget")

    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    flagged_nodes = nodes.withColumn(
        "short", capacity * remaining_weight <= weight * remaining_budget
    )
    uncapped_weight = F.when(F.col("short"), 0).otherwise(weight)
    uncapped_budget = budget - F.sum(
        F.when(F.col("short"), capacity).otherwise(0)
    ).over(full_window)

    def prorate(weight_sum: Column) -> Column:
        return F.call_function(
            "div",
            uncapped_budget * weight_sum,
            F.sum(uncapped_weight).over(full_window),
        )

    running_weight = F.sum(uncapped_weight).over(running_window)
    quota = F.when(F.col("short"), capacity).otherwise(
        prorate(running_weight) - prorate(running_weight - weight)
    )
    return flagged_nodes.select("path", "tokens", quota.alias("quota"))
