"""Deadlock detection in a wait-for graph where each node has at most one outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.joins import join_per_key
from tablework.session import ScratchTable, materialize_as_table

_MULTIPLE_TARGETS_ERROR = "A node waits for more than one other."


def find_deadlocks(waits: DataFrame, node: str, target: str) -> DataFrame:
    """Classify each waiting node as ``on_cycle``, ``behind_cycle`` or ``free``.

    ``cycle_id`` is the minimum node ID in the cycle reached and ``cycle_length`` is its node count. Edges are
    traversed by pointer doubling, so a chain of length ``n`` takes about ``log2(n)`` self-joins.
    """
    unique_target = F.when(F.min(target) == F.max(target), F.min(target)).otherwise(
        F.raise_error(_MULTIPLE_TARGETS_ERROR)
    )
    edges_df = (
        waits.dropna(subset=[node, target])
        .groupBy(node)
        .agg(unique_target.alias(target))
    )
    edges_df = materialize_as_table(edges_df, "waits")
    jumps_df = edges_df.select(
        F.col(node).alias("start"),
        F.col(target).alias("end"),
        F.col(node).alias("lowest"),
    )
    endpoint_count = current_table = None
    while True:
        previous_table = current_table
        current_table = ScratchTable(_double_jumps(jumps_df), "jumps")
        if previous_table:
            previous_table.release()
        jumps_df = current_table.rows
        previous_endpoint_count = endpoint_count
        endpoint_count, minima_differ = _measure_convergence(jumps_df)
        if endpoint_count == previous_endpoint_count and not minima_differ:
            break

    members_df = materialize_as_table(
        jumps_df.select(
            F.col("end").alias("member"), F.col("lowest_ahead").alias("cycle_id")
        ).distinct(),
        "cycles",
    )
    lengths_df = members_df.groupBy("cycle_id").agg(F.count("*").alias("cycle_length"))
    deadlocked_df = jumps_df.join(
        members_df.select("member"), F.col("start") == F.col("member"), "left"
    ).select(
        F.col("start").alias(node),
        F.when(F.col("member").isNull(), "behind_cycle")
        .otherwise("on_cycle")
        .alias("wait_state"),
        F.col("lowest_ahead").alias("cycle_id"),
    )
    states_df = edges_df.join(
        join_per_key(deadlocked_df, lengths_df, ["cycle_id"]), node, "left"
    ).fillna({"wait_state": "free"})
    return states_df.select(node, target, "wait_state", "cycle_id", "cycle_length")


def _double_jumps(jumps_df: DataFrame) -> DataFrame:
    """Extend each jump with the one that starts at its endpoint. Jumps that reach a free node are dropped.

    ``lowest`` is the minimum node ID along the path, and ``lowest_ahead`` is the minimum in its second half.
    """
    next_jumps_df = jumps_df.select(
        F.col("start").alias("end"),
        F.col("end").alias("far_end"),
        F.col("lowest").alias("lowest_ahead"),
    )
    return (
        jumps_df.select("start", "end", "lowest")
        .join(next_jumps_df, "end")
        .select(
            "start",
            F.col("far_end").alias("end"),
            F.least("lowest", "lowest_ahead").alias("lowest"),
            "lowest_ahead",
            (F.col("lowest") != F.col("lowest_ahead")).alias("halves_differ"),
        )
    )


def _measure_convergence(jumps_df: DataFrame) -> tuple[int, bool]:
    """Return the distinct endpoint count, and whether any endpoint's own jump has different minima in its two halves.

    Once the count stops decreasing, the endpoints are exactly the nodes on cycles, and all second halves lie on
    cycles. Once both halves agree for every endpoint, each half contains the minimum node of its cycle.
    """
    endpoint_jumps_df = jumps_df.join(
        jumps_df.select(F.col("end").alias("start")).distinct(), "start", "semi"
    )
    return tuple(
        endpoint_jumps_df.agg(F.count("*"), F.bool_or("halves_differ")).first()
    )
