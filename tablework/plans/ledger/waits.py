"""Deadlock detection, assuming that a request to change another user's transaction blocks on its owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.cycles import find_deadlocks


def build_wait_for_graph(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Build a requester-to-owner edge from each user's latest request to change another user's transaction."""
    owners = transactions.select("transaction_id", F.col("user_id").alias("owner"))
    return (
        requests.filter(F.col("request_kind").isin("update", "delete"))
        .join(owners, "transaction_id")
        .filter(F.col("user_id") != F.col("owner"))
        .groupBy("user_id")
        .agg(F.max_by("owner", "request_id").alias("waits_for"))
    )


def detect_deadlocks(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each waiting user as part of a wait-for cycle, blocked by one, or free."""
    return find_deadlocks(
        build_wait_for_graph(transactions, requests), "user_id", "waits_for"
    )
