"""User-facing reports over the transaction table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null, rounded_sum
from tablework.operators.joins import join_per_key
from tablework.operators.ordering import sort_order, top_per_key, with_row_number
from tablework.plans.ledger.changes import EDITABLE_COLUMNS, TRANSACTION_KEY

TOP_CATEGORY_COUNT = 3

# Transaction sort order, as a mapping of column name to ascending flag.
NEWEST_FIRST = {"transaction_date": False, "transaction_id": True}


def get_top_categories(
    transactions: DataFrame, count: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Return each user's top categories by total spending, breaking ties by ascending category name."""
    totals = (
        transactions.filter(
            F.col("category").isNotNull() & finite_or_null("amount").isNotNull()
        )
        .groupBy("user_id", "category")
        .agg(rounded_sum("amount", 2).alias("total_amount"))
    )
    ranked_df = top_per_key(
        totals, ["user_id"], [F.desc("total_amount"), "category"], count, "place"
    )
    return ranked_df.select("user_id", "place", "category", "total_amount")


def build_statements(transactions: DataFrame, usernames: DataFrame) -> DataFrame:
    """Return the transactions of each user in ``usernames``, numbered newest first."""
    line_items = transactions.select("transaction_id", "user_id", *EDITABLE_COLUMNS)
    numbered_df = with_row_number(
        line_items, "line_no", sort_order(NEWEST_FIRST), by=["user_id"]
    )
    statements = join_per_key(numbered_df, usernames, ["user_id"])
    return statements.select(
        "transaction_id", "user_id", "username", "line_no", *EDITABLE_COLUMNS
    )


def lookup_transactions(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the transaction for each ``get`` request. Other users' transactions are reported as not found."""
    join_keys = list(TRANSACTION_KEY)
    lookup_requests = (
        requests.filter(F.col("request_kind") == "get")
        .select("request_id", *join_keys)
        .distinct()
    )
    existing = transactions.select(
        *join_keys, F.lit(True).alias("found"), *EDITABLE_COLUMNS
    )
    results = lookup_requests.join(existing, join_keys, "left").fillna({"found": False})
    return results.select(
        "request_id", "user_id", "transaction_id", "found", *EDITABLE_COLUMNS
    )
