"""Apply a change log of create, update and delete requests to the transaction table.

The log is not replayed sequentially. Ownership is immutable and deleted IDs are never reused, so a row's
final state depends only on its initial version and its owner's latest update and delete after creation.
Spark partially aggregates these before the shuffle, so frequently edited rows do not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.times import utc_date
from tablework.operators.ordering import first_per_key
from tablework.session import materialize_as_table
from tablework.sources.keyed_table import KeyedTable

EDITABLE_COLUMNS = ("description", "amount", "category", "transaction_date")
TRANSACTION_KEY = ("transaction_id", "user_id")

# Number of hash buckets per table. Choose it so that each bucket holds at most a few gigabytes.
NUM_BUCKETS = 8

_BODY_SCHEMA = (
    "description string, amount double, category string, transaction_date date"
)
TRANSACTION_SCHEMA = f"transaction_id bigint, user_id bigint, {_BODY_SCHEMA}, created_at date, updated_at date"
REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp, request_kind string, user_id bigint, username string, "
    f"transaction_id bigint, {_BODY_SCHEMA}"
)


def is_change_request() -> Column:
    """Return a predicate matching create, update and delete requests that have a transaction ID."""
    return (
        F.col("request_kind").isin("create", "update", "delete")
        & F.col("transaction_id").isNotNull()
    )


def apply_requests(opening: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the transactions after applying requests to the ``opening`` snapshot in ``request_id`` order."""
    request_kind = F.col("request_kind")
    request_date = utc_date("received_at")
    changes = requests.filter(is_change_request())

    existing = opening.withColumn("born", F.lit(None).cast("long"))
    inserts = changes.filter(request_kind == "create").withColumns(
        {
            "created_at": request_date,
            "updated_at": request_date,
            "born": F.col("request_id"),
        }
    )
    initial_versions = first_per_key(
        existing.unionByName(inserts.select(existing.columns)),
        ["transaction_id"],
        [F.asc_nulls_first("born")],
    )

    update_id, delete_id = (
        F.when(request_kind == kind, F.col("request_id"))
        for kind in ("update", "delete")
    )
    latest_changes = (
        changes.filter(request_kind != "create")
        .groupBy(*TRANSACTION_KEY)
        .agg(
            F.max(update_id).alias("updated"),
            F.max(delete_id).alias("deleted"),
            F.max_by(
                F.struct(*EDITABLE_COLUMNS, request_date.alias("updated_at")), update_id
            ).alias("update"),
        )
    )

    def is_after_creation(change_col: str) -> Column:
        return F.col(change_col).isNotNull() & (
            F.col("born").isNull() | (F.col(change_col) > F.col("born"))
        )

    updated_columns = {
        name: F.when(is_after_creation("updated"), F.col("update")[name]).otherwise(
            F.col(name)
        )
        for name in (*EDITABLE_COLUMNS, "updated_at")
    }
    joined_df = initial_versions.join(latest_changes, list(TRANSACTION_KEY), "left")
    return (
        joined_df.filter(~is_after_creation("deleted"))
        .withColumns(updated_columns)
        .select(opening.columns)
    )


def open_transactions(
    spark: SparkSession, table_path: str, opening: DataFrame, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Open the transaction table, creating it from ``opening`` if it does not exist.

    The table is bucketed by ``user_id`` so that reading a few users' rows avoids a full scan.
    """
    table = KeyedTable(
        spark,
        table_path,
        TRANSACTION_SCHEMA,
        TRANSACTION_KEY,
        bucket_by=["user_id"],
        buckets=buckets,
    )
    if not table.exists():
        table.upsert(opening)
    return table


def open_request_log(
    transactions: KeyedTable, buckets: int = NUM_BUCKETS
) -> KeyedTable:
    """Open the log of all change requests applied to a transaction table, stored under that table's root."""
    path = f"{transactions.root}/requests"
    keys = ["request_id", *TRANSACTION_KEY]
    return KeyedTable(
        transactions.spark,
        path,
        REQUEST_SCHEMA,
        keys,
        bucket_by=["transaction_id"],
        buckets=buckets,
    )


def record_requests(request_log: KeyedTable, requests: DataFrame) -> DataFrame:
    """Upsert change requests into the log and return the full history of the affected transactions."""
    changes = requests.filter(is_change_request())
    request_log.upsert(changes)
    return materialize_as_table(
        request_log.read_matching(changes.select("transaction_id").distinct()),
        "history",
    )


def write_changes(table: KeyedTable, opening: DataFrame, history: DataFrame) -> None:
    """Rewrite the rows referenced by ``history``, which must contain all their requests since ``opening``."""
    affected_keys = history.select(*TRANSACTION_KEY).distinct()
    affected_rows = opening.join(
        affected_keys.select("transaction_id").distinct(), "transaction_id", "semi"
    )
    table.upsert(apply_requests(affected_rows, history), replacing=affected_keys)


def merge_requests(
    opening: DataFrame, requests: DataFrame, table_path: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Merge requests into the transaction table created from the ``opening`` snapshot.

    Requests may be incremental, duplicated or late-arriving: the result is the same as applying all requests
    received so far in one batch. Changes are committed atomically; rerun to recover from an interruption.
    """
    table = open_transactions(opening.sparkSession, table_path, opening, buckets)
    write_changes(
        table, opening, record_requests(open_request_log(table, buckets), requests)
    )
    return table.read()
