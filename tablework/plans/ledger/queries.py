"""Ledger queries over a directory containing the ``ledger_transactions`` and ``ledger_requests`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.ordering import take_slices
from tablework.plans.ledger import changes, reports, users, validation, waits
from tablework.plans.ledger.request_stream import process_request_stream
from tablework.session import scratch_folder
from tablework.sources.tables import load_table
from tablework.streaming.replay import replay
from tablework.streaming.runner import AVAILABLE_NOW

PREVIEW_SLICES = {"head": slice(3), "inner": slice(1, 5), "tail": slice(-2, None)}


def apply_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all requests into the transaction table and return its contents."""
    table_path = scratch_folder(spark, "transactions")
    return changes.merge_requests(
        _load_transactions(spark, tables), _load_requests(spark, tables), table_path
    )


def request_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validation errors for each submitted transaction."""
    base_dir = scratch_folder(spark, "validation")
    return validation.validate_submissions(
        _load_requests(spark, tables), f"{base_dir}/valid", f"{base_dir}/quarantine"
    )


def top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's top three categories by total spending."""
    return reports.get_top_categories(_load_transactions(spark, tables))


def stream_top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and merge the requests as a stream, then return the spending ranking."""
    base_dir = scratch_folder(spark, "ledger-stream")
    requests = replay(_load_requests(spark, tables), f"{base_dir}/landing")
    return process_request_stream(
        _load_transactions(spark, tables), requests, base_dir, AVAILABLE_NOW
    )


def user_registration(spark: SparkSession, tables: str) -> DataFrame:
    """Register users and return the status of each sign-up."""
    return users.register_users(
        _load_requests(spark, tables), scratch_folder(spark, "users")
    )


def user_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Return each registered user's transactions, numbered newest first."""
    registered_users = users.get_accepted_sign_ups(_load_requests(spark, tables))
    return reports.build_statements(
        _load_transactions(spark, tables), users.get_usernames(registered_users)
    )


def owned_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the transaction for each ``get`` request, scoped to the requesting user."""
    return reports.lookup_transactions(
        _load_transactions(spark, tables), _load_requests(spark, tables)
    )


def cycle_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Detect users who are deadlocked on each other's transactions or blocked by such a deadlock."""
    return waits.detect_deadlocks(
        _load_transactions(spark, tables), _load_requests(spark, tables)
    )


def ordered_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the head, an inner slice and the tail of all transactions, ordered newest first."""
    transactions = _load_transactions(spark, tables).select(
        "transaction_id", "transaction_date", "amount"
    )
    return take_slices(transactions, reports.NEWEST_FIRST, PREVIEW_SLICES)


def _load_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "ledger_transactions")


def _load_requests(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "ledger_requests")
