"""User registration. Each username is assigned to the earliest request for it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.times import utc_date
from tablework.operators.ordering import first_per_key
from tablework.sources.keyed_table import KeyedTable

USER_SCHEMA = "username string, user_id bigint, created_at date, request_id bigint"


def open_users(spark: SparkSession, users_path: str) -> KeyedTable:
    """Open the users table, which keeps the row with the lowest ``request_id`` for each username."""
    return KeyedTable(
        spark, users_path, USER_SCHEMA, ["username"], precedence={"request_id": True}
    )


def get_accepted_sign_ups(requests: DataFrame) -> DataFrame:
    """Return the earliest sign-up request for each non-null username."""
    earliest_sign_ups = first_per_key(
        _filter_sign_ups(requests).dropna(subset=["username"]),
        ["username"],
        ["request_id"],
    )
    return earliest_sign_ups.select(
        "username", "user_id", utc_date("received_at").alias("created_at"), "request_id"
    )


def get_usernames(users: DataFrame) -> DataFrame:
    """Return the username from each user's earliest accepted sign-up."""
    return first_per_key(users, ["user_id"], ["request_id"]).select(
        "user_id", "username"
    )


def register_users(requests: DataFrame, users_path: str) -> DataFrame:
    """Upsert accepted sign-ups into the users table and return the status of every sign-up.

    A username assigned to an earlier request in a previous run stays taken. The join uses ``request_id``
    rather than ``username`` to avoid skew from popular usernames.
    """
    users = open_users(requests.sparkSession, users_path)
    users.upsert(get_accepted_sign_ups(requests))
    status = (
        F.when(F.col("username").isNull(), "no_name")
        .when(F.col("created_at").isNotNull(), "accepted")
        .otherwise("name_taken")
    )
    return (
        _filter_sign_ups(requests)
        .select("request_id", "user_id", "username")
        .dropDuplicates(["request_id"])
        .join(users.read().select("request_id", "created_at"), "request_id", "left")
        .select(
            "request_id", "user_id", "username", status.alias("status"), "created_at"
        )
    )


def _filter_sign_ups(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("request_kind") == "register")
