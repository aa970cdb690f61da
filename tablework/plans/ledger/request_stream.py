"""Incrementally update the transaction table and spending ranking from the request stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.plans.ledger import changes
from tablework.plans.ledger.changes import (
    NUM_BUCKETS,
    REQUEST_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tablework.plans.ledger.reports import TOP_CATEGORY_COUNT, get_top_categories
from tablework.plans.ledger.validation import with_validation_result
from tablework.session import run_concurrently
from tablework.sources.keyed_table import KeyedTable
from tablework.streaming.runner import DEFAULT_INTERVAL_SECONDS, for_each_batch

_RANKING_SCHEMA = "user_id bigint, place int, category string, total_amount double"


def open_quarantine(spark: SparkSession, home_path: str) -> KeyedTable:
    """Open the quarantine table of invalid stream requests and their validation errors."""
    return KeyedTable(
        spark,
        f"{home_path}/quarantine",
        f"{REQUEST_SCHEMA}, errors array<string>",
        ["request_id"],
    )


def process_request_stream(
    opening: DataFrame,
    requests: DataFrame,
    home_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Validate a stream of requests, merge it into ``transactions`` and update ``top_categories``.

    An out-of-order request can change the effect of later ones, so valid requests are logged and each row
    affected by a micro-batch is recomputed from its full history. Only the users who made those requests
    are re-ranked. Tables are split into ``buckets`` hash buckets, and a batch reads only the ones it needs.
    Every step is idempotent, so replaying a batch has no additional effect.
    """
    spark = opening.sparkSession
    transactions = changes.open_transactions(
        spark, f"{home_path}/transactions", opening, buckets
    )
    request_log = changes.open_request_log(transactions, buckets)
    key_cols = ["transaction_id"]
    opening_table = KeyedTable(
        spark,
        f"{home_path}/opening",
        TRANSACTION_SCHEMA,
        key_cols,
        bucket_by=key_cols,
        buckets=buckets,
    )
    if not opening_table.exists():
        opening_table.upsert(opening)
    quarantine = open_quarantine(spark, home_path)
    ranking = KeyedTable(
        spark, f"{home_path}/top_categories", _RANKING_SCHEMA, ["user_id", "place"]
    )
    if not ranking.exists():
        ranking.upsert(get_top_categories(opening))

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = with_validation_result(batch_df)
        history, _ = run_concurrently(
            spark,
            lambda: changes.record_requests(
                request_log, validated_df.filter("is_valid")
            ),
            lambda: quarantine.upsert(validated_df.filter("not is_valid")),
        )
        changes.write_changes(
            transactions,
            opening_table.read_matching(history.select(key_cols).distinct()),
            history,
        )

        affected_users = history.select("user_id").distinct()
        user_transactions = transactions.read_matching(affected_users)
        ranking_keys = affected_users.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.lit(TOP_CATEGORY_COUNT)))
        )
        ranking.upsert(get_top_categories(user_transactions), replacing=ranking_keys)

    for_each_batch(requests, process_batch, f"{home_path}/progress", interval_seconds)
    return ranking.read()
