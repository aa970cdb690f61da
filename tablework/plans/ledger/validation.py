"""Validate submitted transactions against the entry form's rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import nan_to_null
from tablework.functions.text import is_blank
from tablework.session import run_concurrently, materialize
from tablework.sources.versions import publish_parquet


def is_submission() -> Column:
    """Return a predicate matching requests with a transaction payload (creates and updates)."""
    return F.col("request_kind").isin("create", "update")


def validation_errors() -> Column:
    """Return an array of validation error messages, empty for valid requests and non-submissions."""
    error_conditions = {
        "Description is required.": is_blank("description"),
        "Amount must be greater than zero.": F.coalesce(
            nan_to_null("amount") <= 0, F.lit(True)
        ),
        "Category is required.": is_blank("category"),
        "Transaction date is required.": F.col("transaction_date").isNull(),
    }
    return F.array_compact(
        F.array(
            *[
                F.when(is_submission() & condition, message)
                for message, condition in error_conditions.items()
            ]
        )
    )


def with_validation_result(requests: DataFrame) -> DataFrame:
    """Add the columns ``errors`` and ``is_valid``."""
    return requests.withColumn("errors", validation_errors()).withColumn(
        "is_valid", F.size("errors") == 0
    )


def validate_submissions(
    requests: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Publish valid submissions, quarantine invalid ones with their errors, and return all validation results."""
    validated_df = materialize(
        with_validation_result(
            requests.filter(is_submission()).dropDuplicates(["request_id"])
        )
    )
    run_concurrently(
        requests.sparkSession,
        lambda: publish_parquet(
            validated_df.filter("is_valid").select(requests.columns), valid_path
        ),
        lambda: publish_parquet(
            validated_df.filter("not is_valid").drop("is_valid"), quarantine_path
        ),
    )
    return validated_df.select("request_id", "user_id", "errors", "is_valid")
