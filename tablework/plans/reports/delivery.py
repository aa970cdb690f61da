"""Standalone report jobs over stored tables, and a concurrent export of multiple reports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null, sum_or_zero
from tablework.plans.crops import totals
from tablework.plans.ledger import reports as ledger
from tablework.plans.ledger.users import get_usernames
from tablework.plans.weather import dashboard
from tablework.plans.xray.evaluation import (
    THRESHOLD,
    classification_report,
    evaluate_findings,
)
from tablework.plans.xray.manifest import get_test_entries
from tablework.session import run_concurrently
from tablework.sources.file_stores import FileStore
from tablework.sources.tables import create_local_dataframe
from tablework.sources.versions import publish_parquet


def build_user_statements(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the transactions of every user in the stored user table, newest first."""
    return ledger.build_statements(transactions, get_usernames(users))


def build_evaluation_report(entries: DataFrame, store: FileStore) -> DataFrame:
    """Compute prevalence, ROC AUC and average precision from the test set's precomputed scores."""
    return evaluate_findings(get_test_entries(entries, store))


def build_classification_report(
    entries: DataFrame, store: FileStore, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute precision, recall and F1 at ``threshold`` from the test set's precomputed scores."""
    return classification_report(get_test_entries(entries, store), threshold)


def export_reports(
    realtime: DataFrame,
    transactions: DataFrame,
    users: DataFrame,
    merged_crops: DataFrame,
    lookups: DataFrame,
    entries: DataFrame,
    store: FileStore,
    reports_path: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Publish all weather, ledger, crop and image reports as Parquet, each in a directory named after the report.

    Returns each report's row count and control total, computed from the written output, for downstream reconciliation.
    """
    reports = {
        "weather_dashboard_panels": (
            partial(dashboard.compute_panel_metrics, realtime),
            "value_count",
        ),
        "weather_recent_readings": (
            partial(dashboard.get_recent_readings, realtime),
            "temperature",
        ),
        "ledger_top_categories": (
            partial(ledger.get_top_categories, transactions),
            "total_amount",
        ),
        "ledger_user_statements": (
            partial(build_user_statements, transactions, users),
            "amount",
        ),
        "crop_item_ranking": (partial(totals.item_ranking, merged_crops), "total"),
        "crop_group_year_totals": (
            partial(totals.group_year_totals, merged_crops, lookups),
            "production",
        ),
        "xray_label_evaluation": (
            partial(build_evaluation_report, entries, store),
            "auc",
        ),
        "xray_classification_report": (
            partial(build_classification_report, entries, store, threshold),
            "f1",
        ),
    }
    return _publish_reports(realtime.sparkSession, reports, reports_path)


def _publish_reports(
    spark: SparkSession, reports: Mapping[str, tuple[Callable, str]], reports_path: str
) -> DataFrame:
    def publish_report(name: str) -> tuple:
        build_report, control_column = reports[name]
        published = publish_parquet(build_report(), f"{reports_path}/{name}")
        return (
            name,
            *published.agg(
                F.count("*"), sum_or_zero(finite_or_null(control_column))
            ).first(),
        )

    control_totals = run_concurrently(
        spark, *[partial(publish_report, name) for name in reports]
    )
    return create_local_dataframe(
        spark, control_totals, "report string, row_count bigint, control_total double"
    )
