"""Report export query over a directory containing the weather, ledger, crop and image tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablework.plans.crops.merge import merge_exports
from tablework.plans.ledger.changes import open_transactions
from tablework.plans.ledger.users import get_accepted_sign_ups, open_users
from tablework.plans.reports.delivery import export_reports
from tablework.plans.weather.live import decode_messages, open_live_table
from tablework.plans.weather.queries import load_messages
from tablework.session import run_concurrently, scratch_folder, repartition_small_scan
from tablework.sources.file_stores import TableStore
from tablework.sources.tables import load_table
from tablework.sources.versions import publish_parquet


def stored_reports_export(spark: SparkSession, tables: str) -> DataFrame:
    """Populate the live, transaction, user and merged crop tables, then export all reports from the stored data."""
    scratch_dir = scratch_folder(spark, "reports")
    load_source = partial(load_table, spark, tables)
    realtime = open_live_table(spark, scratch_dir, "weather_realtime")
    users = open_users(spark, f"{scratch_dir}/users")
    transactions, merged_crops, *_ = run_concurrently(
        spark,
        lambda: open_transactions(
            spark, f"{scratch_dir}/transactions", load_source("ledger_transactions")
        ),
        lambda: publish_parquet(
            merge_exports(load_source("crop_stats")), f"{scratch_dir}/crops"
        ),
        lambda: realtime.upsert(
            decode_messages(repartition_small_scan(load_messages(spark, tables)))
        ),
        lambda: users.upsert(get_accepted_sign_ups(load_source("ledger_requests"))),
    )
    report_inputs = (
        realtime.read(),
        transactions.read(),
        users.read(),
        merged_crops,
        load_source("lookup_entries"),
    )
    return export_reports(
        *report_inputs,
        load_source("xray_entries"),
        TableStore(load_source("xray_files")),
        f"{scratch_dir}/reports",
    )
