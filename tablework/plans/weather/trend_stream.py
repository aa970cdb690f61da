"""Incremental updates to the monthly trend table from a stream of archive extracts."""

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.times import utc_parts
from tablework.plans.weather.ingest import (
    ARCHIVE_SCHEMA,
    MEASURES,
    deduplicate_readings,
    filter_valid_readings,
)
from tablework.plans.weather.trends import (
    MONTH_KEY,
    compute_monthly_trends,
    open_trend_table,
    aggregate_by_month,
)
from tablework.session import materialize
from tablework.sources.csv_files import READ_OPTIONS
from tablework.sources.keyed_table import KeyedTable
from tablework.streaming.runner import DEFAULT_INTERVAL_SECONDS, for_each_batch

_DEDUPLICATED_SCHEMA = (
    "city string, timestamp timestamp, year int, month int, "
    "temperature_2m double, rain double, precipitation double"
)


def read_extract_stream(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read archive CSV extracts from a landing directory as a stream."""
    return spark.readStream.options(**READ_OPTIONS).csv(csv_path, schema=ARCHIVE_SCHEMA)


def run_monthly_trends_stream(
    extracts: DataFrame,
    serving_path: str,
    state_path: str,
    interval_seconds: int = DEFAULT_INTERVAL_SECONDS,
    city_buckets: int = 4,
) -> DataFrame:
    """Update ``monthly_trends`` for the months affected by each micro-batch of archive rows.

    A late correction can invalidate a minimum or maximum at any time, so running aggregates are not enough.
    Readings are deduplicated by city and timestamp and stored in ``city_buckets`` buckets per monthly partition.
    Each affected city and month is then recomputed from the single bucket that contains it.
    """
    spark = extracts.sparkSession
    trends_table = open_trend_table(spark, serving_path, "monthly_trends")
    readings_table = KeyedTable(
        spark,
        f"{state_path}/readings",
        _DEDUPLICATED_SCHEMA,
        keys=["timestamp", *MONTH_KEY],
        precedence=dict.fromkeys(MEASURES, True),
        partition_by=["year", "month"],
        bucket_by=["city"],
        buckets=city_buckets,
    )

    def process_batch(batch: DataFrame) -> None:
        updates = materialize(
            deduplicate_readings(batch).withColumns(utc_parts("timestamp"))
        )
        affected_months = materialize(updates.select(*MONTH_KEY).distinct())
        readings_table.upsert(updates)
        readings = readings_table.read_matching(affected_months)
        trends_table.upsert(
            compute_monthly_trends(aggregate_by_month(filter_valid_readings(readings))),
            replacing=affected_months,
        )

    for_each_batch(extracts, process_batch, f"{state_path}/progress", interval_seconds)
    return trends_table.read()
