"""Weather queries over a directory containing the ``weather_history`` and ``weather_messages`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.distributions import approximate_five_number_summary
from tablework.plans.weather import (
    dashboard,
    ingest,
    live,
    rain_bands,
    rain_models,
    temperatures,
    trends,
)
from tablework.plans.weather.trend_stream import run_monthly_trends_stream
from tablework.session import scratch_folder, repartition_small_scan
from tablework.sources.tables import load_table
from tablework.streaming.replay import replay
from tablework.streaming.runner import AVAILABLE_NOW
from tablework.streaming.topics import FolderTopic


def load_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw weather archive."""
    return load_table(spark, tables, "weather_history")


def load_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Load the recorded live messages with the topic schema: ``key``, ``value`` and ``offset``."""
    messages = load_table(spark, tables, "weather_messages")
    return messages.select(
        F.col("city").alias("key"),
        F.col("payload").alias("value"),
        F.col("msg_offset").alias("offset"),
    )


def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count, per city, the rows retained and the rows dropped by each cleaning rule."""
    return ingest.audit_archive(repartition_small_scan(load_archive(spark, tables)))


def hourly_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export each city's gap-filled hourly series as CSV and return it."""
    return ingest.export_hourly(
        _load_clean_readings(spark, tables), scratch_folder(spark, "hourly-export")
    )


def trend_tables_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the curated table, refresh the six trend tables from it, and return a summary of them."""
    scratch_dir = scratch_folder(spark, "trend-tables")
    ingest.publish_curated(
        _load_clean_readings(spark, tables), f"{scratch_dir}/curated"
    )
    return trends.refresh_trend_tables(
        spark, f"{scratch_dir}/curated", f"{scratch_dir}/serving"
    )


def monthly_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute temperature and rain statistics per city and month."""
    return trends.compute_monthly_trends(
        trends.aggregate_by_month(_load_clean_readings(spark, tables))
    )


def seasonal_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute temperature and rain statistics per city, year and season."""
    return trends.compute_seasonal_trends(
        trends.aggregate_by_month(_load_clean_readings(spark, tables))
    )


def hourly_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute temperature and rain statistics per city and hour of day."""
    return trends.compute_hourly_patterns(
        trends.aggregate_by_week_hour(_load_clean_readings(spark, tables))
    )


def weekday_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute temperature and rain statistics per city and day of week."""
    return trends.compute_weekday_patterns(
        trends.aggregate_by_week_hour(_load_clean_readings(spark, tables))
    )


def temperature_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coldest and hottest reading per city and month."""
    return trends.compute_temperature_extremes(
        trends.aggregate_by_month(_load_clean_readings(spark, tables))
    )


def overall_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one summary row for the full history."""
    return trends.compute_overall_summary(
        trends.aggregate_by_month(_load_clean_readings(spark, tables))
    )


def rain_intensity_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate readings by city and rain alert band."""
    return rain_bands.aggregate_by_band(_load_clean_readings(spark, tables))


def temperature_bin_count_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Compute recommended histogram bin counts for each city's temperatures."""
    return temperatures.recommended_bin_counts(_load_clean_readings(spark, tables))


def temperature_empirical_cdf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact empirical CDF of each city's temperatures."""
    return temperatures.compute_empirical_cdf(_load_clean_readings(spark, tables))


def temperature_nice_step_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Compute histograms of all temperatures using both a fixed and an automatic bin width."""
    return temperatures.compute_histogram_bins(_load_clean_readings(spark, tables))


def approximate_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an approximate five-number summary of each raw measure per city."""
    measures = (*ingest.MEASURES, "relative_humidity_2m", "surface_pressure")
    return approximate_five_number_summary(
        repartition_small_scan(load_archive(spark, tables)),
        ["city"],
        measures,
        "measure",
    )


def rain_amount_model_training(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the rain amount model, and return its prediction for every rainy reading."""
    return rain_models.train_amount_model(
        _load_clean_readings(spark, tables), scratch_folder(spark, "rain-amount")
    )


def rain_occurrence_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save the rain occurrence classifier, and return its prediction for every reading."""
    curated = ingest.with_trailing_features(_load_clean_readings(spark, tables))
    return rain_models.train_occurrence_model(
        curated, scratch_folder(spark, "rain-occurrence")
    )


def message_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the archive into a topic and return the published messages with their decoded fields."""
    scratch_dir = scratch_folder(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    extracts = replay(
        repartition_small_scan(load_archive(spark, tables)), f"{scratch_dir}/landing"
    )
    live.publish_readings(extracts, topic, f"{scratch_dir}/progress", AVAILABLE_NOW)
    return live.decode_messages(topic.read(spark)).drop("msg_offset")


def stream_realtime_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the recorded messages as a stream, upsert them, and return the live readings table."""
    scratch_dir = scratch_folder(spark, "realtime")
    messages = replay(load_messages(spark, tables), f"{scratch_dir}/topic")
    return live.store_readings(
        messages, f"{scratch_dir}/serving", f"{scratch_dir}/progress", AVAILABLE_NOW
    )


def stream_rain_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Train the rain amount model, score the recorded messages as a stream, and return the stored predictions."""
    scratch_dir = scratch_folder(spark, "rain-scoring")
    rain_models.train_amount_model(
        _load_clean_readings(spark, tables), f"{scratch_dir}/model"
    )
    messages = replay(load_messages(spark, tables), f"{scratch_dir}/topic")
    return live.store_and_score_readings(
        messages,
        f"{scratch_dir}/model",
        f"{scratch_dir}/serving",
        f"{scratch_dir}/progress",
        AVAILABLE_NOW,
    )


def stream_monthly_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the archive as a stream and return the resulting monthly trend table."""
    scratch_dir = scratch_folder(spark, "trend-stream")
    extracts = replay(load_archive(spark, tables), f"{scratch_dir}/landing")
    return run_monthly_trends_stream(
        extracts, f"{scratch_dir}/serving", f"{scratch_dir}/state", AVAILABLE_NOW
    )


def dashboard_panels(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the current, mean, min and max value of each live measure per city."""
    return dashboard.compute_panel_metrics(
        live.get_latest_readings(repartition_small_scan(load_messages(spark, tables)))
    )


def recent_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 most recent live readings per city."""
    return dashboard.get_recent_readings(
        live.get_latest_readings(repartition_small_scan(load_messages(spark, tables)))
    )


def _load_clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    return ingest.clean_readings(repartition_small_scan(load_archive(spark, tables)))
