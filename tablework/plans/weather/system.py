"""End-to-end weather pipeline."""

from pyspark.sql import DataFrame

from tablework.plans.weather.dashboard import get_current_alerts
from tablework.plans.weather.ingest import ingest_archive, read_curated
from tablework.plans.weather.live import store_and_score_readings
from tablework.plans.weather.rain_models import BOOSTING_PARAMS, train_amount_model
from tablework.plans.weather.trends import open_trend_table, refresh_trend_tables
from tablework.streaming.runner import AVAILABLE_NOW


def run_weather_pipeline(
    csv_path: str,
    messages: DataFrame,
    home_path: str,
    trees: int = BOOSTING_PARAMS.trees,
    multiline: bool = False,
) -> DataFrame:
    """Run ingestion, trend refresh, training and live scoring, and return each city's current rain alert.

    Each stage reads the upstream outputs under ``home_path``: ``curated``, ``rain_amount_model``
    and the eight tables in ``serving``. The pipeline is safe to rerun after an interruption in any stage.
    """
    spark = messages.sparkSession
    curated_path, model_path, serving_path, checkpoint_path = (
        f"{home_path}/{name}"
        for name in ("curated", "rain_amount_model", "serving", "live_progress")
    )
    ingest_archive(spark, csv_path, curated_path, multiline)
    refresh_trend_tables(spark, curated_path, serving_path)
    train_amount_model(read_curated(spark, curated_path), model_path, trees)
    predictions = store_and_score_readings(
        messages, model_path, serving_path, checkpoint_path, AVAILABLE_NOW
    )
    return get_current_alerts(
        predictions, open_trend_table(spark, serving_path, "hourly_patterns").read()
    )
