"""Metrics for the live weather dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.times import utc_hour
from tablework.operators.ordering import first_per_key, top_per_key
from tablework.operators.reshaping import stack
from tablework.plans.weather.live import LIVE_MEASURES
from tablework.plans.weather.rain_bands import classify_rain_band


def compute_panel_metrics(realtime: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max, latest value and latest non-null value of each measure per city."""
    measures = stack(
        "measure", {name: {"value": F.col(name)} for name in LIVE_MEASURES}
    )
    measured_at = F.when(F.col("value").isNotNull(), F.col("timestamp"))
    return (
        realtime.select("city", "timestamp", measures)
        .groupBy("city", "measure")
        .agg(
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "timestamp").alias("latest_value"),
            F.max_by("value", measured_at).alias("current_value"),
            F.max(measured_at).alias("current_at"),
        )
    )


def get_recent_readings(realtime: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` readings per city, ranked by ``recency`` (1 is the most recent)."""
    recent_readings = top_per_key(
        realtime, ["city"], [F.desc("timestamp")], count, "recency"
    )
    return recent_readings.select("city", "recency", "timestamp", *LIVE_MEASURES)


def get_current_alerts(predictions: DataFrame, hourly_patterns: DataFrame) -> DataFrame:
    """Return the rain alert for each city's latest scored reading, with the mean temperature for that hour of day."""
    latest = first_per_key(
        predictions.filter(F.col("temperature").isNotNull()),
        ["city"],
        [F.desc("timestamp")],
    )
    baseline = hourly_patterns.select(
        "city", "hour_of_day", F.col("avg_temperature").alias("usual_temperature")
    )
    return (
        latest.withColumn("hour_of_day", utc_hour("timestamp"))
        .join(baseline, ["city", "hour_of_day"], "left")
        .select(
            "city",
            "timestamp",
            "temperature",
            "usual_temperature",
            "predicted_rain",
            classify_rain_band(F.col("predicted_rain")).alias("alert"),
        )
    )
