"""Event queries over a folder containing the ``events`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablework.plans.events.series import compute_series_features
from tablework.sources.tables import load_table


def series_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the lag, difference, and four-row moving average and sum over all events in time order."""
    return compute_series_features(
        load_table(spark, tables, "events").select(
            "event_id", "ts", "value", "_metadata.row_index"
        )
    )
