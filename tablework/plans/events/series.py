"""Trailing window features for a single time series with no partition key."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.operators.ordering import with_row_number
from tablework.operators.windows import trailing_by_row_number


def compute_series_features(events: DataFrame, lookback: int = 3) -> DataFrame:
    """Compute the row number, lag, difference, and moving average and sum for each event.

    Events without a timestamp or a finite value are dropped. Extra columns in ``events`` are used only as
    tiebreakers, so large groups of duplicate rows can be split across tasks.
    """
    sort_columns = ["ts", "event_id", "value"]
    valid_events = events.filter(
        F.col("ts").isNotNull() & finite_or_null("value").isNotNull()
    )
    numbered = with_row_number(
        valid_events,
        "row_no",
        sort_columns + [name for name in events.columns if name not in sort_columns],
    )

    def build_features(window: WindowSpec) -> dict[str, Column]:
        prev_value = F.lag("value").over(window)
        trailing_window = window.rowsBetween(-lookback, 0)
        return {
            "prev_value": prev_value,
            "value_change": F.coalesce(F.col("value") - prev_value, F.lit(0.0)),
            "moving_avg": F.avg("value").over(trailing_window),
            "moving_sum": F.sum("value").over(trailing_window),
        }

    return trailing_by_row_number(
        numbered.select("row_no", "event_id", "ts", "value"),
        "row_no",
        lookback,
        build_features,
    )
