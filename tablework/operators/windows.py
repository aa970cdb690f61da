"""Trailing windows over series that are too large for a single task.

Both operators take ``features_fn``, which maps an ordered window spec to new columns that each look back
at most ``lookback`` rows. The result is equivalent to using a single window over the whole series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Features = Callable[[WindowSpec], Mapping[str, Column]]


def trailing_by_period(
    df: DataFrame,
    series_cols: Sequence[str],
    period_cols: Sequence[str],
    time_col: str,
    lookback: int,
    features_fn: Features,
) -> DataFrame:
    """Compute trailing features for series partitioned by calendar period, such as month.

    Only the first ``lookback`` rows of a period depend on earlier periods. They are computed in a second
    window over just the boundary rows of each period. ``time_col`` must be unique within a series.
    """
    period_window = Window.partitionBy(*series_cols, *period_cols).orderBy(time_col)
    flagged_df = df.withColumns(
        {
            "_opens": F.lag(time_col, lookback).over(period_window).isNull(),
            "_closes": F.lead(time_col, lookback).over(period_window).isNull(),
        }
    )
    interior_df = flagged_df.withColumns(dict(features_fn(period_window))).filter(
        ~F.col("_opens")
    )
    period_start_df = (
        flagged_df.filter(F.col("_opens") | F.col("_closes"))
        .withColumns(
            dict(features_fn(Window.partitionBy(*series_cols).orderBy(time_col)))
        )
        .filter("_opens")
    )
    return interior_df.unionByName(period_start_df).drop("_opens", "_closes")


def trailing_by_row_number(
    df: DataFrame,
    row_number_col: str,
    lookback: int,
    features_fn: Features,
    block_size: int = 8192,
) -> DataFrame:
    """Compute trailing features for a single series with consecutive row numbers.

    The series is partitioned into blocks, and the preceding ``lookback`` rows are replicated into each block.
    """
    source_block = F.floor(F.col(row_number_col) / block_size)
    last_dependent_block = F.floor((F.col(row_number_col) + lookback) / block_size)
    return (
        df.withColumn(
            "_block", F.explode(F.sequence(source_block, last_dependent_block))
        )
        .withColumns(
            dict(features_fn(Window.partitionBy("_block").orderBy(row_number_col)))
        )
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )
