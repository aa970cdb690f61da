"""Exact distributions of numeric values: cumulative counts, quartiles, moments and box plots.

Spark's exact ``percentile`` keeps all distinct values of a group in one buffer. This module counts the values
first and computes running totals over range partitions, so no task holds more than a slice of a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null, sum_or_zero
from tablework.operators.joins import join_per_key
from tablework.operators.ordering import with_running_sums
from tablework.operators.reshaping import stack_aggregates

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-9


def compute_distribution(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a frequency table with one row per group and distinct ``value``. Values must be finite.

    ``count`` is the number of rows with the value and ``count_so_far`` the number at or below it.
    ``count_total`` and ``sum_total`` are the row count and sum of values for the whole group.
    """
    counts_df = df.groupBy(*by, (F.col("value") + 0.0).alias("value")).count()
    sum_exprs = {"count": F.col("count"), "sum": F.col("count") * F.col("value")}
    return with_running_sums(counts_df, sum_exprs, ["value"], by)


def quantile(probability: float) -> Column:
    """Aggregate :func:`compute_distribution` output to the quantile interpolated at position ``p * (n - 1)``."""
    position = (F.col("count_total") - 1) * probability
    lower = F.min(F.when(F.col("count_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("count_so_far") > F.ceil(position), F.col("value")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def summarize(distribution_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return count, mean, stddev, skewness, min, max and quartiles per group of :func:`compute_distribution` output."""
    n = F.sum("count")
    mean = F.col("sum_total") / F.col("count_total")
    has_variance = F.min("value") < F.max("value")
    sum_squares, sum_cubes = (
        F.when(
            has_variance, F.sum(F.col("count") * F.pow(F.col("value") - mean, power))
        ).otherwise(0.0)
        for power in (2, 3)
    )
    return distribution_df.groupBy(*by).agg(
        n.alias("value_count"),
        F.when(has_variance, F.max(mean)).otherwise(F.min("value")).alias("mean"),
        F.sqrt(F.try_divide(sum_squares, n - 1)).alias("std"),
        F.sqrt(sum_squares / n).alias("population_std"),
        F.try_divide(sum_cubes / n, F.pow(sum_squares / n, 1.5)).alias("skewness"),
        F.min("value").alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max("value").alias("max_value"),
    )


def compute_box_plot_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and the count of outliers beyond Tukey's fences for each non-null group."""
    distribution_df = compute_distribution(df.dropna(subset=list(by)), by)
    quartiles_df = summarize(distribution_df, by).select(*by, "value_count", *QUARTILES)
    fence_offset = (F.col("q3") - F.col("q1")) * FENCE_FACTOR + _FENCE_TOLERANCE
    within_fences = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        join_per_key(distribution_df.select(*by, "value", "count"), quartiles_df, by)
        .groupBy(quartiles_df.columns)
        .agg(
            F.min(F.when(within_fences, F.col("value"))).alias("whisker_low"),
            F.max(F.when(within_fences, F.col("value"))).alias("whisker_high"),
            sum_or_zero(F.when(~within_fences, F.col("count"))).alias("outlier_count"),
        )
    )


def approximate_five_number_summary(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    label: str,
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of each column's finite values in one pass."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        percentiles = F.percentile_approx(
            value, list(QUARTILES.values()), int(1 / rank_error)
        )
        quartiles = {name: percentiles[index] for index, name in enumerate(QUARTILES)}
        return {
            "value_count": F.count(value),
            "min_value": F.min(value),
            **quartiles,
            "max_value": F.max(value),
        }

    finite_df = df.select(*by, *[finite_or_null(name).alias(name) for name in columns])
    aggregates = {name: build_aggregates(F.col(name)) for name in columns}
    return stack_aggregates(finite_df, by, label, aggregates).filter("value_count > 0")
