"""Temperature distribution tables for histogram and CDF charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.distributions import compute_distribution, summarize
from tablework.operators.histograms import (
    recommend_bin_counts,
    nice_step,
    fixed_width_bin_index,
)
from tablework.operators.reshaping import stack
from tablework.session import materialize


def recommended_bin_counts(readings: DataFrame) -> DataFrame:
    """Return each city's histogram bin counts under the standard binning rules."""
    return recommend_bin_counts(
        summarize(_compute_city_distribution(readings), ["city"]), ["city"]
    )


def compute_empirical_cdf(readings: DataFrame) -> DataFrame:
    """Compute the fraction of each city's readings at or below each observed temperature."""
    return _compute_city_distribution(readings).select(
        "city",
        F.col("value").alias("temperature_2m"),
        F.col("count").alias("reading_count"),
        F.col("count_so_far").alias("cumulative_count"),
        (F.col("count_so_far") / F.col("count_total")).alias("cdf"),
    )


def compute_histogram_bins(
    readings: DataFrame, fixed_step: float = 0.1, max_bins: int = 20
) -> DataFrame:
    """Count readings per temperature bin, using both a fixed step and a nice step derived from ``max_bins``."""
    temperature = F.col("temperature_2m")
    counts = materialize(readings.groupBy(temperature).count())
    span = counts.agg(F.max(temperature) - F.min(temperature)).first()[0] or 0.0
    steps = {"fixed": fixed_step, "nice": nice_step(span, max_bins)}
    bins = {
        name: {"bin_no": fixed_width_bin_index(temperature, step), "step": F.lit(step)}
        for name, step in steps.items()
    }
    return (
        counts.select("count", stack("binning", bins))
        .groupBy(
            "binning",
            "bin_no",
            "step",
            (F.col("bin_no") * F.col("step")).alias("lower_edge"),
        )
        .agg(F.sum("count").alias("reading_count"))
    )


def _compute_city_distribution(readings: DataFrame) -> DataFrame:
    return compute_distribution(
        readings.select("city", F.col("temperature_2m").alias("value")), ["city"]
    )
