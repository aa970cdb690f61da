"""Histograms as DataFrames: equal-width bins, explicit edges, bin-count rules, 2D histograms and kernel densities."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_columns, finite_or_null
from tablework.operators.reshaping import (
    unpivot_finite_values,
    stack,
    fill_missing_groups,
)
from tablework.sources.tables import create_local_dataframe

# Prevents floating-point error from assigning a value on a bin edge to the bin below.
EDGE_TOLERANCE = 1e-9

# Beyond this many bandwidths a Gaussian kernel is 1e-31 of its peak, far below the smallest density reported.
_KERNEL_CUTOFF = 12
_MIN_DENSITY = 1e-12


@dataclass(frozen=True)
class EqualWidthBins:
    """``count`` bins of equal width from ``low`` to ``high``; the last one includes ``high``."""

    low: float
    high: float
    count: int

    @property
    def width(self) -> float:
        return (self.high - self.low) / self.count

    def number_of(self, value: Column | str) -> Column:
        """Return the zero-based bin index, or null for a missing or infinite value."""
        value = finite_or_null(value)
        bin_index = F.floor(
            (value - self.low) * self.count / (self.high - self.low) + EDGE_TOLERANCE
        )
        return F.when(
            value.isNotNull(), F.least(bin_index, F.lit(self.count - 1)).cast("int")
        )


def fit_equal_width_bins(
    df: DataFrame, columns: Sequence[str], bin_count: int
) -> dict[str, EqualWidthBins]:
    """Fit bins to the range of each column's finite values. A constant or empty column gets a range of width 1."""
    bounds = df.agg(
        *[
            F.array(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
            for name in columns
        ]
    ).first()
    bins = {}
    for name, (low, high) in zip(columns, bounds):
        margin = 0.5 if low == high else 0.0
        bins[name] = EqualWidthBins(
            (low or 0.0) - margin, (high or 0.0) + margin, bin_count
        )
    return bins


def compute_equal_width_histograms(
    df: DataFrame, bins: Mapping[str, EqualWidthBins]
) -> DataFrame:
    """Compute count, density and cumulative share per bin, including empty bins, for each column that has values."""
    bin_indices = stack(
        "column_name",
        {name: {"bin_no": spec.number_of(name)} for name, spec in bins.items()},
    )
    keys = ["column_name", "bin_no"]
    counts_df = (
        df.select(bin_indices).groupBy(keys).agg(F.count("*").alias("value_count"))
    )
    all_bins_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, n, spec.low + n * spec.width, spec.width)
            for name, spec in bins.items()
            for n in range(spec.count)
        ],
        "column_name string, bin_no int, lower_edge double, width double",
    )
    window = Window.partitionBy("column_name")
    return (
        fill_missing_groups(counts_df, all_bins_df, keys, ["value_count"])
        .withColumn("total", F.sum("value_count").over(window))
        .filter("total > 0")
        .select(
            *keys,
            "lower_edge",
            (F.col("lower_edge") + F.col("width")).alias("upper_edge"),
            "value_count",
            (F.col("value_count") / (F.col("width") * F.col("total"))).alias("density"),
            (
                F.sum("value_count").over(window.orderBy("bin_no")) / F.col("total")
            ).alias("cumulative_share"),
        )
    )


def compute_pairwise_histograms(
    df: DataFrame, bins: Mapping[str, EqualWidthBins], count_column: str
) -> DataFrame:
    """Compute a 2D histogram for every pair of columns, giving a scatter-plot matrix without sampling."""
    pairs = list(combinations(sorted(bins), 2))
    binned_df = df.select(
        [spec.number_of(name).alias(name) for name, spec in bins.items()]
    )
    cells = F.arrays_zip(
        F.array(*[a for a, _ in pairs]).alias("bin_a"),
        F.array(*[b for _, b in pairs]).alias("bin_b"),
    )
    counts_df = (
        binned_df.select(F.posexplode(cells).alias("pair", "cell"))
        .groupBy("pair", "cell.bin_a", "cell.bin_b")
        .agg(F.count("*").alias(count_column))
        .dropna()
    )
    pair_names_df = create_local_dataframe(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    return counts_df.join(pair_names_df, "pair").select(
        "column_a", "column_b", "bin_a", "bin_b", count_column
    )


def bucket_index(value: Column, lower_bounds: Sequence[float]) -> Column:
    """Return the index of the last bound at or below the value, or null if there is none. Bounds must ascend."""
    if any(lower >= upper for lower, upper in pairwise(lower_bounds)):
        raise ValueError(f"Bounds must ascend: {lower_bounds}")
    return (
        F.nullif(
            sum_columns((value >= bound).cast("int") for bound in lower_bounds),
            F.lit(0),
        )
        - 1
    )


def compute_weighted_histogram(
    df: DataFrame, value: str, weight: str, edges: Sequence[float]
) -> DataFrame:
    """Compute row count, total weight and density between explicit edges; the last bin includes its upper edge."""
    valid_df = df.filter(
        F.col(value).between(edges[0], edges[-1]) & F.col(weight).isNotNull()
    )
    sums_df = valid_df.groupBy(bucket_index(F.col(value), edges[:-1])).agg(
        F.count("*"), F.sum(weight).cast("double")
    )
    totals_by_bin = {index: (count, mass) for index, count, mass in sums_df.collect()}
    total_mass = math.fsum(mass for _, mass in totals_by_bin.values())
    bins = []
    for index, (lower, upper) in enumerate(pairwise(map(float, edges))):
        count, mass = totals_by_bin.get(index, (0, 0.0))
        bins.append(
            (
                index,
                lower,
                upper,
                count,
                mass,
                mass / ((upper - lower) * total_mass) if total_mass else None,
            )
        )
    schema = "bin_no int, lower_edge double, upper_edge double, row_count bigint, weight double, density double"
    return create_local_dataframe(df.sparkSession, bins, schema)


def fixed_width_bin_index(value: Column, bin_width: float) -> Column:
    """Return the value's bin index for bins of width ``bin_width`` anchored at 0."""
    return F.floor(value / bin_width + EDGE_TOLERANCE).cast("int")


def nice_step(span: float, max_bins: int) -> float:
    """Return the smallest step of 1, 2 or 5 times a power of ten that covers ``span`` in ``max_bins`` steps."""
    if span <= 0:
        return 1.0
    min_step = span / max_bins * (1 - EDGE_TOLERANCE)
    exponent = math.floor(math.log10(min_step))
    return next(
        step
        for multiplier in (1, 2, 5, 10)
        if (step := float(f"{multiplier}e{exponent}")) >= min_step
    )


def recommend_bin_counts(summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the bin count and width recommended by seven standard rules for each summarised distribution."""
    n = F.col("value_count").cast("double")
    span = F.col("max_value") - F.col("min_value")
    skew_std_error = F.sqrt(F.when(n > 2, 6 * (n - 2) / ((n + 1) * (n + 3))))
    estimates = {
        "sqrt": F.sqrt(n),
        "sturges": F.log2(n) + 1,
        "rice": 2 * F.cbrt(n),
        "scott": F.try_divide(
            span, F.col("population_std") * F.cbrt(24 * math.sqrt(math.pi) / n)
        ),
        "fd": F.try_divide(span * F.cbrt(n), 2 * (F.col("q3") - F.col("q1"))),
        "doane": 1 + F.log2(n) + F.log2(1 + F.abs("skewness") / skew_std_error),
    }
    bin_counts = {
        rule: F.coalesce(F.when(span > 0, F.ceil(estimate - EDGE_TOLERANCE)), F.lit(1))
        for rule, estimate in estimates.items()
    }
    bin_counts["auto"] = F.greatest(bin_counts["fd"], bin_counts["sturges"])
    rules = stack(
        "rule", {rule: {"bin_count": count} for rule, count in bin_counts.items()}
    )
    return summary_df.select(*by, span.alias("span"), rules).select(
        *by,
        "rule",
        "bin_count",
        (F.col("span") / F.col("bin_count")).alias("bin_width"),
    )


def estimate_kernel_density(
    df: DataFrame, columns: Sequence[str], point_count: int
) -> DataFrame:
    """Estimate the Gaussian kernel density of each non-constant column on a uniform grid, using Scott's bandwidth.

    Values are pre-aggregated into counts, and each distinct value is expanded only to grid points within the cutoff.
    """
    values_df = unpivot_finite_values(df, columns)
    stats_df = values_df.groupBy("column_name").agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev("value")
    )
    grids_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, n, low, (high - low) / (point_count - 1), std * n**-0.2)
            for name, n, low, high, std in stats_df.collect()
            if low < high
        ],
        "column_name string, n bigint, low double, step double, bandwidth double",
    )
    centre = (F.col("value") - F.col("low")) / F.col("step")
    radius = _KERNEL_CUTOFF * F.col("bandwidth") / F.col("step")
    points_in_range = F.sequence(
        F.greatest(F.floor(centre - radius), F.lit(0)).cast("int"),
        F.least(F.ceil(centre + radius), F.lit(point_count - 1)).cast("int"),
    )
    grid_value = F.col("low") + F.col("point_no") * F.col("step")
    z = (grid_value - F.col("value")) / F.col("bandwidth")
    keys = ["column_name", "point_no"]
    kernel_sums_df = (
        values_df.groupBy("column_name", "value")
        .count()
        .join(grids_df, "column_name")
        .withColumn("point_no", F.explode(points_in_range))
        .groupBy(keys)
        .agg(F.sum(F.col("count") * F.exp(z * z / -2)).alias("mass"))
    )
    all_points_df = grids_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(point_count - 1)))
    )
    kernel_mean = F.col("mass") / (F.col("n") * math.sqrt(2 * math.pi))
    density = F.when(kernel_mean < _MIN_DENSITY, 0.0).otherwise(
        kernel_mean / F.col("bandwidth")
    )
    return fill_missing_groups(kernel_sums_df, all_points_df, keys, ["mass"]).select(
        *keys, grid_value.alias("grid_value"), density.alias("density")
    )
