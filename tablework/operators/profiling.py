"""Data profiling: missing values, summary statistics, value counts, correlation and mutual information."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from tablework.functions.numbers import finite_or_null, sum_or_zero, nan_to_null
from tablework.operators.blocks import sum_over_rows
from tablework.operators.distributions import QUARTILES, compute_distribution, summarize
from tablework.operators.encoding import get_distinct_categories
from tablework.operators.reshaping import (
    unpivot_finite_values,
    stack,
    fill_missing_groups,
)
from tablework.sources.tables import create_local_dataframe

# Mutual information below this many nats is floating-point noise from adding and subtracting equal entropies.
_MUTUAL_INFORMATION_TOLERANCE = 1e-13
# A column is constant if rounding error in its mean explains all but this fraction of its squared deviations.
_VARIANCE_TOLERANCE = 1e-6


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's kind (number or text) and its missing, non-missing and exact distinct counts.

    Nulls, NaNs and empty strings count as missing.
    """

    def normalize_to_string(field: StructField) -> Column:
        value = df[f"`{field.name}`"]
        if isinstance(field.dataType, DoubleType | FloatType):
            value = nan_to_null(value) + 0.0
        return F.nullif(value.cast("string"), F.lit(""))

    values = stack(
        "column_name",
        {field.name: {"value": normalize_to_string(field)} for field in df.schema},
    )
    is_missing = F.col("value").isNull()
    counts = {
        "row_count": F.sum("count"),
        "missing_count": sum_or_zero(F.when(is_missing, F.col("count"))),
        "present_count": sum_or_zero(F.when(~is_missing, F.col("count"))),
        "distinct_count": F.count("value"),
    }
    column_stats = (
        df.select(values)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    types = [
        (field.name, isinstance(field.dataType, NumericType)) for field in df.schema
    ]
    columns = create_local_dataframe(
        df.sparkSession, types, "column_name string, numeric boolean"
    )
    kind = F.when(F.col("numeric") & (F.col("present_count") > 0), "number").otherwise(
        "text"
    )
    profile = fill_missing_groups(column_stats, columns, ["column_name"], list(counts))
    return profile.select("column_name", kind.alias("kind"), *counts)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    keys = ["column_name"]
    summaries = summarize(
        compute_distribution(unpivot_finite_values(df, columns), keys), keys
    )
    names = create_local_dataframe(df.sparkSession, zip(columns), "column_name string")
    return fill_missing_groups(summaries, names, keys, ["value_count"]).select(
        *keys, "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def category_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Return each category's count and its share of the column's non-null values."""
    totals = df.agg(*[F.count(name).alias(name) for name in columns]).unpivot(
        [], None, "column_name", "total"
    )
    counts = (
        get_distinct_categories(df, columns)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias(count_col))
    )
    return (
        counts.join(totals, "column_name")
        .withColumn("share", F.col(count_col) / F.col("total"))
        .drop("total")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are finite.

    The correlation is null if either column is constant over those rows. A two-pass algorithm (pairwise means,
    then deviations) avoids precision loss for large values with low variance.
    """
    values = [finite_or_null(name) for name in columns]

    def compute_pairwise_sums(block: np.ndarray) -> np.ndarray:
        finite_mask = np.isfinite(block).astype(float)
        return np.array(
            [finite_mask.T @ finite_mask, finite_mask.T @ np.nan_to_num(block)]
        )

    counts, sums = sum_over_rows(df, values, compute_pairwise_sums)
    means = sums / np.maximum(counts, 1)

    def compute_pairwise_moments(block: np.ndarray) -> np.ndarray:
        """Sum the deviations, squared deviations and cross products.

        Entry ``[a, b]`` describes column ``b`` over the rows where ``a`` is also present.
        """
        moments = np.zeros((3, *means.shape))
        for a in range(len(columns)):
            dev_b = block - means[a]
            dev_a = block[:, [a]] - means[:, a]
            is_missing = np.isnan(dev_b + dev_a)
            dev_b[is_missing] = dev_a[is_missing] = 0
            moments[:, a] = (
                dev_b.sum(axis=0),
                np.vecdot(dev_b, dev_b, axis=0),
                np.vecdot(dev_b, dev_a, axis=0),
            )
        return moments

    mean_errors, mean_squares, cross_products = sum_over_rows(
        df, values, compute_pairwise_moments
    ) / np.maximum(counts, 1)
    variances = mean_squares - mean_errors**2
    has_variance = variances > _VARIANCE_TOLERANCE * mean_squares
    records = []
    for a, b in product(range(len(columns)), repeat=2):
        coefficient = None
        if has_variance[a, b] and has_variance[b, a]:
            covariance = (
                cross_products[min(a, b), max(a, b)]
                - mean_errors[a, b] * mean_errors[b, a]
            )
            coefficient = np.clip(
                covariance / np.sqrt(variances[a, b] * variances[b, a]), -1, 1
            )
        records.append((columns[a], columns[b], int(counts[a, b]), coefficient))
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return create_local_dataframe(df.sparkSession, records, schema)


def mutual_information(
    df: DataFrame, features: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Compute the mutual information in nats between each discrete feature and the label, where both are non-null.

    Uses ``H(feature) + H(label) - H(feature, label)``, with all counts from a single grouping sets aggregation.
    """
    values = stack(
        "feature",
        {name: {"category": value.cast("string")} for name, value in features.items()},
    )
    joint_counts = (
        df.select(F.col(label_col).alias("label"), values)
        .dropna()
        .groupBy("feature", "category", "label")
        .count()
    )
    grouping_sets = [
        ["feature", "category", "label"],
        ["feature", "category"],
        ["feature", "label"],
        ["feature"],
    ]
    cube = joint_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("count").alias("n")
    )
    is_marginal = F.col("category").isNull() != F.col("label").isNull()
    mutual_info = F.sum(
        F.when(is_marginal, -1).otherwise(1) * F.col("n") * F.log("n")
    ) / F.max("n")
    scores = cube.groupBy("feature").agg(
        F.max("n").alias("row_count"),
        F.when(mutual_info > _MUTUAL_INFORMATION_TOLERANCE, mutual_info).alias(
            "mutual_information"
        ),
    )
    names = create_local_dataframe(df.sparkSession, zip(features), "feature string")
    return fill_missing_groups(
        scores, names, ["feature"], ["row_count", "mutual_information"]
    )
