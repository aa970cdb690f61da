"""Feature preprocessing for numeric and categorical columns.

Each step is fitted once and can then be applied to any DataFrame, so a saved model transforms new data the same
way as its training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_columns, clip, finite_or_null
from tablework.operators.distributions import (
    FENCE_FACTOR,
    compute_distribution,
    quantile,
)
from tablework.operators.encoding import get_distinct_categories
from tablework.operators.reshaping import unpivot_finite_values
from tablework.session import run_concurrently


def _mean(value: Column) -> Column:
    """Return a mean aggregate that is exact for constant columns, avoiding floating-point rounding error."""
    return F.when(F.min(value) < F.max(value), F.avg(value)).otherwise(F.min(value))


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values with the mean for numeric columns and the mode for categorical columns."""

    means: dict[str, float | None]
    modes: dict[str, str]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> Self:
        """Compute means and modes, treating NaN and infinities as missing. Ties for the mode use the smallest value."""
        means = df.agg(
            *[_mean(finite_or_null(name)).alias(name) for name in numeric_cols]
        )
        counts = (
            get_distinct_categories(df, categorical_cols)
            .groupBy("column_name", "category")
            .count()
        )
        modes = counts.groupBy("column_name").agg(
            F.min_by("category", F.struct(-F.col("count"), "category"))
        )
        mean_row, mode_rows = run_concurrently(
            df.sparkSession, means.first, modes.collect
        )
        return cls(mean_row.asDict(), dict(mode_rows))

    def apply(self, df: DataFrame) -> DataFrame:
        imputed = {
            name: F.coalesce(finite_or_null(name), F.lit(mean))
            for name, mean in self.means.items()
        }
        return df.withColumns(
            imputed
            | {name: F.coalesce(name, F.lit(mode)) for name, mode in self.modes.items()}
        )

    def changes(self) -> Column:
        """Count the values in each row that :meth:`apply` would impute."""
        values = [
            finite_or_null(name)
            for name, mean in self.means.items()
            if mean is not None
        ]
        values += [F.col(name) for name in self.modes]
        return sum_columns(
            [F.lit(0), *[value.isNull().cast("int") for value in values]]
        )


@dataclass(frozen=True)
class OutlierCapper:
    """Clips outliers to each column's interquartile range (IQR) fences."""

    fences: dict[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], factor: float = FENCE_FACTOR
    ) -> Self:
        """Compute the fences ``Q1 - factor * IQR`` and ``Q3 + factor * IQR`` from exact quartiles."""
        distribution = compute_distribution(
            unpivot_finite_values(df, columns), ["column_name"]
        )
        quartiles = (
            distribution.groupBy("column_name")
            .agg(quantile(0.25), quantile(0.75))
            .collect()
        )
        return cls(
            {
                name: (q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))
                for name, q1, q3 in sorted(quartiles)
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: clip(F.col(name), *bounds) for name, bounds in self.fences.items()}
        )

    def changes(self) -> Column:
        """Count the values in each row that :meth:`apply` would clip."""
        outlier_flags = [
            F.when(~F.col(name).between(*bounds), 1).otherwise(0)
            for name, bounds in self.fences.items()
        ]
        return sum_columns([F.lit(0), *outlier_flags])


@dataclass(frozen=True)
class Standardiser:
    """Centres columns and divides them by their population standard deviation, or by 1 if they are constant."""

    moments: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        value = F.col("value")
        stddev = F.when(F.min(value) < F.max(value), F.stddev_pop(value))
        stats_rows = (
            unpivot_finite_values(df, columns)
            .groupBy("column_name")
            .agg(_mean(value), stddev)
            .collect()
        )
        moments = {name: (mean, scale or 1.0) for name, mean, scale in stats_rows}
        return cls({name: moments.get(name, (None, 1.0)) for name in columns})

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: (F.col(name) - mean) / scale
                for name, (mean, scale) in self.moments.items()
            }
        )
