"""Numeric expressions: missing values, exact rounding, ratios and seeded random numbers."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None).cast("double"))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def to_hundredths(value: Column | str) -> Column:
    """Convert a double to integer hundredths, rounding its decimal representation half away from zero.

    Equivalent to ``round(value, 2) * 100`` but avoids formatting each value as a decimal: a value reaches a
    rounding midpoint if and only if it is at least the double nearest to that midpoint.
    """
    magnitude = F.abs(value)
    floored = F.floor(magnitude * 100)
    return F.signum(value).cast("long") * (
        floored + (magnitude >= (2 * floored + 1) / 200).cast("long")
    )


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers exactly and round half away from zero.

    Integer arithmetic makes ties round consistently regardless of summation order.
    Returns null unless the denominator is positive.
    """
    scale = 10**decimals
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = denominator.cast(WIDE_INTEGER)
    biased_dividend = dividend * (2 * scale) + F.when(dividend < 0, -divisor).otherwise(
        divisor
    )
    return F.when(
        divisor > 0, F.call_function("div", biased_dividend, divisor * 2) / scale
    )


def rounded_sum(value: Column | str, decimals: int) -> Column:
    """Sum a group's values using decimal arithmetic and round half away from zero.

    Falls back to floating point on decimal overflow; doubles that large have no fractional digits anyway.
    """
    as_decimal = as_column(value).try_cast("decimal(38,18)")
    exact_sum = F.when(
        F.count(as_decimal) == F.count(value), F.round(F.try_sum(as_decimal), decimals)
    )
    return F.coalesce(exact_sum.cast("double"), F.round(F.sum(value), decimals))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if the group is empty or all null."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(value: Column | str, total: Column | str) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(value) * 100.0, total)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def weighted_sum(
    columns: Iterable[Column | str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the row-wise weighted sum plus ``offset``. Zero-weight columns are not read."""
    terms = [
        as_column(column) * float(weight)
        for column, weight in zip(columns, weights)
        if weight
    ]
    return sum_columns([F.lit(float(offset)), *terms])


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-value))


def logistic(values: np.ndarray) -> np.ndarray:
    """NumPy equivalent of :func:`sigmoid`, for use inside tasks."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample in [0, 1) determined only by the seed, the salt and the row's keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Different salts
    produce independent samples.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.lit(salt), *keys), 11
    ) / float(2**53)


def keyed_uniforms(keys: np.ndarray, count: int, *seeds: int) -> np.ndarray:
    """NumPy counterpart of :func:`seeded_uniform`: draw ``count`` samples per hashed key, independent across seeds."""
    offsets, multipliers = (
        np.random.default_rng(seeds).integers(2**64, size=(2, count), dtype=np.uint64)
        | 1
    )
    mixed = (keys.astype(np.uint64)[:, None] + offsets) * multipliers
    return (((mixed ^ mixed >> 32) * offsets) >> 11) / 2**53
