"""Nearest-neighbour regression."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.operators.neighbours.search import ProbeLimits, find_nearest_neighbours


def labelled_points(
    train_df: DataFrame, key_col: str, features: Sequence[str], label_col: str
) -> DataFrame:
    """Project the training rows to the neighbour search schema. No further fitting is needed."""
    return train_df.select(
        F.col(key_col).alias("id"),
        F.col(label_col).cast("double").alias("label"),
        F.array(*features).alias("vector"),
    )


def with_neighbours(
    df: DataFrame,
    features: Sequence[str],
    points_df: DataFrame,
    k: int,
    probes: ProbeLimits | None = None,
) -> DataFrame:
    """Replace the features with the arrays ``ids``, ``labels`` and ``distances`` of the ``k`` nearest points."""
    return find_nearest_neighbours(
        df.withColumn("vector", F.array(*features)).drop(*features),
        points_df,
        k,
        probes=probes,
    )


def mean_label(k: Column | int) -> Column:
    """Return the mean label of a row's first ``k`` neighbours, or null if it has none."""
    labels = F.slice("labels", 1, k)
    return F.try_divide(
        F.aggregate(labels, F.lit(0.0), lambda total, label: total + label),
        F.size(labels),
    )
