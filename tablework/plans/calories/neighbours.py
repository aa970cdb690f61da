"""KNN regression that predicts each test member's calories burned from the nearest training members."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.models.knn import labelled_points, mean_label, with_neighbours
from tablework.operators.metrics import regression_metrics
from tablework.operators.neighbours.search import ProbeLimits
from tablework.operators.sampling import is_test, is_train
from tablework.plans.calories.dataset import FEATURES, LABEL
from tablework.sources.tables import create_local_dataframe

MAX_K = 30


def training_points(scaled_df: DataFrame) -> DataFrame:
    return labelled_points(scaled_df.filter(is_train()), "member_id", FEATURES, LABEL)


def compare_k(neighbours_df: DataFrame, max_k: int = MAX_K) -> DataFrame:
    """Compute test RMSE and R-squared for each ``k`` up to ``max_k``, reusing one search for ``max_k`` neighbours."""
    candidates_df = neighbours_df.filter(is_test()).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(max_k)))
    )
    metrics_df = regression_metrics(
        candidates_df.withColumn("prediction", mean_label(F.col("k"))),
        LABEL,
        len(FEATURES),
        ["k"],
    )
    scores = sorted(
        metrics_df.filter(F.col("rmse").isNotNull()).select("k", "rmse", "r2").collect()
    )
    if not scores:
        raise ValueError("Choosing k needs both train and test members.")
    min_rmse = min(score.rmse for score in scores)
    best_k = next(
        score.k for score in scores if math.isclose(score.rmse, min_rmse, rel_tol=1e-12)
    )
    rows = [(*score, score.k == best_k) for score in scores]
    return create_local_dataframe(
        neighbours_df.sparkSession,
        rows,
        "k int, rmse double, r2 double, is_best boolean",
    )


def find_approximate_neighbours(
    scaled_df: DataFrame, k: int = 5, probes: ProbeLimits = ProbeLimits()
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours in the training set, with a fixed search budget per test member."""
    neighbours_df = with_neighbours(
        scaled_df.filter(is_test()), FEATURES, training_points(scaled_df), k, probes
    )
    return (
        neighbours_df.withColumn("prediction", mean_label(k))
        .select(
            "member_id",
            "prediction",
            F.posexplode(F.arrays_zip("ids", "distances")).alias("index", "near"),
        )
        .select(
            "member_id",
            (F.col("index") + 1).alias("neighbour_no"),
            F.col("near.ids").alias("neighbour_id"),
            F.col("near.distances").alias("distance"),
            "prediction",
        )
    )
