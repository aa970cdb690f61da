"""Model evaluation metrics, computed from DataFrames of predictions for any number of groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import sum_columns, ratio_or_zero
from tablework.operators.ordering import with_running_sums
from tablework.operators.reshaping import fill_missing_groups
from tablework.sources.tables import create_local_dataframe

# Two-sided 95% critical values for the normal distribution, and for Student's t by degrees of freedom.
Z_CRITICAL_95 = 1.959964
T_CRITICAL_95 = {
    1: 12.7062,
    2: 4.3027,
    3: 3.1824,
    4: 2.7764,
    5: 2.5706,
    6: 2.4469,
    7: 2.3646,
    8: 2.3060,
    9: 2.2622,
}


def regression_metrics(
    predictions_df: DataFrame, label: str, feature_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, RMSE, MAE, MAPE, R-squared and adjusted R-squared for the ``prediction`` column.

    MAPE excludes rows whose label is 0. R-squared is null for a constant label. Adjusted R-squared is null in
    that case too, and when there are too few rows for the number of features.
    """
    actual = F.col(label).cast("double")
    residual = actual - F.col("prediction")
    n = F.count("*")
    mse = F.avg(residual * residual)
    r2 = F.when(F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual)))
    return predictions_df.groupBy(*by).agg(
        n.alias("row_count"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(residual)).alias("mae"),
        (100 * F.avg(F.abs(F.try_divide(residual, actual)))).alias("mape"),
        r2.alias("r2"),
        F.when(
            n > feature_count + 1, 1 - (1 - r2) * (n - 1) / (n - feature_count - 1)
        ).alias("adjusted_r2"),
    )


def precision_recall_f1(
    true_positives: Column, predicted_count: Column, actual_count: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from one class's counts. Division by zero returns 0."""
    return {
        "precision": ratio_or_zero(true_positives, predicted_count),
        "recall": ratio_or_zero(true_positives, actual_count),
        "f1": ratio_or_zero(2 * true_positives, predicted_count + actual_count),
    }


def classification_metrics(
    predictions_df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy with its 95% margin of error, and support-weighted precision, recall and F1."""
    n = F.count("*")
    is_correct = F.col(actual) == F.col(predicted)
    accuracy = F.try_divide(F.count_if(is_correct), n)
    weighted_terms = {"precision": [], "recall": [], "f1": []}
    for label in classes:
        in_class = F.col(actual) == label
        support = F.count_if(in_class)
        metrics = precision_recall_f1(
            F.count_if(is_correct & in_class),
            F.count_if(F.col(predicted) == label),
            support,
        )
        for name, metric in metrics.items():
            weighted_terms[name].append(metric * support)
    return predictions_df.groupBy(*by).agg(
        n.alias("row_count"),
        accuracy.alias("accuracy"),
        (Z_CRITICAL_95 * F.sqrt(F.try_divide(accuracy * (1 - accuracy), n))).alias(
            "accuracy_margin"
        ),
        *[
            F.try_divide(sum_columns(terms), n).alias(name)
            for name, terms in weighted_terms.items()
        ],
    )


def confusion_matrix(
    predictions_df: DataFrame, actual: str, predicted: str, classes: Sequence[int]
) -> DataFrame:
    """Count rows for every actual/predicted class pair, including empty pairs, and add totals per actual class."""
    keys = [actual, predicted]
    pairs = [
        (actual_class, predicted_class)
        for actual_class in classes
        for predicted_class in classes
    ]
    all_pairs_df = create_local_dataframe(
        predictions_df.sparkSession, pairs, f"{actual} int, {predicted} int"
    )
    counts_df = predictions_df.groupBy(keys).agg(F.count("*").alias("row_count"))
    actual_total = F.sum("row_count").over(Window.partitionBy(actual))
    return fill_missing_groups(counts_df, all_pairs_df, keys, ["row_count"]).withColumn(
        "actual_total", actual_total
    )


def ranking_metrics(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC and average precision of the ``score`` column against the boolean ``truth`` column.

    Tied scores get half credit in the AUC. AUC is null unless both classes occur, and average precision is
    null without positives. Rows are pre-aggregated by distinct score, which avoids pairwise row comparisons.
    """
    counts_df = predictions_df.groupBy(*by, "score").agg(
        F.count_if("truth").alias("hits"), F.count_if(~F.col("truth")).alias("misses")
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    ranked_df = with_running_sums(
        counts_df, {"hits": positives, "misses": negatives}, [F.desc("score")], by
    )
    negatives_below = F.col("misses_total") - F.col("misses_so_far") + negatives / 2
    precision = F.col("hits_so_far") / (F.col("hits_so_far") + F.col("misses_so_far"))
    return ranked_df.groupBy(*by).agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positives"),
        F.try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )
