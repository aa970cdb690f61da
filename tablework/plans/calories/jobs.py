"""Training, persistence, run logging and batch scoring for the three calorie models.

Artifacts are stored under ``home_path``: one directory per model, plus the shared ``metrics`` run log.
Each model version includes the preprocessing steps it was trained with.
"""

import logging
import time
from dataclasses import asdict
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.models.boosting import BoostedTrees, BoostingParams
from tablework.models.knn import mean_label, with_neighbours
from tablework.models.linear import LinearModel
from tablework.operators.histograms import (
    compute_equal_width_histograms,
    fit_equal_width_bins,
)
from tablework.operators.metrics import regression_metrics
from tablework.operators.sampling import is_test, is_train
from tablework.plans.calories.dataset import FEATURES, LABEL, CalorieData
from tablework.plans.calories.neighbours import MAX_K, compare_k, training_points
from tablework.plans.gym.members import HISTOGRAM_BINS
from tablework.session import materialize_as_table
from tablework.sources.filesystem import HadoopPath
from tablework.sources.run_log import log_runs
from tablework.sources.tables import create_local_dataframe
from tablework.sources.versions import publish_parquet, publish_version, require_version

log = logging.getLogger(__name__)

LINEAR = "Linear_Regression"
KNN = "KNN_Regression"
BOOSTING = "Gradient_Boosting"

# Metrics written to the run log for each split.
_LOGGED_METRICS = {
    "train": ("rmse", "mae", "r2"),
    "test": ("rmse", "mae", "r2", "mape", "adjusted_r2"),
}


class TrainingResult(NamedTuple):
    """Output of a training job: the model summary, predictions and run log entry."""

    summary: DataFrame
    predictions: DataFrame
    run: DataFrame


def train_linear(data: CalorieData, home_path: str) -> TrainingResult:
    """Fit and save the linear model, replacing its previous run log entry. The summary lists its coefficients."""
    start_time = time.perf_counter()
    model = LinearModel.fit(data.scaled().filter(is_train()), FEATURES, LABEL)
    training_seconds = time.perf_counter() - start_time
    _save_model(data, home_path, LINEAR, asdict(model))
    terms = [("intercept", model.intercept), *model.coefficients.items()]
    summary_df = create_local_dataframe(
        data.prepared.sparkSession, terms, "term string, coefficient double"
    )
    scored_df = data.scaled().withColumn("prediction", model.prediction())
    return _log_training_run(summary_df, scored_df, home_path, LINEAR, training_seconds)


def train_knn(
    data: CalorieData, home_path: str, max_k: int = MAX_K, k: int = 0
) -> TrainingResult:
    """Save and log a KNN model with the given ``k``, or with the best value up to ``max_k`` if ``k`` is 0.

    The summary lists the test error for each number of neighbours evaluated.
    """
    start_time = time.perf_counter()
    points_df = training_points(data.scaled())
    search_k = k or max_k
    test_neighbours_df = materialize_as_table(
        with_neighbours(data.scaled().filter(is_test()), FEATURES, points_df, search_k),
        "tested",
    )
    summary_df = compare_k(test_neighbours_df, search_k)
    k = k or summary_df.filter("is_best").first().k
    training_seconds = time.perf_counter() - start_time
    _save_model(data, home_path, KNN, {"k": k}, points_df)
    neighbours_df = test_neighbours_df.unionByName(
        with_neighbours(data.scaled().filter(is_train()), FEATURES, points_df, k)
    )
    scored_df = materialize_as_table(
        _select_predictions(neighbours_df.withColumn("prediction", mean_label(k))),
        "predictions",
    )
    return _log_training_run(summary_df, scored_df, home_path, KNN, training_seconds)


def train_boosting(
    data: CalorieData,
    home_path: str,
    trees: int = 100,
    learning_rate: float = 0.1,
    depth: int = 3,
    subsample: float = 0.8,
) -> TrainingResult:
    """Fit, save and log gradient-boosted trees on unscaled features. The summary is the training error history."""
    start_time = time.perf_counter()
    params = BoostingParams(
        trees=trees, depth=depth, learning_rate=learning_rate, row_share=subsample
    )
    model = BoostedTrees.fit(
        data.prepared.filter(is_train()), FEATURES, LABEL, ["member_id"], params
    )
    training_seconds = time.perf_counter() - start_time
    _save_model(data, home_path, BOOSTING, asdict(model))
    summary_df = create_local_dataframe(
        data.prepared.sparkSession,
        model.trace,
        "trees int, train_mse double, train_r2 double",
    )
    scored_df = data.prepared.withColumn("prediction", model.prediction())
    return _log_training_run(
        summary_df, scored_df, home_path, BOOSTING, training_seconds
    )


def compare_models(data: CalorieData, home_path: str, trees: int = 100) -> DataFrame:
    """Train all three models on the same split and return their run log entries."""
    results = (
        train_linear(data, home_path),
        train_knn(data, home_path),
        train_boosting(data, home_path, trees),
    )
    return reduce(DataFrame.union, [result.run for result in results])


def diagnose_residuals(
    data: CalorieData,
    home_path: str,
    trees: int = 100,
    learning_rate: float = 0.1,
    depth: int = 3,
    subsample: float = 0.8,
    k: int = 5,
) -> DataFrame:
    """Train the boosted and the nearest-neighbour model as given, and bin their residuals on the test members.

    Each model's residuals and their histogram, empty bins included, are published below ``home_path/residuals``.
    """

    def publish_and_bin_residuals(model_name: str, result: TrainingResult) -> DataFrame:
        test_df = _with_residual(result.predictions.filter(is_test())).drop("split")
        residuals_df = publish_parquet(
            test_df.select(F.lit(model_name).alias("model"), "*"),
            f"{home_path}/residuals/{model_name}",
        )
        bins = fit_equal_width_bins(residuals_df, ["residual"], HISTOGRAM_BINS)
        histogram_df = publish_parquet(
            compute_equal_width_histograms(residuals_df, bins),
            f"{home_path}/residuals/{model_name}_histogram",
        )
        bin_counts_df = F.broadcast(
            histogram_df.select("bin_no", F.col("value_count").alias("bin_count"))
        )
        binned_df = residuals_df.withColumn(
            "bin_no", bins["residual"].number_of("residual")
        )
        return binned_df.join(bin_counts_df, "bin_no").select(
            *binned_df.columns, "bin_count"
        )

    boosting_result = train_boosting(
        data, home_path, trees, learning_rate, depth, subsample
    )
    return publish_and_bin_residuals(BOOSTING, boosting_result).union(
        publish_and_bin_residuals(KNN, train_knn(data, home_path, k=k))
    )


def score_members(members: DataFrame, home_path: str, model: str = LINEAR) -> DataFrame:
    """Score raw member records with a saved model and return the predictions and residuals."""
    spark = members.sparkSession
    model_dir = require_version(spark, f"{home_path}/{model}", "trained model")
    data = CalorieData.as_saved(members, model_dir)
    model_params = HadoopPath(spark, f"{model_dir}/model.json").read_json()
    if model == LINEAR:
        features_df = data.scaled()
        prediction = LinearModel(**model_params).prediction()
    elif model == BOOSTING:
        features_df = data.prepared
        prediction = BoostedTrees(**model_params).prediction()
    else:
        features_df = with_neighbours(
            data.scaled(),
            FEATURES,
            spark.read.parquet(f"{model_dir}/points"),
            model_params["k"],
        )
        prediction = mean_label(model_params["k"])
    return _with_residual(
        _select_predictions(features_df.withColumn("prediction", prediction))
    )


def metrics_by_split(scored_df: DataFrame) -> DataFrame:
    """Compute regression metrics separately for the training and test sets."""
    return regression_metrics(scored_df, LABEL, len(FEATURES), ["split"])


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.select("member_id", "split", LABEL, "prediction")


def _with_residual(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.withColumn("residual", F.col(LABEL) - F.col("prediction"))


def _save_model(
    data: CalorieData,
    home_path: str,
    model_name: str,
    model_params: dict[str, Any],
    points_df: DataFrame | None = None,
) -> None:
    spark = data.prepared.sparkSession
    with publish_version(spark, f"{home_path}/{model_name}") as model_dir:
        data.save_steps(model_dir)
        HadoopPath(spark, f"{model_dir}/model.json").write_json(model_params)
        if points_df is not None:
            points_df.write.parquet(f"{model_dir}/points")


def _log_training_run(
    summary_df: DataFrame,
    scored_df: DataFrame,
    home_path: str,
    model_name: str,
    training_seconds: float,
) -> TrainingResult:
    split_metrics = {
        row.split: row.asDict() for row in metrics_by_split(scored_df).collect()
    }
    metrics = {
        f"{split}_{key}": split_metrics.get(split, {}).get(key)
        for split, keys in _LOGGED_METRICS.items()
        for key in keys
    }
    sample_counts = {
        f"n_{split}_samples": split_metrics.get(split, {}).get("row_count", 0)
        for split in _LOGGED_METRICS
    }
    schema_fields = [
        "model string",
        "training_time_seconds double",
        *[f"{key} double" for key in metrics],
    ]
    schema_fields += ["n_features int", *[f"{key} bigint" for key in sample_counts]]
    row = (
        model_name,
        training_seconds,
        *metrics.values(),
        len(FEATURES),
        *sample_counts.values(),
    )
    run_df = create_local_dataframe(
        scored_df.sparkSession, [row], ", ".join(schema_fields)
    )
    log.info("%s: %s", model_name, metrics)
    log_runs(
        run_df,
        f"{home_path}/metrics",
        replace_by="model" if model_name == LINEAR else None,
    )
    return TrainingResult(summary_df, _select_predictions(scored_df), run_df)
