"""Gradient-boosted tree models of hourly rain: an amount regressor and an occurrence classifier."""

import logging
import time
from dataclasses import asdict, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.models.boosting import BoostedTrees, BoostingParams
from tablework.operators.metrics import regression_metrics
from tablework.operators.sampling import is_test, is_train, random_split
from tablework.session import materialize
from tablework.sources.filesystem import HadoopPath
from tablework.sources.versions import publish_version, require_version

log = logging.getLogger(__name__)

AMOUNT_FEATURES = ("temperature_2m", "month", "day", "hour")
OCCURRENCE_FEATURES = (
    "temperature_2m",
    "temp_change",
    "temp_3h_avg",
    "rain_3h_sum",
    "month",
    "day",
    "hour",
)

BOOSTING_PARAMS = BoostingParams(
    trees=100,
    depth=6,
    learning_rate=0.1,
    row_share=0.8,
    feature_share=0.8,
    leaf_penalty=1.0,
)

_KEY = ("city", "timestamp")


def train_amount_model(
    readings: DataFrame, model_path: str, trees: int = BOOSTING_PARAMS.trees
) -> DataFrame:
    """Train, evaluate and save the rain amount model, and return its prediction for every rainy reading.

    A ``report.json`` saved with the model records parameters, features, importances, metrics and row counts.
    """
    dataset = _prepare_dataset(
        readings.filter(F.col("rain") > 0), "rain", AMOUNT_FEATURES
    )
    params = replace(BOOSTING_PARAMS, trees=trees)
    start_time = time.perf_counter()
    model = BoostedTrees.fit(
        dataset.filter(is_train()), AMOUNT_FEATURES, "rain", _KEY, params
    )
    training_seconds = time.perf_counter() - start_time

    scored = dataset.select(
        *_KEY, "rain", "split", model.prediction().alias("prediction")
    )
    test_metrics = regression_metrics(
        scored.filter(is_test()), "rain", len(AMOUNT_FEATURES)
    ).first()
    rainy_count = dataset.count()
    total_count = readings.count()
    log.info(
        "%d of %d readings are rainy (%.2f%%).",
        rainy_count,
        total_count,
        100 * rainy_count / total_count,
    )
    log.info(
        "Rain amount on the test rows: RMSE %s, MAE %s, R² %s.",
        test_metrics.rmse,
        test_metrics.mae,
        test_metrics.r2,
    )
    _save_model(
        readings.sparkSession,
        model_path,
        model,
        params,
        metrics={
            "rmse": test_metrics.rmse,
            "mae": test_metrics.mae,
            "r2": test_metrics.r2,
            "training_seconds": training_seconds,
        },
        rows={
            "all": total_count,
            "train": rainy_count - test_metrics.row_count,
            "test": test_metrics.row_count,
        },
        rainy_percentage=100 * rainy_count / total_count,
    )
    return scored


def train_occurrence_model(
    curated: DataFrame, model_path: str, trees: int = BOOSTING_PARAMS.trees
) -> DataFrame:
    """Train and save the rain occurrence classifier, and return its prediction for every curated reading."""
    dataset = _prepare_dataset(curated, "is_rain", OCCURRENCE_FEATURES)
    params = replace(BOOSTING_PARAMS, trees=trees, classify=True)
    model = BoostedTrees.fit(
        dataset.filter(is_train()), OCCURRENCE_FEATURES, "is_rain", _KEY, params
    )
    _save_model(curated.sparkSession, model_path, model, params)
    scored = dataset.select(
        *_KEY, "is_rain", "split", model.prediction().alias("probability")
    )
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def load_model(spark: SparkSession, model_path: str) -> BoostedTrees:
    """Load the latest model version from ``model_path``, raising an error if none exists."""
    version_dir = require_version(spark, model_path, "trained model")
    return BoostedTrees(**HadoopPath(spark, f"{version_dir}/model.json").read_json())


def _prepare_dataset(
    readings: DataFrame, label: str, features: tuple[str, ...]
) -> DataFrame:
    return materialize(
        readings.select(
            *_KEY,
            label,
            *features,
            random_split(_KEY, BOOSTING_PARAMS.seed).alias("split"),
        )
    )


def _save_model(
    spark: SparkSession,
    model_path: str,
    model: BoostedTrees,
    params: BoostingParams,
    **metadata: Any,
) -> None:
    report = {
        "parameters": asdict(params),
        "features": model.features,
        "importances": model.importances,
        "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
        **metadata,
    }
    with publish_version(spark, model_path) as version_dir:
        HadoopPath(spark, f"{version_dir}/model.json").write_json(asdict(model))
        HadoopPath(spark, f"{version_dir}/report.json").write_json(report)
