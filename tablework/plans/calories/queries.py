"""Calorie model queries over a directory containing the ``gym_members`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.histograms import (
    compute_equal_width_histograms,
    fit_equal_width_bins,
)
from tablework.operators.sampling import is_test
from tablework.plans.calories import jobs
from tablework.plans.calories.dataset import CalorieData
from tablework.plans.calories.neighbours import find_approximate_neighbours
from tablework.plans.gym.members import HISTOGRAM_BINS
from tablework.plans.gym.queries import load_members
from tablework.session import materialize, scratch_folder


def scaled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the preprocessed members with their split, standardised using training set statistics."""
    return _load_calorie_data(spark, tables).scaled()


def approximate_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return five approximate nearest neighbours from the training set for each test member."""
    return find_approximate_neighbours(_load_calorie_data(spark, tables).scaled())


def linear_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Train the linear model and return its coefficients."""
    return jobs.train_linear(
        _load_calorie_data(spark, tables), _scratch_model_folder(spark)
    ).summary


def batch_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and reload the linear model, then return each member's prediction and residual."""
    home_path = _scratch_model_folder(spark)
    jobs.train_linear(_load_calorie_data(spark, tables), home_path)
    return jobs.score_members(load_members(spark, tables), home_path)


def regression_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the linear model's regression metrics on the training and test sets."""
    return jobs.metrics_by_split(
        jobs.train_linear(
            _load_calorie_data(spark, tables), _scratch_model_folder(spark)
        ).predictions
    )


def residual_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """The distribution of the linear model's residuals on the test members."""
    residuals_df = materialize(
        batch_scoring(spark, tables).filter(is_test()).select("residual")
    )
    return compute_equal_width_histograms(
        residuals_df, fit_equal_width_bins(residuals_df, ["residual"], HISTOGRAM_BINS)
    )


def residual_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the test residuals of the gradient boosting and KNN models, each with its histogram bin."""
    return jobs.diagnose_residuals(
        _load_calorie_data(spark, tables), _scratch_model_folder(spark)
    )


def knn_select_k(spark: SparkSession, tables: str) -> DataFrame:
    """Return the KNN model's test error for each k, flagging the best k."""
    return jobs.train_knn(
        _load_calorie_data(spark, tables), _scratch_model_folder(spark)
    ).summary


def gradient_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Train the gradient boosting model and return its prediction for each member."""
    return jobs.train_boosting(
        _load_calorie_data(spark, tables), _scratch_model_folder(spark)
    ).predictions


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return the evaluation metrics of all three models, one row per model."""
    return jobs.compare_models(
        _load_calorie_data(spark, tables), _scratch_model_folder(spark)
    )


def _load_calorie_data(spark: SparkSession, tables: str) -> CalorieData:
    return CalorieData.fit(load_members(spark, tables))


def _scratch_model_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "calorie-models")
