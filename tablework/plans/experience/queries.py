"""Experience model queries over a folder containing the ``gym_members`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.sampling import is_test
from tablework.plans.experience import importance, levels, tuning
from tablework.plans.gym.queries import load_members
from tablework.session import scratch_folder, repartition_small_scan


def ordinal_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each member's level probabilities with the proportional-odds model."""
    return levels.predict_by_proportional_odds(load_members(spark, tables))


def binary_logits(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each member's level probabilities with one logistic model per threshold."""
    return levels.predict_by_binary_logits(load_members(spark, tables))


def binary_logit_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute evaluation metrics for the binary logits."""
    return levels.evaluate_binary_logits(load_members(spark, tables))


def binary_logit_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each test member's local feature weights for the binary logits."""
    return levels.explain_binary_logits(load_members(spark, tables))


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count test set members by actual and predicted level."""
    return levels.compute_confusion_matrix(ordinal_regression(spark, tables))


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of the proportional-odds model on the test members."""
    return levels.evaluate_predictions(
        ordinal_regression(spark, tables).filter(is_test())
    )


def local_explanations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each test member's local feature weights for the proportional-odds model."""
    return levels.explain_test_members(load_members(spark, tables))


def discriminant_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Project members onto the linear discriminant axes for experience level."""
    return levels.project_onto_discriminants(load_members(spark, tables))


def grid_search(spark: SparkSession, tables: str) -> DataFrame:
    """Compute cross-validation metrics for each pair of outer bounds."""
    return tuning.search_outer_bounds(
        repartition_small_scan(load_members(spark, tables))
    )


def penalty_search(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-fold accuracy for each penalty strength."""
    return tuning.search_penalty(load_members(spark, tables))


def forest_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by random forest importance."""
    return importance.rank_by_forest(
        load_members(spark, tables), scratch_folder(spark, "forest-importance")
    )


def mutual_information(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by mutual information with the experience level."""
    return importance.rank_by_mutual_information(
        load_members(spark, tables), scratch_folder(spark, "information")
    )
