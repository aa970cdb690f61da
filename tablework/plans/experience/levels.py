"""Train, evaluate and explain proportional-odds and binary logit models of experience level."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.models.discriminant import discriminant_axes
from tablework.models.explanations import fit_local_surrogates
from tablework.models.ordinal import OrdinalModel, ModelVariant, fit_ordinal_models
from tablework.operators.metrics import (
    classification_metrics,
    confusion_matrix,
    ranking_metrics,
)
from tablework.operators.preparation import Standardiser
from tablework.operators.reshaping import stack
from tablework.operators.sampling import is_test, is_train, split_by_id
from tablework.plans.gym.members import NUMERIC, SEED
from tablework.session import run_concurrently, materialize, get_task_count

log = logging.getLogger(__name__)

LABEL = "experience_level"
LEVELS = (1, 2, 3)
FEATURES = tuple(name for name in NUMERIC if name != LABEL)
METRICS = ("accuracy", "precision", "recall", "f1", "auc", "average_precision")


def level_index() -> Column:
    """Return the level as the zero-based class index the models expect."""
    return F.col(LABEL) - LEVELS[0]


def standardise_members(members: DataFrame, by_train_only: bool = False) -> DataFrame:
    """Keep members with a valid level and complete features, assign a ``split`` and standardise the features."""
    features = [finite_or_null(name).alias(name) for name in FEATURES]
    labelled_df = members.filter(F.col(LABEL).isin(*LEVELS))
    complete_df = labelled_df.select(
        "member_id", split_by_id("member_id").alias("split"), LABEL, *features
    ).dropna()
    return Standardiser.fit(
        complete_df.filter(is_train()) if by_train_only else complete_df, FEATURES
    ).apply(complete_df)


def fit_proportional_odds(
    df: DataFrame, variant: ModelVariant | None = None
) -> OrdinalModel:
    """Fit a proportional-odds model on the training set by maximum likelihood."""
    train_df = df.filter(is_train())
    return fit_ordinal_models(
        train_df,
        FEATURES,
        level_index(),
        len(LEVELS),
        F.lit(0),
        [variant or ModelVariant()],
    )[0]


def with_predicted_level(scored_df: DataFrame) -> DataFrame:
    """Expand the ``chances`` array into ``p1`` to ``p3`` and add the most probable level (the lowest on ties)."""
    probabilities = {
        f"p{level}": F.col("chances")[index] for index, level in enumerate(LEVELS)
    }
    predicted_level = F.element_at(
        F.lit(list(LEVELS)),
        F.array_position("chances", F.array_max("chances")).cast("int"),
    )
    return scored_df.withColumns(
        {**probabilities, "predicted_level": predicted_level}
    ).drop("chances", *FEATURES)


def predict_by_proportional_odds(members: DataFrame) -> DataFrame:
    """Predict each member's level probabilities with the proportional-odds model."""
    scaled_df = standardise_members(members)
    return _predict_and_report(
        "Proportional odds", scaled_df, fit_proportional_odds(scaled_df).chances()
    )


def fit_binary_logits(df: DataFrame, penalty: float = 1.0) -> list[OrdinalModel]:
    """Fit a logistic model of P(label > level) on the training set for each level except the highest."""

    def fit_threshold_model(level: int) -> OrdinalModel:
        exceeds_level = (F.col(LABEL) > level).cast("int")
        return fit_ordinal_models(
            df.filter(is_train()),
            FEATURES,
            exceeds_level,
            2,
            F.lit(0),
            [ModelVariant(penalty=penalty)],
        )[0]

    return run_concurrently(
        df.sparkSession, *[partial(fit_threshold_model, level) for level in LEVELS[:-1]]
    )


def predict_by_binary_logits(members: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Predict level probabilities as differences between adjacent threshold models; these can be negative."""
    scaled_df = standardise_members(members)
    exceedance_probs = [
        model.chances()[1] for model in fit_binary_logits(scaled_df, penalty)
    ]
    probabilities = F.array(
        *[
            p_at_least - p_above
            for p_at_least, p_above in pairwise(
                [F.lit(1.0), *exceedance_probs, F.lit(0.0)]
            )
        ]
    )
    predictions = _predict_and_report("Binary logits", scaled_df, probabilities)
    cells = sorted(
        compute_confusion_matrix(predictions)
        .select("actual_level", "predicted_level", "member_count")
        .collect()
    )
    log.info(
        "Test members by actual and predicted level: %s",
        [tuple(cell) for cell in cells],
    )
    return predictions


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count test set members by actual and predicted level."""
    test_df = predictions.filter(is_test()).withColumnRenamed(LABEL, "actual_level")
    matrix = confusion_matrix(test_df, "actual_level", "predicted_level", LEVELS)
    return matrix.withColumnRenamed("row_count", "member_count")


def evaluate_predictions(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all :data:`METRICS`. Ranking metrics are one-vs-rest and are null unless every level is present."""
    one_vs_rest = {
        str(level): {"score": F.col(f"p{level}"), "truth": F.col(LABEL) == level}
        for level in LEVELS
    }
    level_scores = predictions.select(*by, stack("level", one_vs_rest))
    all_levels_present = F.min("positives") > 0
    weighted_precision = F.sum(F.col("average_precision") * F.col("positives")) / F.sum(
        "positives"
    )
    ranking_df = (
        ranking_metrics(level_scores, [*by, "level"])
        .groupBy(*by)
        .agg(
            F.when(all_levels_present, F.avg("auc")).alias("auc"),
            F.when(all_levels_present, weighted_precision).alias("average_precision"),
        )
    )
    classification_df = classification_metrics(
        predictions, LABEL, "predicted_level", LEVELS, by
    )
    metrics_df = classification_df.unionByName(ranking_df, allowMissingColumns=True)
    aggregations = [
        F.max(name).alias(name) for name in metrics_df.columns if name not in by
    ]
    return (
        metrics_df.groupBy(*by)
        .agg(*aggregations)
        .withColumnRenamed("row_count", "member_count")
    )


def evaluate_binary_logits(members: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Evaluate the binary logits with classification metrics on the test set and ranking metrics on all members."""
    predictions = predict_by_binary_logits(members, penalty)
    overall_metrics = evaluate_predictions(predictions).first()
    test_metrics = classification_metrics(
        predictions.filter(is_test()), LABEL, "predicted_level", LEVELS
    )
    ranking_columns = [
        F.lit(overall_metrics[name]).cast("double").alias(name)
        for name in ("auc", "average_precision")
    ]
    member_count = (
        F.lit(overall_metrics.member_count).cast("long").alias("member_count")
    )
    return test_metrics.select(member_count, "*", *ranking_columns).withColumnRenamed(
        "row_count", "test_count"
    )


def explain_binary_logits(
    members: DataFrame, level: int = 2, penalty: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Explain the binary logits' probability of ``level`` with a local surrogate for each test member.

    The models take features standardised over all members, while the surrogate coefficients are per standard
    deviation of the training set.
    """
    scaled_df = standardise_members(members)
    models = fit_binary_logits(scaled_df, penalty)
    train_scaler = Standardiser.fit(scaled_df.filter(is_train()), FEATURES)
    means, stddevs = zip(*[train_scaler.moments[name] for name in FEATURES])
    class_index = LEVELS.index(level)

    def predict_probability(points: np.ndarray) -> np.ndarray:
        exceedance_probs = [
            1.0,
            *[model.chances_at(points * stddevs + means)[:, 1] for model in models],
            0.0,
        ]
        return exceedance_probs[class_index] - exceedance_probs[class_index + 1]

    test_df = train_scaler.apply(scaled_df.filter(is_test())).repartition(
        get_task_count(members.sparkSession)
    )
    return fit_local_surrogates(
        test_df, "member_id", FEATURES, predict_probability, seed
    )


def explain_test_members(
    members: DataFrame, level: int = 2, seed: int = SEED
) -> DataFrame:
    """Explain the proportional-odds probability of ``level`` with a local surrogate for each test member."""
    scaled_df = standardise_members(members, by_train_only=True)
    model = fit_proportional_odds(scaled_df)
    class_index = LEVELS.index(level)
    test_df = scaled_df.filter(is_test()).repartition(
        get_task_count(members.sparkSession)
    )
    return fit_local_surrogates(
        test_df,
        "member_id",
        FEATURES,
        lambda points: model.chances_at(points)[:, class_index],
        seed,
    )


def project_onto_discriminants(members: DataFrame) -> DataFrame:
    """Project members onto the top two linear discriminant axes, returning null for any axis that does not exist."""
    scaled_df = standardise_members(members)
    axes = discriminant_axes(scaled_df, FEATURES, LABEL, LEVELS)
    null_column = F.lit(None).cast("double")
    return scaled_df.select(
        "member_id",
        LABEL,
        *[axes.get(name, null_column).alias(name) for name in ("ld1", "ld2")],
    )


def _predict_and_report(
    model_name: str, df: DataFrame, probabilities: Column
) -> DataFrame:
    predictions = materialize(
        with_predicted_level(df.withColumn("chances", probabilities))
    )
    test_metrics = classification_metrics(
        predictions.filter(is_test()), LABEL, "predicted_level", LEVELS
    )
    log.info("%s on the test members: %s", model_name, test_metrics.first().asDict())
    return predictions
