"""Cross-validated hyperparameter searches for the experience models.

All folds and parameter combinations are fitted together, so a search makes as many passes over the data as one fit.
"""

import logging
import math
from collections.abc import Sequence
from itertools import product
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablework.models.ordinal import ModelVariant, cross_validate
from tablework.operators.metrics import T_CRITICAL_95
from tablework.operators.sampling import FOLDS, fold_by_id, is_test
from tablework.plans.experience import levels
from tablework.plans.experience.levels import FEATURES, LABEL, LEVELS, METRICS
from tablework.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

OUTER_BOUNDS = (5, 15, 20, 25)
INVERSE_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def search_outer_bounds(
    members: DataFrame, bounds: Sequence[int] = OUTER_BOUNDS
) -> DataFrame:
    """Return mean cross-validation metrics per pair of outer bounds; refit the best and log its test metrics."""
    scaled_df = levels.standardise_members(members)
    grid = list(product(bounds, bounds, range(FOLDS)))
    variants = [
        ModelVariant(held_out_fold=fold, bounds=(lb, ub)) for lb, ub, fold in grid
    ]
    scored_df = cross_validate(
        scaled_df,
        FEATURES,
        levels.level_index(),
        len(LEVELS),
        fold_by_id("member_id"),
        variants,
    )
    accuracy, *other_metrics = (F.avg(name).alias(name) for name in METRICS)
    margin = T_CRITICAL_95[FOLDS - 1] * F.stddev("accuracy") / math.sqrt(FOLDS)
    mean_metrics = (
        levels.evaluate_predictions(levels.with_predicted_level(scored_df), ["variant"])
        .join(
            _build_parameter_grid(members, grid, "lb int, ub int, fold int"), "variant"
        )
        .groupBy("lb", "ub")
        .agg(
            F.sum("member_count").alias("member_count"),
            accuracy,
            (F.avg("accuracy") - margin).alias("ci_low"),
            (F.avg("accuracy") + margin).alias("ci_high"),
            *other_metrics,
        )
    )
    results, best = _flag_best_setting(mean_metrics, ["lb", "ub"])

    best_model = levels.fit_proportional_odds(
        scaled_df, ModelVariant(bounds=(best.lb, best.ub))
    )
    test_df = levels.with_predicted_level(
        scaled_df.filter(is_test()).withColumn("chances", best_model.chances())
    )
    log.info(
        "Bounds %d and %d on the test members: %s",
        best.lb,
        best.ub,
        levels.evaluate_predictions(test_df).first().asDict(),
    )
    return results


def search_penalty(
    members: DataFrame, inverse_penalties: Sequence[float] = INVERSE_PENALTIES
) -> DataFrame:
    """Return per-fold accuracy of a beginner-vs-rest logistic model for each penalty strength."""
    grid = list(product(range(FOLDS), inverse_penalties))
    variants = [
        ModelVariant(held_out_fold=fold, penalty=1 / inverse_penalty)
        for fold, inverse_penalty in grid
    ]
    is_experienced = F.col(LABEL) > LEVELS[0]
    scaled_df = levels.standardise_members(members)
    scored_df = cross_validate(
        scaled_df,
        FEATURES,
        is_experienced.cast("int"),
        2,
        fold_by_id("member_id"),
        variants,
    )
    is_correct = (F.col("chances")[1] > 0.5) == is_experienced
    accuracies = (
        scored_df.join(
            _build_parameter_grid(members, grid, "fold int, inverse_penalty double"),
            "variant",
        )
        .groupBy("fold", "inverse_penalty")
        .agg(
            F.count("*").alias("member_count"),
            (F.count_if(is_correct) / F.count("*")).alias("accuracy"),
        )
    )
    return _flag_best_setting(accuracies, ["fold", "inverse_penalty"])[0]


def _build_parameter_grid(
    members: DataFrame, grid: Sequence[tuple], schema: str
) -> DataFrame:
    indexed_rows = [(variant, *params) for variant, params in enumerate(grid)]
    return create_local_dataframe(
        members.sparkSession, indexed_rows, f"variant int, {schema}"
    )


def _flag_best_setting(
    results: DataFrame, param_columns: Sequence[str]
) -> tuple[DataFrame, Row]:
    """Collect the small search result, flag the most accurate row, and return the results and that row.

    Ties are broken by ``param_columns`` in ascending order.
    """
    rows = sorted(
        results.withColumn("accuracy", F.round("accuracy", 14)).collect(),
        key=itemgetter(*param_columns),
    )
    best = max(rows, key=itemgetter("accuracy"))
    flagged_rows = [(*row, row is best) for row in rows]
    return (
        create_local_dataframe(
            results.sparkSession,
            flagged_rows,
            f"{results.schema.toDDL()}, is_best boolean",
        ),
        best,
    )
