"""Multi-label metrics comparing ``scores`` with ``label_flags``. Both arrays follow the order of ``FINDINGS``."""

from operator import mul
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import (
    sum_columns,
    finite_or_null,
    ratio_or_zero,
    sum_or_zero,
)
from tablework.operators.metrics import precision_recall_f1, ranking_metrics
from tablework.operators.reshaping import stack_aggregates, fill_missing_groups
from tablework.plans.xray.manifest import FINDINGS
from tablework.session import materialize
from tablework.sources.tables import create_local_dataframe

THRESHOLD = 0.5

_METRICS = ("precision", "recall", "f1")
_EVALUATION_SCHEMA = (
    "finding string, image_count bigint, positives bigint, prevalence double, auc double, "
    "average_precision double, mean_auc double"
)


def evaluate_findings(scored: DataFrame) -> DataFrame:
    """Compute prevalence, ROC AUC and average precision per finding, plus the mean of the non-null AUCs."""
    metrics_by_position = {
        row.position: row
        for row in ranking_metrics(
            _explode_findings(_filter_finite_scores(scored)), ["position"]
        ).collect()
    }
    mean_auc = fmean(
        [row.auc for row in metrics_by_position.values() if row.auc is not None]
        or [0.0]
    )
    rows = []
    for position, finding in enumerate(FINDINGS):
        _, image_count, positives, auc, average_precision = metrics_by_position.get(
            position, (position, 0, 0, None, None)
        )
        prevalence = positives / image_count if image_count else None
        rows.append(
            (
                finding,
                image_count,
                positives,
                prevalence,
                auc,
                average_precision,
                mean_auc,
            )
        )
    return create_local_dataframe(scored.sparkSession, rows, _EVALUATION_SCHEMA)


def compute_mean_log_loss(scored: DataFrame) -> float | None:
    """Compute the mean binary cross-entropy over all images and findings."""
    true_class_prob = F.when(F.col("truth"), F.col("score")).otherwise(
        1 - F.col("score")
    )
    return (
        _explode_findings(_filter_finite_scores(scored))
        .agg(-F.avg(F.log(F.greatest(true_class_prob, F.lit(1e-15)))))
        .first()[0]
    )


def classification_report(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute precision, recall and F1 per finding at a threshold, plus micro, macro, weighted and samples averages."""
    images = materialize(_filter_finite_scores(scored))
    predicted_positive = F.col("score") >= threshold
    conditions = {
        "correct": F.col("truth") & predicted_positive,
        "called": predicted_positive,
        "support": F.col("truth"),
    }
    counts = (
        _explode_findings(images)
        .groupBy("position")
        .agg(*[F.count_if(c).alias(name) for name, c in conditions.items()])
    )
    finding_names = create_local_dataframe(
        scored.sparkSession, enumerate(FINDINGS), "position int, row_name string"
    )
    findings = fill_missing_groups(
        counts, finding_names, ["position"], list(conditions)
    )
    findings = materialize(
        findings.withColumns(precision_recall_f1(*map(F.col, conditions)))
    )

    support = F.sum("support")
    averages = {
        "micro avg": precision_recall_f1(*map(F.sum, conditions)),
        "macro avg": {name: F.avg(name) for name in _METRICS},
        "weighted avg": {
            name: ratio_or_zero(F.sum(F.col(name) * F.col("support")), support)
            for name in _METRICS
        },
    }
    summary_exprs = {
        name: metrics | {"support": support} for name, metrics in averages.items()
    }
    return (
        findings.select("row_name", *_METRICS, "support")
        .union(stack_aggregates(findings, [], "row_name", summary_exprs))
        .union(_compute_samples_average(images, threshold))
    )


def _compute_samples_average(images: DataFrame, threshold: float) -> DataFrame:
    positions = range(len(FINDINGS))
    labels = [F.col("label_flags")[position] for position in positions]
    predictions = [
        (F.col("scores")[position] >= threshold).cast("int") for position in positions
    ]
    image_metrics = precision_recall_f1(
        sum_columns(map(mul, labels, predictions)),
        sum_columns(predictions),
        sum_columns(labels),
    )
    means = [F.coalesce(F.avg(metric), F.lit(0.0)) for metric in image_metrics.values()]
    return images.agg(F.lit("samples avg"), *means, sum_or_zero(sum_columns(labels)))


def _filter_finite_scores(scored: DataFrame) -> DataFrame:
    """Keep only images that have a finite score for every finding."""
    is_valid = (F.size("scores") == len(FINDINGS)) & F.forall(
        "scores", lambda score: finite_or_null(score).isNotNull()
    )
    return scored.filter(is_valid).select("label_flags", "scores")


def _explode_findings(images: DataFrame) -> DataFrame:
    exploded = images.select(
        "label_flags", F.posexplode("scores").alias("position", "score")
    )
    return exploded.withColumn("truth", F.col("label_flags")[F.col("position")] == 1)
