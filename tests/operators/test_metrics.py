import random
from statistics import fmean

import pytest

from tablework.operators import metrics
from tests.support import collect_dicts, collect_tuples


def test_regression_metrics_including_undefined_cases(frame):
    rows = [
        ("a", 0.0, 1.0),
        ("a", 2.0, 1.0),
        ("a", 4.0, 4.0),
        ("flat", 0.0, 1.0),
        ("flat", 0.0, 3.0),
    ]
    metrics_df = metrics.regression_metrics(
        frame(rows, "g string, y double, prediction double"), "y", 1, ["g"]
    )
    varying_label_metrics, constant_label_metrics = (
        row[1:] for row in collect_tuples(metrics_df)
    )
    assert varying_label_metrics == pytest.approx(
        (3, 2 / 3, (2 / 3) ** 0.5, 2 / 3, 25.0, 0.75, 0.5)
    )
    assert constant_label_metrics == (2, 5.0, 5**0.5, 2.0, None, None, None)


def test_classification_metrics_weight_by_class_size(frame):
    df = frame([(1, 1), (1, 1), (1, 2), (2, 2), (3, 2)], "actual int, predicted int")
    (actual,) = collect_dicts(
        metrics.classification_metrics(df, "actual", "predicted", [1, 2, 3])
    )
    expected = {
        "row_count": 5,
        "accuracy": 0.6,
        "precision": (3 + 1 / 3) / 5,
        "recall": 0.6,
        "f1": (2.4 + 0.5) / 5,
    }
    assert actual == pytest.approx(
        expected | {"accuracy_margin": 1.959964 * (0.24 / 5) ** 0.5}
    )
    matrix = collect_tuples(
        metrics.confusion_matrix(df, "actual", "predicted", [1, 2, 3])
    )
    assert [row[2:] for row in matrix] == [
        (2, 3),
        (1, 3),
        (0, 3),
        (0, 1),
        (1, 1),
        (0, 1),
        (0, 1),
        (1, 1),
        (0, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_ranking_metrics_match_pairwise_computation(frame):
    rng = random.Random(7)
    labelled_scores = [
        (label, rng.randrange(20) + 4.0 * label)
        for label in rng.choices([True, False], k=200)
    ]
    rows = [("mixed", *pair) for pair in labelled_scores] + [
        ("all", True, 0.5),
        ("none", False, 0.5),
    ]
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (True, False)
    )
    auc = fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)
    average_precision = fmean(
        fmean(label for label, score in labelled_scores if score >= p)
        for p in positives
    )
    assert collect_tuples(
        metrics.ranking_metrics(
            frame(rows, "g string, truth boolean, score double"), ["g"]
        )
    ) == [
        ("all", 1, 1, None, 1.0),
        (
            "mixed",
            200,
            len(positives),
            pytest.approx(auc),
            pytest.approx(average_precision),
        ),
        ("none", 1, 0, None, None),
    ]
