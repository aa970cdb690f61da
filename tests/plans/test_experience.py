import numpy as np
import pytest

from tablework.plans.experience import levels, queries, tuning
from tablework.plans.gym.queries import load_members
from tests.support import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def complete(spark, tables):
    """Return the ids, levels and standardised features of members with complete data, computed with pandas."""
    members = (
        load_members(spark, tables)
        .toPandas()
        .dropna(subset=[levels.LABEL, *levels.FEATURES])
        .sort_values("member_id")
    )
    x = members[list(levels.FEATURES)].to_numpy(float)
    return (
        members.member_id.to_numpy(),
        members[levels.LABEL].to_numpy(int),
        (x - x.mean(axis=0)) / x.std(axis=0),
    )


def run_gradient_descent(
    gradient, initial_params: np.ndarray, steps: int = 3000
) -> np.ndarray:
    """Run gradient descent with momentum as a slow but independent reference optimiser."""
    params, velocity = initial_params, 0
    for _ in range(steps):
        velocity = 0.98 * velocity - gradient(params)
        params = params + velocity
    return params


def compute_logistic_probabilities(
    x: np.ndarray, y: np.ndarray, is_train: np.ndarray, penalty: float
) -> np.ndarray:
    design = np.column_stack([x, np.ones(len(x))])

    def gradient(weights: np.ndarray) -> np.ndarray:
        residuals = (1 / (1 + np.exp(-design @ weights)) - y) * is_train
        return (
            residuals @ design + penalty * np.append(weights[:-1], 0)
        ) / is_train.sum()

    return 1 / (
        1 + np.exp(-design @ run_gradient_descent(gradient, np.zeros(design.shape[1])))
    )


def fit_reference_ordinal_model(
    x: np.ndarray, level: np.ndarray, is_train: np.ndarray, bound: float = 200
):
    """Fit a proportional odds model and return a function mapping features to level probabilities."""

    def compute_cumulative_probs(
        params: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        low, high = params[-2:]
        return 1 / (
            1
            + np.exp(
                (features @ params[:-2])[:, None]
                - [low - bound, low, high, high + bound]
            )
        )

    signs = (np.eye(4)[level] - np.eye(4)[level - 1])[is_train]

    def gradient(params: np.ndarray) -> np.ndarray:
        cdf = compute_cumulative_probs(params, x[is_train])
        cutpoint_grads = (
            signs * cdf * (1 - cdf) / (signs * cdf).sum(axis=1, keepdims=True)
        )
        return (
            np.append(
                cutpoint_grads.sum(axis=1) @ x[is_train],
                [-cutpoint_grads[:, :2].sum(), -cutpoint_grads[:, 2:].sum()],
            )
            / is_train.sum()
        )

    fitted_params = run_gradient_descent(
        gradient, np.append(np.zeros(x.shape[1]), [-1, 2])
    )
    return lambda features: np.diff(compute_cumulative_probs(fitted_params, features))


def test_ordinal_regression_and_metrics_match_reference_model(spark, tables, complete):
    ids, level, x = complete
    is_test = ids % 5 == 0
    expected = fit_reference_ordinal_model(x, level, ~is_test)(x)
    actual = np.array(
        [row[3:] for row in collect_tuples(queries.ordinal_regression(spark, tables))]
    )
    np.testing.assert_allclose(actual[:, :3], expected, atol=1e-5)
    predicted = expected.argmax(axis=1) + 1
    assert np.array_equal(actual[:, 3], predicted)

    cells = [
        (a, p, np.sum(is_test & (level == a) & (predicted == p)))
        for a in levels.LEVELS
        for p in levels.LEVELS
    ]
    assert [
        row[:3] for row in collect_tuples(queries.confusion_matrix(spark, tables))
    ] == cells
    aucs = [
        np.mean(
            expected[is_test & (level == k), k - 1][:, None]
            > expected[is_test & (level != k), k - 1]
        )
        for k in levels.LEVELS
    ]
    (metrics,) = collect_dicts(queries.classification_metrics(spark, tables))
    assert (
        metrics["accuracy"]
        == pytest.approx(metrics["recall"])
        == pytest.approx(np.mean((predicted == level)[is_test]))
    )
    assert metrics["auc"] == pytest.approx(np.mean(aucs), abs=1e-4)


def test_binary_logits_match_reference_models(spark, tables, complete):
    ids, level, x = complete
    p_above_one, p_above_two = (
        compute_logistic_probabilities(x, level > k, ids % 5 > 0, 1) for k in (1, 2)
    )
    actual = np.array(
        [row[3:6] for row in collect_tuples(queries.binary_logits(spark, tables))]
    )
    np.testing.assert_allclose(
        actual.T, [1 - p_above_one, p_above_one - p_above_two, p_above_two], atol=1e-5
    )


def test_binary_logit_accuracy_uses_test_split_and_auc_uses_all_members(
    spark, tables, complete
):
    ids, level, x = complete
    is_test = ids % 5 == 0
    probs = -np.diff(
        [compute_logistic_probabilities(x, level > k, ~is_test, 1) for k in (1, 2)],
        axis=0,
        prepend=1,
        append=0,
    )
    aucs = [
        np.mean(probs[k - 1, level == k][:, None] > probs[k - 1, level != k])
        for k in levels.LEVELS
    ]
    (metrics,) = collect_dicts(queries.binary_logit_metrics(spark, tables))
    assert (metrics["member_count"], metrics["test_count"]) == (len(ids), is_test.sum())
    assert metrics["accuracy"] == pytest.approx(
        np.mean((probs.argmax(axis=0) + 1 == level)[is_test])
    )
    assert metrics["auc"] == pytest.approx(np.mean(aucs), abs=1e-4)


def test_binary_logit_explanations_approximate_large_sample_reference(
    spark, tables, complete
):
    ids, level, x = complete
    is_train = ids % 5 > 0
    mean = x[is_train].mean(axis=0)
    std = x[is_train].std(axis=0)
    design = np.column_stack([(x - mean) / std, np.ones(len(x))])
    samples = np.column_stack(
        [
            np.random.default_rng(12).standard_normal((200_000, x.shape[1])),
            np.ones(200_000),
        ]
    )
    fitted = np.array(
        [compute_logistic_probabilities(x, level > k, is_train, 1) for k in (1, 2)]
    ).T
    p_above = 1 / (
        1 + np.exp(-samples @ np.linalg.lstsq(design, np.log(fitted / (1 - fitted)))[0])
    )
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(queries.binary_logit_explanations(spark, tables))
    }
    errors = []
    for member_id, centre in zip(ids[~is_train][::10], design[~is_train][::10]):
        weighted = samples.T * np.exp(-np.square(samples - centre).sum(axis=1) / 13.5)
        slopes = np.linalg.solve(
            weighted @ samples, weighted @ (p_above[:, 0] - p_above[:, 1])
        )
        errors += [
            abs(actual[member_id, feature] - slope)
            for feature, slope in zip(levels.FEATURES, slopes)
        ]
    assert (
        len(actual) == (~is_train).sum() * x.shape[1]
        and np.quantile(errors, 0.99) < 0.02
    )


def test_penalty_search_matches_reference_models(spark, tables, complete):
    ids, level, x = complete
    results = collect_dicts(
        queries.penalty_search(spark, tables), "fold", "inverse_penalty"
    )
    assert len(results) == 25
    assert [row for row in results if row["is_best"]] == [
        max(results, key=lambda row: row["accuracy"])
    ]
    for row in results:
        held_out = ids % 5 == row["fold"]
        probs = compute_logistic_probabilities(
            x, level > 1, ~held_out, 1 / row["inverse_penalty"]
        )
        assert row["accuracy"] == pytest.approx(
            np.mean(((probs > 0.5) == (level > 1))[held_out])
        )


def test_grid_search_matches_reference_models(spark, tables, complete, reports):
    ids, level, x = complete
    folds = [ids % 5 == fold for fold in range(5)]
    scores = [
        np.mean(
            fit_reference_ordinal_model(x, level, ~fold, 5)(x[fold]).argmax(axis=1) + 1
            == level[fold]
        )
        for fold in folds
    ]
    results = collect_dicts(
        tuning.search_outer_bounds(load_members(spark, tables), (5, 20)), "lb", "ub"
    )
    assert results[0]["accuracy"] == pytest.approx(np.mean(scores)) and results[0][
        "member_count"
    ] == len(ids)
    assert results[0]["ci_high"] == pytest.approx(
        np.mean(scores) + 2.7764 * np.std(scores, ddof=1) / 5**0.5
    )
    assert [row for row in results if row["is_best"]] == [
        max(results, key=lambda row: row["accuracy"])
    ]
    assert "on the test members" in reports.text


def test_local_explanations_approximate_large_sample_reference(spark, tables, complete):
    ids, level, x = complete
    is_train = ids % 5 > 0
    x = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
    samples = np.random.default_rng(12).standard_normal((200_000, x.shape[1]))
    design = np.column_stack([samples, np.ones(len(samples))])
    probs = fit_reference_ordinal_model(x, level, is_train)(samples)[:, 1]
    actual = {
        (member_id, feature): weight
        for member_id, feature, weight, _ in collect_tuples(
            queries.local_explanations(spark, tables)
        )
    }
    assert len(actual) == (~is_train).sum() * x.shape[1]
    errors = []
    for member_id, centre in zip(ids[~is_train][::5], x[~is_train][::5]):
        weighted = design.T * np.exp(-np.square(samples - centre).sum(axis=1) / 13.5)
        slopes = np.linalg.solve(weighted @ design, weighted @ probs)
        errors += [
            abs(actual[member_id, feature] - slope)
            for feature, slope in zip(levels.FEATURES, slopes)
        ]
    assert np.quantile(errors, 0.99) < 0.02


def test_forest_importance_ranks_training_habits_above_age(spark, tables):
    importances = {
        feature: (importance, rank)
        for feature, importance, rank in collect_tuples(
            queries.forest_importance(spark, tables)
        )
    }
    assert sum(importance for importance, _ in importances.values()) == pytest.approx(1)
    assert [rank for _, rank in sorted(importances.values(), reverse=True)] == list(
        range(1, 15)
    )
    assert min(
        importances["session_duration_hours"], importances["workout_frequency"]
    ) > max(importances["age"], importances["workout_type"])


def test_first_discriminant_axis_separates_classes_better_than_any_feature(
    spark, tables, complete
):
    _, level, x = complete
    projections = np.array(
        [
            row[2:]
            for row in collect_tuples(queries.discriminant_projection(spark, tables))
        ]
    )

    def compute_pooled_variance(values: np.ndarray) -> np.ndarray:
        return sum(
            values[level == k].var(axis=0) * (level == k).sum() for k in levels.LEVELS
        ) / (len(level) - 3)

    assert (
        compute_pooled_variance(projections) == pytest.approx([1, 1])
        and projections[:, 0].var() > (x.var(axis=0) / compute_pooled_variance(x)).max()
    )
