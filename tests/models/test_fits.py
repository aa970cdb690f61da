import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.models.boosting import BoostedTrees, BoostingParams
from tablework.models.explanations import fit_local_surrogates
from tablework.models.linear import LinearModel
from tablework.models.ordinal import OrdinalModel, ModelVariant, fit_ordinal_models
from tests.support import collect_dicts, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

FEATURES = ["a", "b", "c"]


@pytest.fixture
def random():
    return np.random.default_rng(10)


@pytest.fixture
def examples(frame):
    def build(x: np.ndarray, y: np.ndarray):
        rows = [
            (row_id, *values)
            for row_id, values in enumerate(
                np.column_stack([x, y]).astype(float).tolist()
            )
        ]
        return frame(rows, "id int, a double, b double, c double, y double")

    return build


def collect_as_array(df, *columns) -> np.ndarray:
    aliased_columns = [column.alias(f"c{i}") for i, column in enumerate(columns)]
    return np.array(collect_tuples(df.select("id", *aliased_columns)), float)[:, 1:]


def test_least_squares_returns_minimum_norm_solution(examples, random):
    a = random.normal(size=200)
    model = LinearModel.fit(
        examples(np.column_stack([a, a, 0 * a]), 7 + 6 * a), FEATURES, "y"
    )
    assert [model.intercept, *model.coefficients.values()] == pytest.approx(
        [7, 3, 3, 0]
    )


def fit_reference_tree(x: np.ndarray, residuals: np.ndarray, depth: int) -> np.ndarray:
    """Fit an exact greedy regression tree by exhaustive split search and return each row's leaf mean."""
    splits = [
        x[:, column] <= value
        for column in range(x.shape[1])
        for value in np.unique(x[:, column])[:-1]
    ]
    fitted = np.full(len(x), residuals.mean())
    if depth and splits:
        left_mask = min(
            splits,
            key=lambda split: sum(
                residuals[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_reference_tree(x[mask], residuals[mask], depth - 1)
    return fitted


def test_boosting_matches_exact_greedy_trees_on_residuals(examples, random):
    x = random.integers(8, size=(400, 3))
    y = np.sin(x[:, 0]) * x[:, 1] + random.normal(size=400)
    expected = np.full(400, y.mean())
    for _ in range(12):
        expected += 0.1 * fit_reference_tree(x, y - expected, 3)
    df = examples(x, y)
    model = BoostedTrees.fit(df, FEATURES, "y", ["id"], BoostingParams(trees=12))
    np.testing.assert_allclose(collect_as_array(df, model.prediction())[:, 0], expected)
    assert [num_trees for num_trees, _, _ in model.trace] == [1, 10] and model.trace[0][
        2
    ] < model.trace[1][2]
    assert (
        sum(model.importances.values()) == pytest.approx(1)
        and model.importances["c"] < 0.05
    )


def test_each_deep_tree_matches_greedy_fit_on_current_residuals(examples, random):
    x = random.integers(8, size=(400, 3))
    y = np.sin(x[:, 0]) * x[:, 1] + random.normal(size=400)
    model = BoostedTrees.fit(
        examples(x, y), FEATURES, "y", ["id"], BoostingParams(trees=10, depth=5)
    )
    residuals, errors = y - y.mean(), []
    for tree in model.trees:
        assert tree.predict(x.T) == pytest.approx(
            0.1 * fit_reference_tree(x, residuals, 5)
        )
        residuals -= tree.predict(x.T)
        errors.append(np.square(residuals).mean())
    assert [mse for _, mse, _ in model.trace] == pytest.approx([errors[0], errors[9]])


def test_boosted_classifier_is_calibrated_on_held_out_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"})
    true_prob = F.when((F.col("a") > 0.5) & (F.col("b") > 0.25), 0.9).otherwise(0.2)
    df = spark.range(60_000).select(
        "id", *[F.rand(seed).alias(name) for seed, name in zip((1, 100, 200), FEATURES)]
    )
    df = df.withColumn("y", (F.rand(300) < true_prob).cast("int"))
    params = BoostingParams(
        trees=15,
        learning_rate=0.4,
        row_share=0.8,
        feature_share=0.8,
        leaf_penalty=1.0,
        classify=True,
    )
    model = BoostedTrees.fit(df.filter("id % 5 > 0"), FEATURES, "y", ["id"], params)
    assert (
        df.filter("id % 5 = 0")
        .agg(F.avg(F.abs(model.prediction() - true_prob)))
        .first()[0]
        < 0.03
    )


def test_boosting_depends_on_seed_not_partitioning(examples, random):
    df = examples(random.normal(size=(300, 3)), random.normal(size=300))
    params = BoostingParams(trees=2, depth=2, row_share=0.5)

    def fit_thresholds(train_df, boosting_params):
        return [
            tree.thresholds
            for tree in BoostedTrees.fit(
                train_df, FEATURES, "y", ["id"], boosting_params
            ).trees
        ]

    assert (
        fit_thresholds(df, params)
        == fit_thresholds(df.repartition(3), params)
        != fit_thresholds(df, replace(params, seed=1))
    )


def test_boosting_raises_on_empty_input(examples):
    with pytest.raises(ValueError, match="no rows"):
        BoostedTrees.fit(
            examples(np.empty((0, 3)), np.empty(0)),
            FEATURES,
            "y",
            ["id"],
            BoostingParams(classify=True),
        )


def test_every_ordinal_variant_converges_to_optimum(examples, random):
    x = random.normal(size=(1500, 3))
    level = np.digitize(x @ [1.5, -1, 0] + random.logistic(size=1500), [-1, 1.5])
    variants = [
        ModelVariant(),
        ModelVariant(held_out_fold=2, penalty=30.0),
        ModelVariant(held_out_fold=0, bounds=(3, 5)),
    ]
    models = fit_ordinal_models(
        examples(x, level), FEATURES, F.col("y"), 3, F.col("id") % 5, variants
    )
    assert [*models[0].weights.values(), *models[0].cuts[1:3]] == pytest.approx(
        [1.5, -1, 0, -1, 1.5], abs=0.2
    )

    def loss(variant: ModelVariant, parameters: np.ndarray) -> float:
        weights, (low, high) = parameters[:3], parameters[3:]
        cutpoints = [low - variant.bounds[0], low, high, high + variant.bounds[1]]
        probs = OrdinalModel(dict(zip(FEATURES, weights)), cutpoints).chances_at(x)[
            np.arange(1500), level
        ]
        train_mask = np.arange(1500) % 5 != variant.held_out_fold
        return variant.penalty * weights @ weights / 2 - np.log(probs[train_mask]).sum()

    for variant, model in zip(variants, models):
        optimum = np.array([*model.weights.values(), *model.cuts[1:3]])
        assert all(
            loss(variant, optimum + delta) > loss(variant, optimum)
            for delta in np.vstack([np.eye(5), -np.eye(5)]) / 1e4
        )


@pytest.mark.parametrize("present", [(0, 1), (0, 2), (1, 2), (1, 1)])
def test_unobserved_level_has_zero_probability(examples, random, present):
    x = random.normal(size=(200, 3))
    level = np.take(present, x[:, 0] + random.logistic(size=200) > 0)
    df = examples(x, level)
    (model,) = fit_ordinal_models(
        df, FEATURES, F.col("y"), 3, F.lit(0), [ModelVariant()]
    )
    probs = collect_as_array(df, *[model.chances()[i] for i in range(3)])
    assert probs.sum(axis=0) == pytest.approx(np.bincount(level, minlength=3), abs=1e-3)


def test_separable_levels_are_classified_correctly(examples, random):
    x = random.normal(size=(60, 3))
    level = np.digitize(x[:, 0], [-0.5, 0.5])
    (model,) = fit_ordinal_models(
        examples(x, level), FEATURES, F.col("y"), 3, F.lit(0), [ModelVariant()]
    )
    assert np.array_equal(model.chances_at(x).argmax(axis=1), level)


def test_surrogate_slopes_converge_to_closed_form(examples):
    """Check the surrogate slopes against the analytical solution.

    Kernel-weighted standard normal samples have mean ``row / (1 + w²)``, and the slope of a squared feature
    is twice that mean.
    """
    centres = np.array([[1.5, 0, 0], [-0.5, 1, 1]])
    surrogates = fit_local_surrogates(
        examples(centres, np.zeros(2)),
        "id",
        FEATURES,
        lambda x: x[:, 0] ** 2 - x[:, 1] / 2,
        1,
        200_000,
    )
    explanations = collect_dicts(surrogates, "id", "feature")
    expected_slopes = [
        slope
        for centre in centres
        for slope in (2 * centre[0] / (1 + 0.75**2 * 3), -0.5, 0)
    ]
    assert [row["weight"] for row in explanations] == pytest.approx(
        expected_slopes, abs=0.02
    )
    assert [row["place"] for row in explanations] == [1, 2, 3, 2, 1, 3]
