import numpy as np
import pytest

from tablework.operators.neighbours.tiles import LeafIndex
from tablework.plans.calories import jobs, queries
from tablework.plans.calories.dataset import FEATURES, LABEL, CalorieData
from tablework.plans.calories.neighbours import find_approximate_neighbours
from tablework.plans.gym.queries import load_members
from tablework.sources.run_log import read_run_log
from tablework.sources.versions import read_published
from tests.support import assert_same_rows, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def members(spark, tables):
    return load_members(spark, tables)


@pytest.fixture(scope="module")
def data(members):
    return CalorieData.fit(members)


def collect_features_and_labels(
    data: CalorieData, split: str
) -> tuple[np.ndarray, np.ndarray]:
    values = np.array(
        collect_tuples(
            data.scaled()
            .where(f"split = '{split}'")
            .select("member_id", LABEL, *FEATURES)
        )
    )
    return values[:, 2:], values[:, 1]


def test_linear_coefficients_match_numpy_least_squares(data, tmp_path):
    x, y = collect_features_and_labels(data, "train")
    expected = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y)[0]
    actual = dict(jobs.train_linear(data, str(tmp_path)).summary.collect())
    assert actual == pytest.approx(
        dict(zip(["intercept", *FEATURES], expected)), rel=1e-8
    )


def test_knn_metrics_match_brute_force_for_every_k(data, tmp_path):
    (x, y), (test_x, test_y) = collect_features_and_labels(
        data, "train"
    ), collect_features_and_labels(data, "test")
    nearest = np.array(
        [
            np.linalg.norm(x - row, axis=1).round(9).argsort(kind="stable")[:30]
            for row in test_x
        ]
    )
    mse_by_k = np.square(
        y[nearest].cumsum(axis=1) / np.arange(1, 31) - test_y[:, None]
    ).mean(axis=0)
    expected = [
        (k, mse**0.5, 1 - mse / test_y.var(), mse == mse_by_k.min())
        for k, mse in enumerate(mse_by_k, start=1)
    ]
    assert_same_rows(
        collect_tuples(jobs.train_knn(data, str(tmp_path)).summary), expected
    )


def test_saved_models_reproduce_training_run_predictions(
    spark, members, data, tmp_path
):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no trained model"):
        jobs.score_members(members, output_dir)
    training_results = {
        jobs.LINEAR: jobs.train_linear(data, output_dir),
        jobs.KNN: jobs.train_knn(data, output_dir),
        jobs.BOOSTING: jobs.train_boosting(data, output_dir),
    }
    for model_name, result in training_results.items():
        scored_df = jobs.score_members(
            members.where("member_id < 50"), output_dir, model_name
        )
        assert_same_rows(
            collect_tuples(scored_df.drop("residual")),
            collect_tuples(result.predictions.where("member_id < 50")),
        )
        assert all(
            row["residual"] == row[LABEL] - row["prediction"]
            for row in collect_dicts(scored_df)
        )
    assert training_results[jobs.BOOSTING].run.first().test_r2 > 0.8
    assert [
        row[0] for row in collect_tuples(training_results[jobs.BOOSTING].summary)
    ] == [1, *range(10, 101, 10)]

    assert jobs.compare_models(data, output_dir, trees=2).count() == 3
    logged_models = [
        row.model for row in read_run_log(spark, f"{output_dir}/metrics").collect()
    ]
    assert logged_models == [
        jobs.KNN,
        jobs.BOOSTING,
        jobs.LINEAR,
        jobs.KNN,
        jobs.BOOSTING,
    ]


@pytest.fixture(scope="module")
def large(spark, data_folder):
    return CalorieData.fit(load_members(spark, str(data_folder / "sf0.1")))


def test_exact_search_comparison_ratio_decreases_with_dataset_size(large):
    (x, _), (test_x, _) = collect_features_and_labels(
        large, "train"
    ), collect_features_and_labels(large, "test")

    def compute_comparison_ratio(size: int) -> float:
        return LeafIndex(x[:size]).search(
            test_x[:500], 30, np.full(500, np.inf), 0, None
        ).comparisons / (500 * size)

    ratios = list(map(compute_comparison_ratio, (1_000, 4_000, 16_000)))
    assert ratios == sorted(ratios, reverse=True) and ratios[-1] < 0.4


def test_residual_diagnostics_use_given_hyperparameters(spark, data, tmp_path):
    residuals_pdf = jobs.diagnose_residuals(
        data, str(tmp_path), trees=1, learning_rate=1.0, depth=1, k=3
    ).toPandas()
    residuals_by_model = dict(
        list(residuals_pdf.sort_values("member_id").groupby("model"))
    )
    (x, y), (test_x, test_y) = collect_features_and_labels(
        data, "train"
    ), collect_features_and_labels(data, "test")
    nearest = [
        np.linalg.norm(x - row, axis=1).round(9).argsort(kind="stable")[:3]
        for row in test_x
    ]
    np.testing.assert_allclose(
        residuals_by_model[jobs.KNN].residual,
        test_y - y[nearest].mean(axis=1),
        atol=1e-9,
    )
    assert residuals_by_model[jobs.BOOSTING].prediction.nunique() == 2
    for model_name, pdf in residuals_by_model.items():
        bins = np.minimum(
            np.floor(
                30 * (pdf.residual - pdf.residual.min()) / np.ptp(pdf.residual) + 1e-9
            ),
            29,
        )
        counts = np.bincount(pdf.bin_no, minlength=30)
        assert np.array_equal(pdf.bin_no, bins) and np.array_equal(
            pdf.bin_count, counts[pdf.bin_no]
        )
        histogram = collect_dicts(
            read_published(spark, f"{tmp_path}/residuals/{model_name}_histogram"),
            "bin_no",
        )
        assert [row["value_count"] for row in histogram] == counts.tolist()


def test_approximate_neighbours_have_high_recall(large):
    (x, _), (test_x, _) = collect_features_and_labels(
        large, "train"
    ), collect_features_and_labels(large, "test")
    kth_distances = np.array(
        [np.partition(np.linalg.norm(x - row, axis=1), 4)[4] for row in test_x]
    )
    distances = [
        row["distance"]
        for row in collect_dicts(
            find_approximate_neighbours(large.scaled()), "member_id", "neighbour_no"
        )
    ]
    assert (
        np.mean(np.reshape(distances, (-1, 5)) <= kth_distances[:, None] + 1e-9) > 0.95
    )


def test_residual_histogram_counts_every_test_member(spark, tables, data):
    bins = collect_dicts(queries.residual_histogram(spark, tables))
    modal_bin = max(bins, key=lambda row: row["value_count"])
    assert sum(row["value_count"] for row in bins) == len(
        collect_features_and_labels(data, "test")[1]
    )
    assert abs(modal_bin["lower_edge"]) < 60
