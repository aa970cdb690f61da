import io
from zipfile import is_zipfile

import numpy as np
import pytest

from tablework.plans.housing import prices
from tablework.plans.housing import queries as housing
from tablework.plans.housing.sites import assign_nearest_site
from tablework.plans.retail import queries as retail
from tablework.plans.retail.customers import segment_customers
from tablework.sources.tables import load_table
from tests.support import collect_dicts, collect_tuples


def held_out_r2(predictions) -> float:
    test_df = predictions[predictions.split == "test"]
    return 1 - np.square(test_df.price - test_df.prediction).mean() / test_df.price.var(
        ddof=0
    )


def test_feature_names_match_vector_indices(spark, tables):
    features_df = housing.one_hot_features(spark, tables)
    names = prices.get_feature_names(features_df)
    assert len(names) == len(features_df.first().features)
    assert (names[0], names[5], names[-1]) == (
        "area",
        "mainroad_yes",
        "furnishingstatus_unfurnished",
    )


def test_decision_tree_predicts_leaf_means(spark, tables):
    predictions = housing.tree_regression(spark, tables).toPandas()
    leaf_means = (
        predictions[predictions.split == "train"].groupby("prediction").price.mean()
    )
    assert (
        len(leaf_means) <= 32
        and np.allclose(leaf_means.index, leaf_means)
        and held_out_r2(predictions) > 0.5
    )


def test_boosting_predicts_held_out_prices(spark, tables):
    assert held_out_r2(housing.boosted_regression(spark, tables).toPandas()) > 0.65


def test_nearest_site_breaks_ties_by_name_and_returns_no_rows_without_sites(frame):
    listings = frame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 1e6, 4.0), (4, None, 0.0)],
        "listing_id bigint, x double, y double",
    )
    sites = frame(
        [("b", 3.0, 4.0), ("c", 3.0, 4.0), ("Z", -5.0, 0.0), ("A", np.inf, 0.0)],
        "site string, x double, y double",
    )
    assert collect_tuples(assign_nearest_site(listings, sites)) == [
        (1, "Z", 5.0, 2),
        (2, "Z", 5.0, 2),
        (3, "b", 999_997.0, 1),
    ]
    assert assign_nearest_site(listings, sites.limit(0)).count() == 0


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, tables):
    segments = retail.customer_segments(spark, tables).toPandas()
    x = segments[["quantity", "total_price", "country_code"]].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.square(x - x[labels == k].mean(axis=0)).sum(axis=1)
                for k in np.unique(labels)
            ]
        )

    def compute_kmeans_inertia(seed: int) -> float:
        labels = (
            np.square(x[:, None] - np.random.default_rng(seed).choice(x, 5))
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=0)
        return compute_squared_distances(labels).min(axis=0).sum()

    squared_distances = compute_squared_distances(segments.cluster.to_numpy())
    assert (
        len(squared_distances) == 5
        and np.mean(squared_distances.argmin(axis=0) == segments.cluster) > 0.98
    )
    assert squared_distances.min(axis=0).sum() < 1.05 * min(
        map(compute_kmeans_inertia, range(20))
    )
    projections = segments[["ld1", "ld2", "ld3"]]
    deviations = projections - projections.groupby(segments.cluster).transform("mean")
    np.testing.assert_allclose(
        deviations.T @ deviations / (len(x) - 5), np.eye(3), atol=1e-9
    )
    assert projections.var().is_monotonic_decreasing


def test_discriminant_projection_is_null_when_all_clusters_are_singletons(frame):
    order_lines = frame(
        [(n, "A", float(n), float(n * n), None, n, 1) for n in range(4)],
        "customer_id int, country string, quantity double, total_price double, "
        "ordered_at date, order_id int, line_no int",
    )
    segments = collect_dicts(segment_customers(order_lines))
    assert len({row["cluster"] for row in segments}) == 4 and {
        row["ld1"] for row in segments
    } == {None}


def test_workbook_import_reconciles_with_report_and_customer_totals(spark, tables):
    files = dict(
        collect_tuples(
            load_table(spark, tables, "retail_workbooks").where(
                "file_path ilike '%.xlsx'"
            )
        )
    )
    report = retail.workbook_report(spark, tables).toPandas()
    order_lines = retail.workbook_import(spark, tables)
    assert (
        set(report.file_path) == set(files)
        and report.row_count.sum() == order_lines.count()
        and report.sheet_no.max() > 1
    )
    corrupt_paths = {
        path for path, data in files.items() if not is_zipfile(io.BytesIO(data))
    }
    assert (
        corrupt_paths
        and set(report.file_path[report.status == "damaged"]) == corrupt_paths
    )

    valid_lines = collect_dicts(order_lines.dropna(subset=["customer_id", "country"]))
    totals = collect_dicts(retail.workbook_customer_totals(spark, tables))
    assert len(totals) == len({row["customer_id"] for row in valid_lines}) > 10
    assert sum(row["quantity"] for row in totals) == pytest.approx(
        sum(row["quantity"] or 0 for row in valid_lines)
    )
