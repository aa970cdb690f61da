import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablework.operators import histograms, profiling
from tablework.operators.distributions import (
    approximate_five_number_summary,
    compute_box_plot_stats,
    compute_distribution,
    summarize,
)
from tests.support import collect_dicts, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

COLUMNS = ["smooth", "lumpy", "constant", "single", "empty"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {
            "smooth": rng.gamma(2, 3, 300) + 1e6,
            "lumpy": rng.choice([0.0, 0, 0, 1, 7], 300),
        }
    )
    pdf = pdf.assign(constant=0.1, single=np.nan, empty=np.nan)
    pdf.loc[:9, "lumpy"], pdf.loc[20, "smooth"], pdf.loc[30, "single"] = (
        np.nan,
        np.inf,
        4.0,
    )
    return pdf


@pytest.fixture
def rows(frame, table):
    return frame(
        table.itertuples(index=False), ", ".join(f"{name} double" for name in COLUMNS)
    )


@pytest.fixture(scope="module")
def finite_table(table) -> pd.DataFrame:
    return table.replace(np.inf, np.nan)


def test_describe_matches_pandas(rows, finite_table):
    actual = (
        profiling.describe(rows, COLUMNS)
        .toPandas()
        .set_index("column_name")
        .loc[COLUMNS]
    )
    np.testing.assert_allclose(
        actual.to_numpy(float), finite_table.describe().T, rtol=1e-9, atol=1e-12
    )


def test_correlations_use_pairwise_complete_rows(rows, finite_table):
    actual = (
        profiling.correlation_matrix(rows, COLUMNS)
        .toPandas()
        .pivot(index="column_a", columns="column_b")
    )
    non_null_mask = finite_table.notna().astype(int)
    np.testing.assert_allclose(
        actual["correlation"].loc[COLUMNS, COLUMNS], finite_table.corr(), atol=1e-9
    )
    np.testing.assert_array_equal(
        actual["pair_count"].loc[COLUMNS, COLUMNS], non_null_mask.T @ non_null_mask
    )


def test_histograms_match_numpy(rows, finite_table):
    actual = collect_dicts(
        histograms.compute_equal_width_histograms(
            rows, histograms.fit_equal_width_bins(rows, COLUMNS, 7)
        ),
        "bin_no",
    )
    assert {row["column_name"] for row in actual} == set(COLUMNS) - {"empty"}
    for name in COLUMNS[:-1]:
        density, edges = np.histogram(finite_table[name].dropna(), 7, density=True)
        bins = [row for row in actual if row["column_name"] == name]
        assert [row["density"] for row in bins] == pytest.approx(density)
        assert [row["upper_edge"] for row in bins] == pytest.approx(edges[1:])
        assert bins[-1]["cumulative_share"] == 1


def test_bin_count_rules_match_numpy(frame, finite_table):
    samples = {
        "skewed": finite_table.smooth.dropna().tolist(),
        "constant": [2.0] * 5,
        "no_iqr": [0.0] * 9 + [1.0],
    }
    df = frame(
        [(name, value) for name, sample in samples.items() for value in sample],
        "g string, value double",
    )
    bin_counts_df = histograms.recommend_bin_counts(
        summarize(compute_distribution(df, ["g"]), ["g"]), ["g"]
    )
    counts = {
        (name, rule): count for name, rule, count, _ in collect_tuples(bin_counts_df)
    }
    for name, sample in samples.items():
        for rule in ("sqrt", "sturges", "rice", "scott", "fd", "doane"):
            assert (
                counts[name, rule] == len(np.histogram_bin_edges(sample, rule)) - 1
            ), (name, rule)
        assert counts[name, "auto"] == max(counts[name, "fd"], counts[name, "sturges"])


@pytest.mark.parametrize(
    "span, step",
    [(0, 1), (20, 1), (20.01, 2), (41, 5), (101, 10), (0.4, 0.02), (1.1 - 0.1, 0.05)],
)
def test_nice_steps(span, step):
    assert histograms.nice_step(span, 20) == step


def test_weighted_histogram_includes_upper_edge_only_in_last_bin(frame):
    df = frame(
        [(-1.0, 9.0), (0.0, 1.0), (4.0, 2.0), (6.0, 1.0), (6.1, 9.0), (5.0, None)],
        "v double, w double",
    )
    assert collect_tuples(
        histograms.compute_weighted_histogram(df, "v", "w", [0, 1, 4, 6])
    ) == [
        (0, 0.0, 1.0, 1, 1.0, 0.25),
        (1, 1.0, 4.0, 0, 0.0, 0.0),
        (2, 4.0, 6.0, 2, 3.0, 0.375),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(frame):
    values = [("a", float(value)) for value in (-9, 2, 2, 3, 3, 3, 4, 4, 7)] + [
        (None, 1.0)
    ]
    assert collect_tuples(
        compute_box_plot_stats(frame(values, "g string, value double"), ["g"])
    ) == [("a", 9, 2.0, 3.0, 4.0, 2.0, 7.0, 1)]


def test_approximate_quartiles_are_within_rank_error(spark):
    df = spark.range(100_000).select(
        F.lit("a").alias("g"), "id", F.lit(math.nan).alias("unusable")
    )
    (summary,) = collect_tuples(
        approximate_five_number_summary(df, ["g"], ["id", "unusable"], "measure")
    )
    assert summary[:4] == ("a", "id", 100_000, 0) and summary[-1] == 99_999
    assert summary[4:7] == pytest.approx([25_000, 50_000, 75_000], abs=200)


def test_profile_counts_nan_and_empty_strings_as_missing(frame):
    df = frame(
        [(0.0, "", None), (-0.0, "a", None), (math.nan, "A", None)],
        "`a.b` double, t string, nothing int",
    )
    assert collect_tuples(profiling.profile_columns(df)) == [
        ("a.b", "number", 3, 1, 2, 1),
        ("nothing", "text", 3, 3, 0, 0),
        ("t", "text", 3, 1, 2, 2),
    ]


def test_mutual_information_ranges_from_zero_to_label_entropy(spark):
    df = spark.range(40).withColumn("label", F.col("id") % 2)
    features = {
        "same": F.col("label"),
        "unrelated": F.col("id") % 5,
        "absent": F.lit(None),
    }
    assert collect_tuples(profiling.mutual_information(df, features, "label")) == [
        ("absent", 0, 0.0),
        ("same", 40, pytest.approx(math.log(2))),
        ("unrelated", 40, 0.0),
    ]
