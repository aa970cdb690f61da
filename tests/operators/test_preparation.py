import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablework.operators import sampling
from tablework.operators.encoding import LabelEncoder, one_hot_indicators
from tablework.operators.preparation import Imputer, OutlierCapper, Standardiser
from tests.support import collect_tuples


@pytest.mark.parametrize("inline_limit", [100, 2])
def test_label_codes_follow_code_point_order(frame, inline_limit):
    schema = "id int, a string, b string"
    df = frame(
        [
            (n, value, None)
            for n, value in enumerate(["b", "B", None, "", "😀", "ｚ", "b"])
        ],
        schema,
    )
    encoder = LabelEncoder.fit(df, ["a", "b"], inline_limit)
    assert (encoder.inline is None) == (inline_limit == 2)
    assert collect_tuples(encoder.apply(df)) == [
        (n, code, None) for n, code in enumerate([2, 1, None, 0, 4, 3, 2])
    ]
    assert collect_tuples(encoder.apply(frame([(0, "unseen", "b")], schema))) == [
        (0, None, None)
    ]


def test_one_hot_drops_first_category_and_rejects_high_cardinality(frame):
    df = frame([("c", "only"), ("a", "only"), ("b", "only")], "x string, y string")
    assert list(one_hot_indicators(df, ["x", "y"])) == ["x_b", "x_c"]
    with pytest.raises(ValueError, match="too many"):
        one_hot_indicators(df, ["x"], limit=2)


def test_imputes_missing_values_with_mean_or_smallest_mode(frame):
    rows = [
        (1.0, "b", None),
        (3.0, "a", None),
        (math.inf, None, None),
        (math.nan, None, None),
    ]
    df = frame(rows, "x double, t string, nothing double")
    imputer = Imputer.fit(df, ["x", "nothing"], ["t"])
    assert collect_tuples(imputer.apply(df)) == [
        (1.0, "b", None),
        (2.0, "a", None),
        (2.0, "a", None),
        (3.0, "a", None),
    ]
    assert df.agg(F.sum(imputer.changes())).first()[0] == 4


def test_caps_outliers_at_iqr_fences(frame):
    df = frame(zip([-50.0, 2.0, 3.0, 4.0, 90.0, None]), "x double")
    capper = OutlierCapper.fit(df, ["x"])
    assert collect_tuples(capper.apply(df)) == list(
        zip([-1.0, 2.0, 3.0, 4.0, 7.0, None])
    )
    assert df.agg(F.sum(capper.changes())).first()[0] == 2


def test_scales_constant_column_to_exactly_zero(frame):
    schema = "x double, constant double, nothing double"
    scaler = Standardiser.fit(
        frame([(1.0, 0.1, None), (5.0, 0.1, None)] * 21, schema),
        ["x", "constant", "nothing"],
    )
    assert collect_tuples(scaler.apply(frame([(7.0, 0.1, 1.0)], schema))) == [
        (pytest.approx(2.0), 0.0, None)
    ]


def test_splits_and_folds_are_balanced_independent_and_deterministic(spark):
    def assign_splits_and_folds(df):
        return collect_tuples(
            df.select(
                "id",
                sampling.random_split(["id"], 42),
                sampling.random_fold(["id"], 42),
            )
        )

    assignments = assign_splits_and_folds(spark.range(10_000))
    assert assignments == assign_splits_and_folds(
        spark.range(9_999, -1, -1, numPartitions=3)
    )
    counts = Counter((split, fold) for _, split, fold in assignments)
    assert [counts["test", fold] for fold in range(5)] == pytest.approx(
        [400] * 5, abs=80
    )
    assert [counts["train", fold] for fold in range(5)] == pytest.approx(
        [1600] * 5, abs=150
    )


def test_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    sample = collect_tuples(
        sampling.sample_rows(spark.range(5000), ["id"], 100, seed=1)
    )
    assert (
        len(set(sample)) == 100 and 0.35 < sum(n for (n,) in sample) / 100 / 5000 < 0.65
    )
    assert sample == collect_tuples(
        sampling.sample_rows(spark.range(5000).repartition(3), ["id"], 100, seed=1)
    )
    assert sample != collect_tuples(
        sampling.sample_rows(spark.range(5000), ["id"], 100, seed=2)
    )


@pytest.mark.parametrize(
    "groups, share, held_out", [(9, 0.1, 0), (30, 0.1, 3), (100, 0.29, 29)]
)
def test_holds_out_exact_number_of_groups(spark, groups, share, held_out):
    df = spark.range(groups * 3).select((F.col("id") % groups).alias("g"))
    assert (
        sampling.sample_held_out_groups(df, "g", share, seed=42).distinct().count()
        == held_out
    )
