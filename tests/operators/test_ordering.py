import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablework.operators.ordering import take_slices, with_row_number, with_running_sums
from tablework.operators.reshaping import explode_range
from tablework.operators.windows import trailing_by_period, trailing_by_row_number
from tests.support import collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(frame):
    """Return a skewed DataFrame with a hot key, a null key, and duplicate and null values."""
    rng = random.Random(5)
    groups = rng.choices(["hot", "a", "b", None], [20, 1, 1, 2], k=400)
    return frame(
        [(n, group, rng.choice([None, *range(9)])) for n, group in enumerate(groups)],
        "id int, g string, v int",
    )


def build_trailing_columns(in_order):
    return {
        "previous": F.lag("v").over(in_order),
        "recent": F.sum("v").over(in_order.rowsBetween(-3, 0)),
    }


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_match_native_window(rows, by):
    order_by = [F.desc_nulls_last("v"), "id"]
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert collect_tuples(with_row_number(rows, "n", order_by, by)) == collect_tuples(
        expected_df
    )


def test_running_sums_match_native_window(rows):
    amount = F.coalesce("v", F.lit(0))
    window = Window.partitionBy("g")
    expected_df = rows.select(
        "*",
        F.sum(amount).over(window.orderBy(F.desc("id"))),
        F.sum(amount).over(window),
    )
    assert collect_tuples(
        with_running_sums(rows, {"amount": amount}, [F.desc("id")], ["g"])
    ) == collect_tuples(expected_df)


def test_hot_key_is_spread_across_partitions(rows):
    numbered_df = with_row_number(rows, "n", ["id"], ["g"]).filter("g = 'hot'")
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < numbered_df.count() / 2
    )


@pytest.mark.parametrize("near_end", [0, 4, 100])
@pytest.mark.parametrize("ids", [[], [1], [8, 7, 6, 5, 4, 3, 2, 1, None]])
def test_take_slices_matches_list_slicing(frame, ids, near_end):
    slices = {"head": slice(3), "inner": slice(1, 5), "tail": slice(-2, None)}
    sliced_df = take_slices(
        frame(zip(reversed(ids)), "id int"), {"id": False}, slices, near_end
    )
    assert collect_tuples(sliced_df) == [
        (name, *row)
        for name, bounds in slices.items()
        for row in list(enumerate(ids))[bounds]
    ]


@pytest.mark.parametrize("period_length", [1, 4, 50, 1000])
def test_trailing_windows_span_short_and_missing_periods(rows, period_length):
    df = rows.withColumn("period", F.floor(F.col("id") / period_length))
    expected_df = df.withColumns(
        build_trailing_columns(Window.partitionBy("g").orderBy("id"))
    )
    assert collect_tuples(
        trailing_by_period(df, ["g"], ["period"], "id", 3, build_trailing_columns)
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_trailing_windows_span_block_boundaries(rows, block_rows):
    expected_df = rows.withColumns(build_trailing_columns(Window.orderBy("id")))
    assert collect_tuples(
        trailing_by_row_number(rows, "id", 3, build_trailing_columns, block_rows)
    ) == collect_tuples(expected_df)


def test_ranges_are_exploded_in_chunks(frame):
    ranges_df = frame(
        [("long", -3, 10), ("one", 5, 5), ("none", 2, 1), ("null", None, 1)],
        "name string, a int, b int",
    )
    exploded_df = explode_range(ranges_df, "n", F.col("a"), F.col("b"), chunk=4).select(
        "name", "n"
    )
    assert collect_tuples(exploded_df) == [
        *[("long", n) for n in range(-3, 11)],
        ("one", 5),
    ]
