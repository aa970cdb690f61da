import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tablework.functions import numbers, text, times
from tests.support import collect_dicts


@pytest.fixture
def evaluate(frame):
    """Return a function that evaluates an expression over column ``v`` and collects the results in input order."""

    def evaluate_expression(expression, values, data_type="string"):
        df = frame(enumerate(values), f"position int, v {data_type}")
        return [
            row["out"]
            for row in collect_dicts(
                df.select("position", expression.alias("out")), "position"
            )
        ]

    return evaluate_expression


def test_finite_or_null_converts_nan_and_infinity_to_null(evaluate):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.finite_or_null("v"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_to_hundredths_matches_decimal_rounding(evaluate):
    midpoints = [number / 1000 for number in range(-30005, 200000, 130)]
    neighbours = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    values = [*midpoints, *neighbours, 1.005, 2.675, -0.004, 0.29, 0.0]
    expected = [
        int((Decimal(repr(value)) * 100).quantize(1, ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(numbers.to_hundredths("v"), values, "double") == expected


def test_rounded_ratio_rounds_half_away_from_zero(evaluate):
    ratio = numbers.rounded_ratio(F.col("v"), F.lit(8), 2)
    assert evaluate(ratio, [1, -1, 3, 0, None], "bigint") == [
        0.13,
        -0.13,
        0.38,
        0.0,
        None,
    ]
    assert evaluate(numbers.rounded_ratio(F.lit(1), F.col("v"), 2), [0], "bigint") == [
        None
    ]


def test_rounded_sum_uses_decimal_rounding_without_overflow(frame):
    df = frame(
        [("half", 1.0), ("half", 0.005), ("huge", 1e300), ("huge", 1.0)],
        "k string, v double",
    )
    assert dict(df.groupBy("k").agg(numbers.rounded_sum("v", 2)).collect()) == {
        "half": 1.01,
        "huge": 1e300,
    }


def test_offset_timestamps_are_parsed_strictly(evaluate):
    valid = {
        "2024-03-10 02:30:00+00:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 00:15:00+05:30": datetime(2023, 12, 31, 18, 45),
        "1940-02-29 23:00:00-01:00": datetime(1940, 3, 1),
    }
    invalid = [
        "2023-02-29 00:00:00+00:00",
        "2024-01-01 24:00:00+00:00",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00+00:00",
        "2024-01-01 00:00:00+00:00\n",
        "2024-01-01 00:00:00Z",
        "",
        None,
    ]
    parsed = evaluate(times.parse_offset_timestamp("v"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_utc_timestamps_accept_up_to_six_fractional_digits(evaluate):
    inputs = [
        "2025-06-01T10:00:00",
        "2025-06-01T10:00:00.25",
        "2025-06-01T10:00:00.1234567",
        "2025-06-31T10:00:00",
    ]
    expected = [
        datetime(2025, 6, 1, 10),
        datetime(2025, 6, 1, 10, 0, 0, 250000),
        None,
        None,
    ]
    assert evaluate(times.parse_utc_timestamp("v"), inputs) == expected


def test_date_parts_use_utc_before_and_after_unix_epoch(evaluate):
    timestamp = times.parse_utc_timestamp("v")
    date_parts = F.struct(
        times.utc_date(timestamp).alias("day"),
        times.utc_hour(timestamp).alias("hour"),
        times.format_utc_timestamp(timestamp).alias("text"),
    )
    assert evaluate(date_parts, ["1969-12-31T23:59:59.5", "2024-03-10T02:30:00"]) == [
        {"day": date(1969, 12, 31), "hour": 23, "text": "1969-12-31 23:59:59"},
        {"day": date(2024, 3, 10), "hour": 2, "text": "2024-03-10 02:30:00"},
    ]


def test_whitespace_includes_tabs_newlines_and_unicode_spaces(evaluate):
    assert evaluate(text.strip("v"), ["\t a b \r\n", " "]) == ["a b", ""]
    assert evaluate(text.is_blank("v"), [None, "", "\t\n ", " x"]) == [
        True,
        True,
        True,
        False,
    ]


def test_truncate_text_counts_code_points(evaluate):
    assert evaluate(text.truncate_text("v", 3), ["🌧🌧🌧", "🌧🌧🌧!"]) == ["🌧🌧🌧", "🌧🌧🌧…"]


def test_only_standard_padded_base64_is_decoded(evaluate):
    inputs = ["aGk=", "QUJD" * 50_000, "aGk", "aG k=", "aGk=\n", "a===", "aG-_", "=aGk"]
    assert evaluate(text.decode_base64("v"), inputs) == [
        b"hi",
        b"ABC" * 50_000,
        *[None] * 6,
    ]


def test_text_is_normalized_and_tokenized(evaluate):
    tokens = evaluate(
        text.tokenize(text.normalize_text("v")),
        ["Crème-BRÛLÉE, ﬁn ２x² İz_Straße", "Ёлка 東京", ""],
    )
    assert tokens == [
        ["creme", "brulee", "fin", "2x2", "iz", "straße"],
        ["елка", "東京"],
        [],
    ]
