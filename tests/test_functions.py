from __future__ import annotations

import random
import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, floor

from callsieve.functions.arithmetic import (
    number_or_zero,
    seeded_uniform,
    rounded_percent,
    rounded_quotient,
)
from callsieve.functions.text import matches_search, strip_whitespace
from callsieve.sources.tables import create_small_df
from tests.builders import settings


def evaluate_expression(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("decimals", [0, 1, 2, 4])
def test_rounded_quotient_matches_decimal_half_up(spark, decimals):
    rng = random.Random(decimals)
    pairs = [
        (rng.randint(-5000, 5000), rng.choice([1, 2, 3, 8, 40, 160, 200, 20_000]))
        for _ in range(2000)
    ]
    precision = Decimal(10) ** -decimals
    expected = [
        float((Decimal(num) / denom).quantize(precision, ROUND_HALF_UP))
        for num, denom in pairs
    ]
    assert (
        evaluate_expression(
            spark, rounded_quotient("a", "b", decimals), pairs, "a BIGINT, b BIGINT"
        )
        == expected
    )


def test_ties_round_half_up_without_floating_point_error(spark):
    assert evaluate_expression(
        spark, rounded_percent("a", "b"), [(23, 160)], "a INT, b INT"
    ) == [14.38]
    assert evaluate_expression(
        spark, rounded_quotient("a", "b"), [(201, 200), (-201, 200)], "a INT, b INT"
    ) == [1.01, -1.01]


def test_large_operands_do_not_overflow(spark):
    assert evaluate_expression(
        spark,
        rounded_quotient("a", "b"),
        [(9 * 10**18, 7 * 10**12)],
        "a BIGINT, b BIGINT",
    ) == [1285714.29]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_zero_divisor_or_null_operand_returns_null(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(
                spark,
                rounded_quotient("a", "b"),
                [(1, 0), (None, 2), (1, None)],
                "a INT, b INT",
            )
            == [None] * 3
        )


def test_null_and_non_numeric_values_default_to_zero(spark):
    values = [("1.5",), ("-2",), ("NaN",), ("many",), ("",), (None,)]
    assert evaluate_expression(spark, number_or_zero("x"), values, "x STRING") == [
        1.5,
        -2,
        0,
        0,
        0,
        0,
    ]


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and chr(code) not in separators
    ]
    padded = [(f"{space}{space}a{space}b{space}",) for space in spaces]
    assert evaluate_expression(spark, strip_whitespace("x"), padded, "x STRING") == [
        f"a{space}b" for space in spaces
    ]
    assert evaluate_expression(
        spark, strip_whitespace("x"), [(None,), (" \n",), ("\u200ba",)], "x STRING"
    ) == ["", "", "\u200ba"]


def test_strip_whitespace_handles_long_runs_of_inner_spaces(spark):
    text = "a" + " " * 500_000 + "b"
    assert evaluate_expression(
        spark, strip_whitespace("x"), [(text + " ",)], "x STRING"
    ) == [text]


@pytest.mark.parametrize(
    ("fragment", "expected"),
    [
        ("", [True] * 3),
        ("1_3", [True, True, None]),
        ("4%7", [True, False, None]),
        ("\\", [False, True, None]),
    ],
)
def test_search_wildcards(spark, fragment, expected):
    numbers = [("+1234567",), ("1\\3",), (None,)]
    assert (
        evaluate_expression(
            spark, matches_search(col("x"), fragment), numbers, "x STRING"
        )
        == expected
    )


def test_seeded_uniform_is_uniformly_distributed(spark):
    histogram_df = (
        spark.range(50_000)
        .groupBy(floor(seeded_uniform(42, col("id").cast("string")) * 10))
        .count()
    )
    counts = dict(histogram_df.collect())
    assert sorted(counts) == list(range(10))
    assert all(4700 < count < 5300 for count in counts.values())
