"""Tests for exact arithmetic, using Python's fractions module as the reference."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import rows
from tillroll.functions.exact import (
    compare_percentage_points,
    compare_ratio,
    ratio,
    rounded_ratio,
    small_sample_mean,
)


@pytest.fixture(scope="module")
def quotients(spark):
    rng = random.Random(7)
    cents = [
        (201, 200),
        (1_234_496, 10_000_000),
        (-1, 800),
        (1, -800),
        (5, 0),
        (0, 3),
        (150, 100),
    ]
    cents += [(10**26 + 1, 3), (1, 10**26)]
    cents += [
        (rng.randint(-(10**digits), 10**digits), rng.randint(-400, 400))
        for digits in (2, 4, 18)
        for _ in range(500)
    ]
    values = [
        (Decimal(num).scaleb(-2), Decimal(denom).scaleb(-2)) for num, denom in cents
    ]
    return spark.createDataFrame(values, "top decimal(38,2), bottom decimal(38,2)")


def sign(value) -> int:
    return (value > 0) - (value < 0)


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(
    quotients, places
):
    rounded_df = quotients.withColumn("value", rounded_ratio("top", "bottom", places))
    for num, denom, actual in rows(rounded_df):
        if denom == 0:
            assert actual is None
            continue
        scaled = Fraction(num) / Fraction(denom) * 10**places
        expected = sign(scaled) * math.floor(abs(scaled) + Fraction(1, 2))
        assert Fraction(actual) * 10**places == expected


def test_small_sample_mean_avoids_double_rounding_near_half_cent(spark):
    cases = [
        (
            Decimal(sign_factor * (count // 2 + offset + base_cents * count)).scaleb(
                -2
            ),
            count,
        )
        for count in (1, 2, 3, 31, 9998, 9999)
        for offset in (-1, 0, 1)
        for base_cents in (0, 10**20)
        for sign_factor in (1, -1)
    ]
    sums_df = spark.createDataFrame(
        [*cases, (None, 0)], "summed decimal(38,2), count long"
    )
    means_df = sums_df.select(
        small_sample_mean("summed", "count").alias("short"),
        rounded_ratio("summed", "count", 2).alias("general"),
    )
    assert all(actual == expected for actual, expected in rows(means_df))


@pytest.mark.parametrize("limit", [0, 1.5, -0.1, 1.005])
def test_compare_ratio_is_exact(quotients, limit):
    compared_df = quotients.withColumn("side", compare_ratio("top", "bottom", limit))
    for num, denom, actual in rows(compared_df):
        expected = (
            sign(Fraction(num) / Fraction(denom) - Fraction(str(limit)))
            if denom
            else None
        )
        assert actual == expected


def test_ratio_returns_same_double_for_equivalent_fractions(spark):
    multiples = [
        (Decimal("0.10") * factor, Decimal("0.70") * factor) for factor in range(1, 200)
    ]
    df = spark.createDataFrame(multiples, "top decimal(18,2), bottom decimal(18,2)")
    assert set(rows(df.select(ratio("top", "bottom")))) == {(1 / 7,)}


def test_compare_percentage_points_is_exact_at_threshold(spark):
    # In floating point, 23/60 exceeds 1/3 by slightly more than five percentage points.
    shares_df = spark.createDataFrame(
        [(23, 60, 1, 3), (24, 60, 1, 3), (1, 2, 0, 0)], list("abcd")
    )
    comparison = compare_percentage_points(("a", "b"), ("c", "d"), 5)
    assert rows(shares_df.select("a", comparison)) == [(1, None), (23, 0), (24, 1)]
