"""Exact decimal arithmetic for monetary amounts and counts.

Ranks, labels and alerts are sensitive to ties and thresholds, so sums stay decimal and ratios are
rounded or compared before casting to double. Operands are integers or have two decimal places.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions import ColumnOrName, to_column

AMOUNT_TYPE = "decimal(38,2)"


def amount(value: ColumnOrName) -> Column:
    """Cast a value to the decimal type used for monetary amounts."""
    return to_column(value).cast(AMOUNT_TYPE)


def amount_or_zero(value: ColumnOrName) -> Column:
    """Cast a value to an amount, replacing null with 0."""
    return amount(F.coalesce(value, F.lit(0)))


def total(value: ColumnOrName) -> Column:
    """Sum an amount column, returning null if there are no non-null values."""
    return amount(F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return amount_or_zero(F.sum(value))


def line_amount() -> Column:
    """Return the receipt line amount: ``quantity`` times ``unit_price``."""
    return amount(F.col("quantity") * F.col("unit_price"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Both operands are scaled to integers first, so equal fractions produce the same double.
    """
    return F.try_divide(
        (amount(numerator) * 100).cast("double"),
        (amount(denominator) * 100).cast("double"),
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return ratio(amount(part) * 100, whole)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the decimal quotient rounded half away from zero, or null if the denominator is 0.

    Spark rounds a wide decimal quotient to six places, and double rounding can be off by one in
    the last place. Truncating the quotient one digit past ``scale`` ensures it is rounded once.
    """
    digits = scale + 1
    scaled = amount(numerator) * 10**digits
    divisor = amount(denominator)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(
        truncated.cast(DecimalType(37 - digits, 0)) * Decimal(1).scaleb(-digits), scale
    )


def small_sample_mean(value_sum: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean of fewer than 10,000 values, rounded to two decimal places.

    At this sample size, Spark's rounding to six places cannot push the mean over a half-cent
    boundary, so the result matches :func:`rounded_ratio` with a single division. The saving
    matters when a mean is computed for every row.
    """
    return amount(F.round(F.try_divide(amount(value_sum), count), 2))


def compare_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, threshold: float
) -> Column:
    """Return -1, 0 or 1 for a ratio below, at or above ``threshold``; null if undefined."""
    fraction = Fraction(str(threshold))
    divisor = amount(denominator)
    difference = amount(numerator) * fraction.denominator - divisor * fraction.numerator
    return F.when(divisor != 0, F.signum(difference) * F.signum(divisor))


def compare_percent(
    part: ColumnOrName, whole: ColumnOrName, threshold: float
) -> Column:
    """Return -1, 0 or 1 for a percentage below, at or above ``threshold``; null if undefined."""
    return compare_ratio(amount(part) * 100, whole, threshold)


def compare_percentage_points(
    share: tuple[ColumnOrName, ColumnOrName],
    other: tuple[ColumnOrName, ColumnOrName],
    threshold: float,
) -> Column:
    """Return -1, 0 or 1 for ``share`` minus ``other`` below, at or above ``threshold``.

    Each share is a ``(part, whole)`` pair of counts. The threshold is in percentage points.
    """
    part, whole, other_part, other_whole = (
        to_column(count).cast("decimal(19,0)") for count in (*share, *other)
    )
    return compare_percent(
        part * other_whole - other_part * whole, whole * other_whole, threshold
    )
